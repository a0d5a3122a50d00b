"""Test that each corpus pipeline stage's changes propagate to the final output."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import create_df, with_extra_columns
from tillstream.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string"


def create_documents_df(spark, rows):
    docs = create_df(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return with_extra_columns(docs, "score", "row", "size", "secrets")


@pytest.fixture(scope="module")
def docs(spark):
    """Create synthetic documents, including one with a fake password."""
    rng = random.Random(6)
    english = "the cat sat on a warm mat with them"
    german = "der Hund läuft über die grüne Wiese"
    text_a, text_b, text_c = (
        " ".join(rng.choices(english.split(), k=200)) for _ in range(3)
    )
    rows = [
        (1, text_a, "en", "a"),
        (1, text_a, "en", "a"),
        (2, f"{text_a} again", "en", "b"),
        (3, f"{text_b} password = 'made-up-value'", None, "a"),
        (4, " ".join(rng.choices(german.split(), k=200)), "de", None),
        (None, text_c, "en", "a"),
        (5, "12 34 !!", "en", "a"),
        (6, None, None, None),
    ]
    return create_documents_df(spark, rows)


def test_each_stage_transforms_rows_and_preserves_schema(spark, docs):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, "")
        assert result_df.dtypes == docs.dtypes
        outputs[name] = sorted(result_df.collect(), key=lambda row: row.doc_id or 0)
        docs = spark.createDataFrame(outputs[name], docs.schema)
    assert [(row.doc_id, row.lang) for row in outputs["language_id"]] == [
        *[(None, "en"), (1, "en"), (1, "en"), (2, "en"), (3, "en"), (4, "de")]
    ]
    assert [row.doc_id for row in outputs["near_duplicates"]] == [None, 1, 3, 4]
    (redacted,) = set(outputs["secret_scan"]) - set(outputs["near_duplicates"])
    assert redacted.text.endswith("password = '[SECRET]'") and redacted.n_chars == len(
        redacted.text
    )
    assert (
        set(outputs["source_mix"]) == set(outputs["secret_scan"])
        and len(outputs["source_mix"]) > 4
    )


def test_pipeline_encodes_retained_documents(spark, docs, ranks, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), ranks).collect()
    assert {row.doc_id for row in rows} == {None, 1, 3, 4} and len(rows) > 4
    assert all(row.intact and b"made-up-value" not in row.decoded for row in rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
