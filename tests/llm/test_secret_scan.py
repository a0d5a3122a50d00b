"""Test secret scanning against Python regexes, and the randomness models on held-out strings.

All keys, tokens and passwords in this file are fake test data.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_extra_columns
from tillstream.llm import jobs
from tillstream.llm.randomness import (
    RANDOM_ALPHABETS,
    labelled_samples,
    train_randomness_model,
)
from tillstream.llm.secret_scan import find_secrets, redact_secrets

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
RANDOM_KEY = "q7Zx0RkP2mVt9LbW4sYh8NcJ"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_randomness_model(
        labelled_samples(jobs.read_table(spark, data_dir, "documents"))
    )


def find_pattern_matches(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def generate_texts_with_secrets():
    rng = random.Random(3)
    parts = [
        "Token",
        "API_KEY",
        "apikey'",
        "ſecret",
        " = ",
        ":",
        '"',
        " ",
        "🙂é",
        "\n",
        "AKIA",
    ]
    parts += ["EXAMPLE0", "0123456789abcdef", "abcdefg", "x", "passwd=", RANDOM_KEY]
    many_secrets_text = "🙂 token=abcdefgh " * 20_000
    return [
        *("".join(rng.choices(parts, k=25)) for _ in range(400)),
        *EDGE_CASE_TEXTS,
        many_secrets_text,
    ]


def test_pattern_matches_use_code_point_offsets(spark, model):
    texts = generate_texts_with_secrets()
    docs = with_extra_columns(
        create_df(spark, [(None, text) for text in texts]), "secrets", "start", "x_1"
    )
    actual = find_secrets(docs, model).collect()
    assert [row.text for row in actual] == texts
    for row in actual:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_pattern_matches(row.text)
    assert {span.kind for row in actual for span in row.secrets} == {
        "assign",
        "access",
        "hex",
        "random",
    }


def test_whole_matches_use_code_point_offsets(spark, model):
    texts = generate_texts_with_secrets()
    actual = find_secrets(
        create_df(spark, enumerate(texts)), model, whole_matches=True
    ).collect()
    for text, row in zip(texts, actual, strict=True):
        pattern_spans = [span for span in row.secrets if span.kind != "random"]
        assert pattern_spans == find_pattern_matches(text, whole_matches=True)


def test_redaction_merges_overlapping_spans(spark, model):
    def redact_text(text, secrets):
        segments, last_end = [], 0
        for _, start, end in secrets:
            segments += [text[last_end:start]] if start >= last_end else []
            last_end = max(last_end, end)
        return text and "#".join([*segments, text[last_end:]])

    docs = create_df(spark, enumerate(generate_texts_with_secrets()))
    expected = [
        redact_text(row.text, row.secrets)
        for row in find_secrets(docs, model).collect()
    ]
    assert [
        row.text for row in redact_secrets(docs, model, placeholder="#").collect()
    ] == expected


def test_model_detects_key_missed_by_patterns(spark, model):
    text = f"call getCustomerInvoiceTotals with {RANDOM_KEY} on 20240226120000000000"
    (row,) = find_secrets(create_df(spark, [(1, text)]), model).collect()
    assert [(kind, text[start:end]) for kind, start, end in row.secrets] == [
        ("random", RANDOM_KEY)
    ]


def test_accuracy_on_held_out_strings(spark, model):
    def compute_detection_rate(samples):
        scanned_df = find_secrets(create_df(spark, enumerate(samples)), model)
        return scanned_df.where(
            F.array_contains("secrets.kind", "random")
        ).count() / len(samples)

    rng = random.Random(5)
    keys = [
        "".join(rng.choices(a, k=rng.randint(20, 48))) for a in RANDOM_ALPHABETS * 100
    ]
    namespaces = (
        F,
        pytest,
        re,
        random,
        hashlib,
        spark,
        spark.catalog,
        spark.sparkContext,
        spark.range(0),
    )
    identifiers = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 20
    ]
    assert compute_detection_rate(keys) > 0.98
    assert len(identifiers) > 50 and compute_detection_rate(identifiers) < 0.02


def test_model_without_training_samples_detects_no_random_keys(spark):
    samples_df = create_df(
        spark, [(None, True), ("abc", None)], "sample string, is_random boolean"
    )
    empty_model = train_randomness_model(samples_df)
    assert (
        find_secrets(create_df(spark, [(1, RANDOM_KEY)]), empty_model).first().secrets
        == []
    )
    empty_df = create_df(spark, [])
    assert (
        redact_secrets(
            empty_df, train_randomness_model(labelled_samples(empty_df))
        ).collect()
        == []
    )


def test_job_reports_assignment_spans_starting_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("🙂 Password = 'abcdefgh'", (1, 0, 0), "assign:2:22"),
        ("password = 'abcdefg'", (0, 0, 0), ""),
        ("token=short secret:abcdefgh", (1, 0, 0), "assign:12:27"),
        ("token: AKIAEXAMPLE00000", (1, 1, 0), "assign:0:23,access:7:23"),
        ("0" * 31 + "api_key=abcdefgh", (1, 0, 1), "hex:0:32,assign:31:47"),
        (None, (0, 0, 0), ""),
    ]
    docs = create_df(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted(jobs.secret_spans(spark, str(tmp_path)).collect())
    for (_, counts, spans), row in zip(cases, report, strict=True):
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("random")
        ]
        assert ",".join(pattern_spans) == spans
        assert row[1:5] == (*counts, hashlib.sha256(spans.encode()).hexdigest())


def test_job_avoids_udfs_and_shuffles_and_does_not_flag_clean_documents(
    spark, data_dir
):
    report_df = jobs.secret_spans(spark, data_dir)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    docs = sorted(jobs.read_table(spark, data_dir, "documents").collect())
    for doc, row in zip(docs, sorted(report_df.collect()), strict=True):
        spans = [
            ":".join(map(str, span))
            for span in find_pattern_matches(doc.text, whole_matches=True)
        ]
        counts = (
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        assert row[:5] == (
            doc.doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            spans
        )
