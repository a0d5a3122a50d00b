"""Corpus pipeline: language identification, deduplication, redaction, mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See each stage's operator for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.jobs import (
    MIX_CONFIG,
    MULTILINGUAL_RANKS,
    read_table,
    tokenizer_file,
)
from tillstream.llm.language import identify_language, train_language_model
from tillstream.llm.mixing import mix
from tillstream.llm.randomness import labelled_samples, train_randomness_model
from tillstream.llm.secret_scan import redact_secrets
from tillstream.llm.staging import stages_result

MIN_LANGUAGE_SCORE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language confidence score and fill in missing language labels.

    The model is trained on the labelled documents. Null texts and texts without letters are always
    dropped. If no document has a label, the result is empty.
    """
    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    scored_df = identify_language(wrapped_df, train_language_model(docs))
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    filtered_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.select(labelled_row.alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected secrets with a placeholder and recompute `n_chars`."""
    redacted_df = redact_secrets(docs, train_randomness_model(labelled_samples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source meets its target share of the word count."""
    return mix(docs, **MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids and flag whether they decode to the original text.

    Null text is treated as an empty string.
    """
    ranks = bpe.read_ranks(tokenizer_file(MULTILINGUAL_RANKS))
    decoded_df = bpe.round_trip(docs, ranks)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", is_lossless.alias("intact")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and read back. It is
    deleted once the next stage's output has been written.
    """

    @stages_result
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream, (_, last_stage) = stages
        return last_stage(
            spark, apply_stages(docs, upstream) if upstream else docs, sf_dir
        )

    return apply_stages(read_table(spark, sf_dir, "documents"), STAGES)
