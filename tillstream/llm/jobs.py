"""Jobs that run the operators on the tables in a data directory and return compact per-row reports.

Texts and ids are reported as digests, so results are cheap to compare across runs or clusters.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.adaptive_scan import build_index
from tillstream.llm.exact_search import quantize, top_inner_products
from tillstream.llm.jaccard_join import near_duplicate_groups
from tillstream.llm.language import identify_language, train_language_model
from tillstream.llm.mixing import plan_mix
from tillstream.llm.randomness import labelled_samples, train_randomness_model
from tillstream.llm.secret_scan import CANDIDATE_RULE, KNOWN_SECRET_RULES, find_secrets
from tillstream.llm.substring_dedup import remove_repeated_passages
from tillstream.llm.token_files import read_token_files, tokenize, write_token_files
from tillstream.llm.words import WHITESPACE_PATTERN
from tillstream.sources.scratch import new_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_DEFINITION = "byte_bpe_50k.json"
# Weights are assigned round-robin to the sources in name order. The target size of the mix is 150%
# of the corpus.
MIX_CONFIG = {"weights": (3, 1, 2), "volume": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_job_sql(job_name: str) -> str:
    """Return the reference DuckDB SQL for a job. Not every job has one."""
    return Path(__file__).with_name(f"{job_name}.sql").read_text()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every fiftieth embedding, quantized to steps of 1/256."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; report its token count and digests of the ids and bytes."""
    ranks = bpe.read_ranks(tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write documents to token files, each terminated by id 0, and report the stored contents."""
    path = path or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(TOKENIZER_DEFINITION, tokenizer_dir)
    write_token_files(tokenize(docs, tokenizer_path, end_id=0), path)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of those in known formats.

    A span covers the full match, so for an assignment it runs from the keyword to the value's end.
    """

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    known_secrets = F.filter(
        "secrets", lambda span: span["kind"] != CANDIDATE_RULE.kind
    )
    model = train_randomness_model(labelled_samples(docs))
    return find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in KNOWN_SECRET_RULES),
        F.sha2(format_spans(known_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of twenty or more words and report on the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=4, threshold=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, counting all copies."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% marked ``held_out``."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
