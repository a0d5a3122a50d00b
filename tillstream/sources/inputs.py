"""Batch and streaming readers for a data directory's input tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.sources.folders import Folder

INPUT_SCHEMAS = {
    "order_feed": schemas.ORDER,
    "json_topic": schemas.TOPIC_RECORD,
    "avro_topic": schemas.TOPIC_RECORD,
    "mixed_topic": schemas.TOPIC_RECORD,
    "change_topic": schemas.TEXT_RECORD,
    "json_requests": schemas.JSON_REQUEST,
    "avro_requests": schemas.AVRO_REQUEST,
    "stats_calls": schemas.STATS_CALL,
    "fraud_reviews": schemas.FRAUD_REVIEW,
    "schema_versions": schemas.SCHEMA_VERSION,
}
TOPIC_BATCH_BYTES = 256 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream an input table. Files added to its directory are picked up in later micro-batches."""
    if not Folder(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(f"table {name} does not exist in {data_dir}")
    # The default maxFileAge would skip new files whose modification time is over a week old.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        maxFileAge="36500d", **options
    )
    # The file source accepts only directories and globs, so use a glob to support single files.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `stream_input`, but cap micro-batch size so it can be cached regardless of backlog."""
    return stream_input(
        spark, data_dir, name, maxBytesPerTrigger=str(TOPIC_BATCH_BYTES)
    )
