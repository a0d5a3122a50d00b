"""Input readers shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.avro_ingest import accepted_entities
from tillstream.operators.json_ingest import accepted_orders, decode_typed_records
from tillstream.sources.inputs import read_input
from tillstream.sources.registry import read_registry
from tillstream.streaming.feeds import Feed, avro_feed, json_feed


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of decoded order events."""
    return read_input(spark, data_dir, "order_feed")


def read_json_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read the JSON topic as a feed of both valid and rejected records."""
    return json_feed(read_input(spark, data_dir, "json_topic"))


def read_avro_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read the Avro topic as a feed of both valid and rejected records."""
    records = read_input(spark, data_dir, "avro_topic")
    return avro_feed(records, read_registry(spark, data_dir))


def read_json_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid orders from the JSON topic."""
    return accepted_orders(read_json_feed(spark, data_dir).decoded())


def read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid entities from the Avro topic."""
    return accepted_entities(read_avro_feed(spark, data_dir).decoded())


def read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mixed topic, decoding each record according to its type header."""
    return decode_typed_records(read_input(spark, data_dir, "mixed_topic"))
