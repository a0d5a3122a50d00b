"""Topic audits for missing records, duplicates, inconsistencies and schema drift."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.clock import MINUTE
from tillstream.operators import audits
from tillstream.operators.entities import reconcile_orders
from tillstream.plans.common import (
    read_avro_feed,
    read_entities,
    read_json_orders,
    read_orders,
)
from tillstream.sources.inputs import read_input

TOPIC_TABLES = ("order_feed", "json_topic", "avro_topic", "mixed_topic", "change_topic")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landed topics for completeness, reporting offset gaps and redeliveries per partition.

    Only partitions and offsets are read. Offsets before a partition's first observed offset do not
    count as missing.
    """
    return audits.audit_offsets(_read_topics(spark, data_dir))


def topic_outages(
    spark: SparkSession, data_dir: str, gap_threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find each topic's long periods without records, which explain drops in the count comparison.

    Returns one row per gap longer than ``gap_threshold`` between consecutive record timestamps,
    across all of the topic's partitions.
    """
    return audits.find_time_gaps(_read_topics(spark, data_dir), gap_threshold)


def duplicate_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redeliveries and producer retries inflate hourly counts and sales.

    A redelivery repeats a partition and offset; a retry is the same event at a different partition
    or offset. The live tables count both, so this quantifies their overcount.
    """
    return audits.measure_duplicate_impact(read_orders(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders between the JSON and Avro topics while producers dual-write.

    ``outcome`` names the missing side or the first mismatched field. Every outcome should be
    'equal' before either topic is retired.
    """
    return reconcile_orders(
        read_json_orders(spark, data_dir), read_entities(spark, data_dir)
    )


def avro_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage of each Avro schema and how many of its records decode successfully.

    A schema that has been unused for a long time can be retired. Records with invalid wire-format
    framing have a null schema id.
    """
    versions = read_input(spark, data_dir, "schema_versions")
    return audits.summarize_schema_usage(
        read_avro_feed(spark, data_dir).decoded(), versions
    )


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields producers write each day, including unknown ones dropped at ingest.

    Only top-level fields are considered. For each field and day, counts the objects in which it is
    present, null or missing.
    """
    return audits.summarize_field_drift(read_input(spark, data_dir, "json_topic"))


def _read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in TOPIC_TABLES}
