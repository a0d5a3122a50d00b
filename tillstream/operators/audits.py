"""Topic data quality audits: completeness, duplicates, schema usage and field drift."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, floor_time, shift_timestamp, utc_date
from tillstream.functions.strict_json import top_level_fields
from tillstream.operators.groups import with_group_totals
from tillstream.operators.json_ingest import ORDER_SHAPE
from tillstream.operators.ordered import next_value, with_window_measures
from tillstream.schemas import POSITION_COLUMNS
from tillstream.sources.scratch import checkpoint_dataframe

# Deduplication key for order events, independent of partition and offset.
EVENT_COLUMNS = (
    "record_key",
    "event_time",
    "order_id",
    "customer_id",
    "quantity",
    "price",
    "event_type",
    "status",
    "order_ts",
)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, adding a column with the name of each row's source."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate identical records and count their occurrences in ``deliveries``."""
    return records.groupBy(*records.columns).agg(F.count("*").alias("deliveries"))


def audit_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report the offset range, redeliveries and offset gaps for each topic partition.

    Each task pre-aggregates its offsets into 64-bit bitmaps, so only the bitmaps are shuffled.
    """
    partition_keys = ["source_table", "partition_no"]
    offset = F.col("record_offset")
    positions = {
        name: topic.select(*POSITION_COLUMNS) for name, topic in topics.items()
    }
    bitmaps = (
        union_with_label(positions, "source_table")
        .groupBy(*partition_keys, offset.bitwiseAND(~63).alias("base"))
        .agg(
            F.bin(F.bit_or(F.expr("1L << int(record_offset & 63)"))).alias("bits"),
            F.count("*").alias("rows"),
        )
    )
    # The binary string starts at the highest offset and omits leading zeros.
    last_offset = F.col("base") + (F.length("bits") - 1)
    trimmed_bits = F.rtrim("bits", F.lit("0"))
    offset_ranges = bitmaps.select(
        *partition_keys,
        "rows",
        (last_offset - F.length(trimmed_bits) + 1).alias("first"),
        last_offset.alias("last"),
        F.transform(F.split(trimmed_bits, "1+"), lambda zeros: F.length(zeros)).alias(
            "gaps"
        ),
    )
    next_first = next_value(F.col("first"))
    with_next = with_window_measures(
        checkpoint_dataframe(offset_ranges),
        partition_keys,
        ["first"],
        next_first=next_first,
    )
    gap_after = F.coalesce(F.col("next_first") - F.col("last") - 1, F.lit(0))
    gaps = F.array_remove(F.concat("gaps", F.array(gap_after)), 0)
    missing_count = F.sum(
        F.aggregate("gaps", F.lit(0).cast("bigint"), lambda acc, gap: acc + gap)
    )
    distinct_count = F.max("last") - F.min("first") - missing_count + 1
    return (
        with_next.withColumn("gaps", gaps)
        .groupBy(*partition_keys)
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - distinct_count).alias("redelivered_count"),
            missing_count.alias("missing_count"),
            F.sum(F.size("gaps")).alias("gap_count"),
            F.coalesce(F.max(F.array_max("gaps")), F.lit(0)).alias("largest_gap"),
        )
    )


def find_time_gaps(topics: Mapping[str, DataFrame], threshold: timedelta) -> DataFrame:
    """Find event-time gaps longer than ``threshold`` between consecutive records of each topic."""
    event_times = {name: topic.select("event_time") for name, topic in topics.items()}
    # Such a gap cannot fit in a threshold-sized bucket, so only each bucket's min and max matter.
    buckets = (
        union_with_label(event_times, "source_table")
        .groupBy("source_table", floor_time("event_time", threshold).alias("slot"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    next_event_time = F.lead("first").over(
        Window.partitionBy("source_table").orderBy("slot")
    )
    gaps = buckets.select(
        "source_table",
        F.col("last").alias("silent_from"),
        next_event_time.alias("silent_until"),
        (F.unix_millis(next_event_time) - F.unix_millis("last")).alias("silent_ms"),
    )
    return gaps.filter(
        F.col("silent_until") > shift_timestamp("silent_from", threshold)
    )


def measure_duplicate_impact(orders: DataFrame) -> DataFrame:
    """Count hourly redeliveries and producer retries, with sales before and after deduplication."""
    hourly_orders = orders.withColumn("window_start", floor_time("event_time", HOUR))
    raw_totals = hourly_orders.groupBy("window_start").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*POSITION_COLUMNS).alias("record_count"),
        F.sum("price").alias("counted_sales"),
    )
    deduplicated_totals = (
        hourly_orders.select("window_start", *EVENT_COLUMNS)
        .distinct()
        .groupBy("window_start")
        .agg(F.count("*").alias("event_count"), F.sum("price").alias("true_sales"))
    )
    return raw_totals.join(deduplicated_totals, "window_start").select(
        "window_start",
        "row_count",
        (F.col("row_count") - F.col("record_count")).alias("redelivered_count"),
        (F.col("record_count") - F.col("event_count")).alias("retried_count"),
        "event_count",
        "counted_sales",
        "true_sales",
    )


def summarize_schema_usage(decoded: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Count total and valid decoded Avro records per day and schema id."""
    usage = decoded.groupBy(
        utc_date("event_time").alias("event_date"), "schema_id"
    ).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.isnull("reject_reason")).alias("accepted_count"),
        F.max("event_time").alias("last_seen"),
    )
    return usage.join(schema_versions, "schema_id", "left").select(
        "event_date", "schema_id", "subject", "schema_version", *usage.columns[2:]
    )


def summarize_field_drift(records: DataFrame) -> DataFrame:
    """Count, per day, the JSON objects in which each top-level field is present, null or absent."""

    def build_non_null_entries(*names: str | None) -> Column:
        entries = F.array(*(F.struct(F.lit(name), F.lit(False)) for name in names))
        return entries.cast("array<struct<field_name: string, is_null: boolean>>")

    payload = F.col("record_value").cast("string")
    fast_path = F.when(
        ORDER_SHAPE.is_usual_and_complete(payload),
        build_non_null_entries(*ORDER_SHAPE.names),
    )
    # Append a sentinel entry with a null name to each object. Its count is the daily object total.
    fields = F.concat(
        fast_path.otherwise(top_level_fields(payload)), build_non_null_entries(None)
    )
    field_counts = checkpoint_dataframe(
        records.select(utc_date("event_time").alias("event_date"), F.inline(fields))
        .groupBy("event_date", "field_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("is_null").alias("null_count"),
        )
    )
    with_daily_totals = with_group_totals(
        field_counts, ["event_date"], objects=F.max("record_count")
    )
    return with_daily_totals.filter(F.isnotnull("field_name")).select(
        "event_date",
        "field_name",
        F.col("field_name").isin(*ORDER_SHAPE.names).alias("is_known"),
        "record_count",
        "null_count",
        (F.col("objects") - F.col("record_count")).alias("absent_count"),
    )
