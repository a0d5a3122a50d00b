"""Stream time and late record detection.

A record's stream time is the maximum event time in its topic partition up to its own offset. It
depends only on the log, unlike Spark's watermark, which also depends on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    HOUR,
    MILLISECOND,
    floor_time,
    to_micros,
    shift_timestamp,
    utc_date,
    window_number,
)
from tillstream.operators.groups import skew_aware_left_join
from tillstream.operators.ordered import running_max, with_window_measures
from tillstream.operators.windows import (
    COUNT_WINDOW,
    SALES_WINDOW,
    WINDOW_LIFETIME,
    order_count,
    total_sales,
)
from tillstream.schemas import LARGE_SALES_TYPE, POSITION_COLUMNS, RECORD_SORT_COLUMNS


def with_stream_time(records: DataFrame) -> DataFrame:
    """Add ``stream_time`` and ``lateness_ms`` (stream time minus event time, rounded down)."""
    stream_time_df = with_window_measures(
        records,
        ["partition_no"],
        ["record_offset"],
        stream_time=running_max(F.col("event_time")),
    )
    lateness_micros = F.unix_micros("stream_time") - F.unix_micros("event_time")
    lateness_ms = F.call_function("div", lateness_micros, F.lit(to_micros(MILLISECOND)))
    return stream_time_df.withColumn("lateness_ms", lateness_ms)


def find_late_records(
    orders: DataFrame, lifetime: timedelta = WINDOW_LIFETIME
) -> DataFrame:
    """Return distinct out-of-order records and whether their count and sales windows had closed."""

    def is_window_closed(window_size: timedelta) -> Column:
        return F.col("stream_time") >= shift_timestamp(
            floor_time("event_time", window_size), lifetime
        )

    stream_time_df = with_stream_time(
        orders.select(*POSITION_COLUMNS, "order_id", "event_time")
    )
    late_records = stream_time_df.filter(
        F.col("event_time") < F.col("stream_time")
    ).distinct()
    return late_records.withColumns(
        {
            "count_window_closed": is_window_closed(COUNT_WINDOW),
            "sales_window_closed": is_window_closed(SALES_WINDOW),
        }
    )


def compute_losses_by_lifetime(
    orders: DataFrame, lifetime_hours: Sequence[int]
) -> DataFrame:
    """Compute the late orders and sales that hourly windows would drop for each given lifetime."""
    stream_time_df = with_stream_time(orders.select(*RECORD_SORT_COLUMNS, "price"))
    window_age = window_number("stream_time", HOUR) - window_number("event_time", HOUR)
    totals_by_age = stream_time_df.groupBy(window_age.alias("age")).agg(
        order_count(), total_sales()
    )

    def sum_dropped(measure: str) -> Column:
        return F.sum(
            F.when(F.col("age") >= F.col("lifetime_hours"), F.col(measure)).otherwise(0)
        )

    return (
        totals_by_age.withColumn(
            "lifetime_hours", F.explode(F.lit(list(lifetime_hours)))
        )
        .groupBy("lifetime_hours")
        .agg(
            sum_dropped("order_count").alias("refused_count"),
            sum_dropped("total_sales").cast(LARGE_SALES_TYPE).alias("refused_sales"),
            (sum_dropped("order_count") / F.sum("order_count")).alias("refused_share"),
        )
    )


def summarize_clock_offsets(records: DataFrame) -> DataFrame:
    """Count records by ``feed`` and clock offset (``sender_time`` minus ``event_time``).

    ``offset_minutes`` is rounded to the nearest 15 minutes, so a sender that labels local time as
    UTC appears under its time zone's offset. It is null beyond 14 hours, the largest zone offset.
    """
    offset_seconds = F.unix_seconds("sender_time") - F.unix_seconds("event_time")
    rounded_minutes = F.floor(offset_seconds / 900 + 0.5) * 15
    offset = F.when(
        F.abs(rounded_minutes) <= 14 * 60, rounded_minutes.cast("int")
    ).alias("offset_minutes")
    return records.groupBy("feed", offset).agg(
        F.count("*").alias("record_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def aggregate_daily_loads(orders: DataFrame) -> DataFrame:
    """Aggregate hourly customer sales by ``load_date``, the UTC arrival date in stream time."""
    stream_time_df = with_stream_time(
        orders.select(*POSITION_COLUMNS, "event_time", "customer_id", "price")
    )
    return stream_time_df.groupBy(
        utc_date("stream_time").alias("load_date"),
        "customer_id",
        floor_time("event_time", SALES_WINDOW).alias("window_start"),
    ).agg(total_sales(), order_count())


def summarize_window_arrivals(records: DataFrame, window_size: timedelta) -> DataFrame:
    """Return the record count and the first and last offset per topic partition and window."""
    window_start = floor_time("event_time", window_size).alias("window_start")
    return records.groupBy("partition_no", window_start).agg(
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.count("*").alias("record_count"),
    )


def with_too_late_flag(
    records: DataFrame,
    arrivals: DataFrame,
    window_size: timedelta,
    lifetime: timedelta = WINDOW_LIFETIME,
) -> DataFrame:
    """Add ``window_start`` and ``is_too_late``, true if the record arrived after its window closed.

    ``arrivals`` is the output of `summarize_window_arrivals` for these and all earlier records.
    Within a partition, a window closes at the first offset of any window that starts at least
    ``lifetime`` after it. This avoids sorting the records and gives a redelivered record the same
    flag as the original.
    """
    if lifetime % window_size:
        raise ValueError("a window's lifetime must be a multiple of its size")
    windows = arrivals.groupBy("partition_no", "window_start").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("record_count").alias("record_count"),
    )
    # Each partition has only one row per window here, regardless of its record count.
    closing_frame = (
        Window.partitionBy("partition_no")
        .orderBy(F.unix_micros("window_start").desc())
        .rangeBetween(Window.unboundedPreceding, -to_micros(lifetime))
    )
    windows_with_late_data = (
        windows.withColumn("closed_at", F.min("first_offset").over(closing_frame))
        .filter(F.col("last_offset") >= F.col("closed_at"))
        .drop("first_offset", "last_offset")
    )
    windowed = records.withColumn("window_start", floor_time("event_time", window_size))
    joined = skew_aware_left_join(
        windowed,
        windows_with_late_data,
        ["partition_no", "window_start"],
        "record_count",
    )
    is_too_late = F.coalesce(F.col("record_offset") >= F.col("closed_at"), F.lit(False))
    return joined.select(*windowed.columns, is_too_late.alias("is_too_late"))
