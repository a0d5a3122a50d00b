"""Late data jobs: out-of-order audits, windows with grace periods and incremental load merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import ntz_to_utc
from tillstream.operators import lateness
from tillstream.operators.audits import union_with_label
from tillstream.operators.sales import compare_sales_by_time_source
from tillstream.plans.common import read_entities, read_orders
from tillstream.sources.inputs import stream_input
from tillstream.sources.workspace import Workspace
from tillstream.streaming.grace import emit_closed_windows, start_on_time_sales
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.loads import merge_daily_loads


def late_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order records and flag those that missed a one-day window lifetime.

    A record is late if an earlier record in its partition has a later event time. Each is listed
    once, with its lateness and whether its count and sales windows had closed.
    """
    return lateness.find_late_records(read_orders(spark, data_dir))


def record_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly counts and sales windowed by record timestamp and by sender timestamp.

    This shows why windows use the record timestamp: sender clocks may be skewed or in other time
    zones. ``moved_count`` counts the orders whose sender timestamp falls in a different hour.
    """
    return compare_sales_by_time_source(read_orders(spark, data_dir))


def sender_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sender clock offsets to detect local times mislabeled as UTC.

    Returns one row per feed and offset, in 15-minute increments. The offset is null if it does not
    correspond to any time zone.
    """
    sent_at = ntz_to_utc(F.col("order_ts"))
    timestamps = {
        "orders": read_orders(spark, data_dir).select("event_time", sent_at),
        "avro": read_entities(spark, data_dir).select("event_time", "updated_at"),
    }
    normalized = {
        feed: df.toDF("event_time", "sender_time") for feed, df in timestamps.items()
    }
    return lateness.summarize_clock_offsets(union_with_label(normalized, "feed"))


def window_lifetime_sweep(
    spark: SparkSession,
    data_dir: str,
    lifetime_hours: Sequence[int] = (1, 2, 6, 12, 24, 48, 72),
) -> DataFrame:
    """Compute the orders and sales that hourly windows would drop for each window lifetime.

    Returns one row per lifetime, showing the trade-off between state size and dropped late data.
    """
    return lateness.compute_losses_by_lifetime(
        read_orders(spark, data_dir), lifetime_hours
    )


def stream_sales_with_grace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly customer sales, rejecting orders arriving a day or more after window start.

    Lateness is measured against each partition's stream time, so micro-batch boundaries do not
    affect the result. Rejected orders are written to a late-orders table.
    """
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        sales = start_on_time_sales(
            streams, stream_input(spark, data_dir, "order_feed")
        )
    return sales.read()


def stream_closed_window_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit the final order count for each ten-second window once, after the window closes.

    A window closes when every partition's stream time is a day past the window start. The table is
    append-only, for consumers that cannot handle updates.
    """
    partition_count = (
        read_orders(spark, data_dir).select("partition_no").distinct().count()
    )
    orders = stream_input(spark, data_dir, "order_feed")
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        closed_windows = emit_closed_windows(streams, orders, partition_count)
    return closed_windows.read()


def sales_table_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge pending daily loads into the sales table, oldest first.

    The job is safe to run at any time. Late rows for a previously merged day are added to that day
    without counting its load twice.
    """
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        sales = merge_daily_loads(streams, stream_input(spark, data_dir, "order_feed"))
    load_columns = {
        "load_count": F.size("load_dates").cast("bigint"),
        "last_load_date": F.array_max("load_dates"),
    }
    return sales.read().withColumns(load_columns).drop("load_dates")
