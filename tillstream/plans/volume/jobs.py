"""Order volume jobs: statistics call responses, count table queries, trends and surges."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    shift_timestamp,
)
from tillstream.operators import periods, sales, windows
from tillstream.operators.audits import union_with_label
from tillstream.operators.avro_ingest import to_order_events
from tillstream.operators.groups import Transform
from tillstream.operators.lateness import with_stream_time
from tillstream.operators.validation import filter_rejected
from tillstream.plans.common import read_avro_feed, read_json_feed, read_orders
from tillstream.schemas import RECORD_SORT_COLUMNS, SALES_TYPE
from tillstream.sources.inputs import read_input, stream_input
from tillstream.sources.scratch import cached
from tillstream.sources.tables import TableSpec
from tillstream.sources.workspace import Workspace
from tillstream.streaming import feeds
from tillstream.streaming.branches import count_table, sales_table
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.merging import get_time_range
from tillstream.streaming.order_streams import start_sliding_totals

# Statistics calls sum over all keys, so their table has one row per window, not one per order.
WINDOW_TOTALS = TableSpec(
    "window_totals",
    "window_start timestamp, window_end timestamp, order_count bigint",
    dated_by="window_start",
)
ORDER_COUNTS = count_table("order_counts", "record_key")
CUSTOMER_SALES = sales_table("customer_sales")


def order_count_comparison(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare the last five minutes' order count to the prior five for each JSON statistics call.

    All calls are served from a stored table of ten-second window counts. Orders with a null key are
    excluded. An increase from zero is reported as 100 percent.
    """
    feed = read_json_feed(spark, data_dir)
    counts = _store_window_totals(Workspace(spark, work_dir), feed, feed.accepted)
    return periods.compare_at_calls(counts, _read_stats_calls(spark, data_dir, "json"))


def avro_order_count_comparison(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare the last five minutes' order count to the prior five for each Avro statistics call.

    Same as `order_count_comparison`, except that records with a null key are included.
    """
    feed = read_avro_feed(spark, data_dir)
    counts = _store_window_totals(
        Workspace(spark, work_dir),
        feed,
        lambda decoded: to_order_events(feed.accepted(decoded)),
    )
    return periods.compare_at_calls(counts, _read_stats_calls(spark, data_dir, "avro"))


def order_count_comparison_as_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statistics call's point-in-time comparison from the orders received by then.

    An order's arrival time is taken to be its partition's stream time, so a late order is excluded
    from calls made before it arrived.
    """
    orders = read_orders(spark, data_dir).select(*RECORD_SORT_COLUMNS, "record_key")
    calls = read_input(spark, data_dir, "stats_calls")
    return periods.compare_point_in_time(with_stream_time(orders), calls)


def period_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in the last minute, five minutes, hour and day for each statistics call.

    A period includes every ten-second window that starts within it, in full. Orders with a null key
    are excluded. Returns one row per call and period length, with a zero count for empty periods.
    """
    counts = windows.order_counts(read_orders(spark, data_dir), keys=[])
    calls = read_input(spark, data_dir, "stats_calls")
    return periods.count_orders_by_period(
        counts, calls, [MINUTE, 5 * MINUTE, HOUR, DAY]
    )


def window_range_read(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: datetime = datetime(2024, 3, 3, 6, 0, tzinfo=UTC),
    until: datetime = datetime(2024, 3, 3, 12, 6, tzinfo=UTC),
) -> DataFrame:
    """Store ten-second counts per key and return the windows that start within a time range.

    Both bounds are inclusive and windows are not truncated. Only the date partitions within the
    range are scanned.
    """
    counts = Workspace(spark, work_dir).table(ORDER_COUNTS)
    counts.replace(windows.order_counts(read_orders(spark, data_dir)))
    return counts.read(timestamp_literal(since), timestamp_literal(until))


def window_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store both window tables, apply one-day retention, and return the retained windows.

    Windows expire in full, based on their start time. The cutoff is relative to the latest event
    time rather than wall-clock time, so a table is not emptied during a feed outage.
    """
    workspace = Workspace(spark, work_dir)
    orders = read_orders(spark, data_dir)
    cutoff = shift_timestamp(get_time_range(orders).latest, -windows.WINDOW_LIFETIME)
    retained = {}
    for store_name, spec, df in (
        ("counts", ORDER_COUNTS, windows.order_counts(orders)),
        ("sales", CUSTOMER_SALES, windows.customer_sales(orders)),
    ):
        table = workspace.table(spec)
        table.replace(df)
        table.expire(cutoff)
        total_sales = (
            F.col("total_sales") if "total_sales" in table.columns else F.lit(None)
        )
        retained[store_name] = table.read().select(
            F.col(spec.key[0]).alias("window_key"),
            "window_start",
            "order_count",
            total_sales.cast(SALES_TYPE).alias("total_sales"),
        )
    return union_with_label(retained, "store_name")


def order_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each five-minute period's order count to the previous one, over the full history.

    Unlike in statistics calls, periods do not overlap, so no order is double-counted. Orders with a
    null key are excluded. An empty period is included if it follows a non-empty one.
    """
    return periods.compute_count_trend(read_orders(spark, data_dir))


def order_surge_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive minutes that reach three times the previous hour's order rate.

    A minute also needs at least five orders, to avoid false alarms during low traffic. Returns one
    row per run, with its total and peak order counts.
    """
    return periods.detect_surges(read_orders(spark, data_dir))


def customer_activity_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customer count and top customer by order count per ten-second window.

    This distinguishes broad demand from a single high-volume customer. Ties are broken by the
    lowest customer id.
    """
    return sales.summarize_customer_activity(read_orders(spark, data_dir))


def order_volume_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exponentially smoothed hourly order rate as an activity baseline.

    The current hour has weight 0.1 and the previous rate 0.9. Hours without orders decay the rate
    but produce no row.
    """
    return sales.smooth_order_rates(read_orders(spark, data_dir))


def stream_sliding_order_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain order counts and sales totals over five-minute windows that slide every ten seconds.

    Each keyed order belongs to thirty windows, and a late order updates all of them.
    """
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        totals = start_sliding_totals(
            streams, stream_input(spark, data_dir, "order_feed")
        )
    return totals.read()


def _store_window_totals(
    workspace: Workspace, feed: feeds.Feed, to_orders: Transform
) -> DataFrame:
    with cached(feed.decoded()) as decoded:
        workspace.table(feed.quarantine).replace(filter_rejected(decoded))
        return workspace.store(
            WINDOW_TOTALS, windows.order_counts(to_orders(decoded), keys=[])
        )


def _read_stats_calls(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_input(spark, data_dir, "stats_calls").filter(F.col("feed") == feed)
