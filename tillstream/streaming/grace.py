"""Window tables that reject late orders by per-partition stream time, regardless of batching.

The stream must deliver each topic partition in offset order, as a broker does.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import shift_timestamp
from tillstream.operators.lateness import summarize_window_arrivals, with_too_late_flag
from tillstream.operators.windows import (
    COUNT_WINDOW,
    SALES_WINDOW,
    WINDOW_LIFETIME,
    customer_sales,
    order_counts,
)
from tillstream.schemas import ORDER, POSITION_COLUMNS
from tillstream.sources.scratch import stage_to_parquet
from tillstream.sources.tables import (
    StoredTable,
    TableSpec,
    history_table,
    keyed_table,
    totals_table,
)
from tillstream.streaming.branches import JSON_SALES
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.merging import get_time_range

ARRIVAL_SCHEMA = """
    partition_no int, window_start timestamp,
    first_offset bigint, last_offset bigint, record_count bigint
"""
_WINDOW_TOTAL_SCHEMA = (
    "window_start timestamp, window_end timestamp, order_count bigint"
)

SALES_ARRIVALS = history_table("sales_window_arrivals", ARRIVAL_SCHEMA, "window_start")
ON_TIME_SALES = totals_table(
    "timely_customer_sales",
    JSON_SALES.schema,
    ["total_sales", "order_count"],
    "window_start",
)
LATE_ORDERS = TableSpec("late_orders", ORDER)

COUNT_ARRIVALS = history_table("count_window_arrivals", ARRIVAL_SCHEMA, "window_start")
OPEN_WINDOWS = keyed_table("open_window_counts", _WINDOW_TOTAL_SCHEMA, ["window_start"])
CLOSED_WINDOWS = TableSpec(
    "closed_window_counts", _WINDOW_TOTAL_SCHEMA, dated_by="window_start"
)


def start_on_time_sales(
    streams: StreamGroup, orders: DataFrame, lifetime: timedelta = WINDOW_LIFETIME
) -> StoredTable:
    """Maintain hourly customer sales, writing orders for closed windows to `LATE_ORDERS`."""
    name = ON_TIME_SALES.name
    sales, late_orders, arrivals = streams.tables(
        name, ON_TIME_SALES, LATE_ORDERS, SALES_ARRIVALS
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged, _ = _flag_late_records(
            batch_df, batch_id, arrivals, SALES_WINDOW, lifetime
        )
        late_orders.append(flagged.filter("is_too_late"), batch_id)
        sales.append(customer_sales(flagged.filter(~F.col("is_too_late"))), batch_id)

    streams.start(name, orders, merge_batch)
    return sales


def emit_closed_windows(
    streams: StreamGroup,
    orders: DataFrame,
    partition_count: int,
    lifetime: timedelta = WINDOW_LIFETIME,
) -> StoredTable:
    """Append each ten-second window's order count once, after it closes in all topic partitions."""
    name = CLOSED_WINDOWS.name
    closed_windows, open_windows, arrivals = streams.tables(
        name, CLOSED_WINDOWS, OPEN_WINDOWS, COUNT_ARRIVALS
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged, since = _flag_late_records(
            batch_df, batch_id, arrivals, COUNT_WINDOW, lifetime
        )
        # An on-time record can be redelivered after its window has been emitted.
        new_counts = order_counts(flagged.filter(~F.col("is_too_late")), keys=[]).join(
            closed_windows.read(since=since, before_batch=batch_id),
            "window_start",
            "anti",
        )
        previous_counts = open_windows.read(before_batch=batch_id)
        totals = stage_to_parquet(
            previous_counts.unionByName(new_counts)
            .groupBy("window_start", "window_end")
            .agg(F.sum("order_count").alias("order_count"))
        )
        recent_arrivals = arrivals.read(
            since=get_time_range(totals, "window_start").earliest
        )
        watermark = get_global_watermark(recent_arrivals, partition_count)
        is_closed = F.coalesce(
            shift_timestamp("window_start", lifetime) <= watermark, F.lit(False)
        )
        closed_windows.append(totals.filter(is_closed), batch_id)
        open_windows.upsert(
            totals.filter(~is_closed), batch_id, replacing=previous_counts
        )

    streams.start(
        name, orders.select(*POSITION_COLUMNS, "event_time", "record_key"), merge_batch
    )
    return closed_windows


def _flag_late_records(
    batch_df: DataFrame,
    batch_id: int,
    arrivals: StoredTable,
    window_size: timedelta,
    lifetime: timedelta,
) -> tuple[DataFrame, Column]:
    """Record the batch's arrivals; return its rows with ``is_too_late`` and its earliest window."""
    arrivals.append(summarize_window_arrivals(batch_df, window_size), batch_id)
    since = get_time_range(arrivals.read_batch(batch_id), "window_start").earliest
    return (
        with_too_late_flag(batch_df, arrivals.read(since=since), window_size, lifetime),
        since,
    )


def get_global_watermark(arrivals: DataFrame, partition_count: int) -> Column:
    """Return the latest window start reached by all partitions, or null if any has no arrivals."""
    stream_times = arrivals.groupBy("partition_no").agg(
        F.max("window_start").alias("reached")
    )
    watermark = F.when(F.count("*") >= partition_count, F.min("reached"))
    return get_time_range(
        stream_times.agg(watermark.alias("reached")), "reached"
    ).latest
