"""Order counts and sales per key and tumbling window, for batch and streaming DataFrames.

Windows are epoch-aligned and use the record's event time by default. Sales are the sum of price,
not of price times quantity.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_interval_string,
    shift_timestamp,
)
from tillstream.schemas import LARGE_SALES_TYPE, SALES_TYPE

COUNT_WINDOW = 10 * SECOND
SALES_WINDOW = HOUR
SLIDING_WINDOW = 5 * MINUTE
# Where retention applies: how long from its start a window accepts late orders and stays queryable.
WINDOW_LIFETIME = DAY


def order_count() -> Column:
    """Return an aggregate expression for the number of orders."""
    return F.count("*").alias("order_count")


def total_sales(amount: Column | str = "price") -> Column:
    """Return an aggregate expression for the exact sales total."""
    return F.sum(amount).cast(SALES_TYPE).alias("total_sales")


def filter_keyed_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null record key, which are excluded from tables keyed by it."""
    return orders.filter(F.isnotnull("record_key"))


def aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    measures: Sequence[Column],
    time_col: str = "event_time",
) -> DataFrame:
    """Aggregate per key and tumbling window. No watermark is set, so late orders still count."""
    totals = df.groupBy(*keys, F.window(time_col, to_interval_string(size))).agg(
        *measures
    )
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return totals.select(*keys, *bounds, *totals.columns[len(keys) + 1 :])


def order_counts(
    orders: DataFrame,
    keys: Sequence[str] = ("record_key",),
    size: timedelta = COUNT_WINDOW,
) -> DataFrame:
    """Count keyed orders per key and window, or per window only if ``keys`` is empty."""
    return aggregate_by_window(filter_keyed_orders(orders), keys, size, [order_count()])


def customer_sales(orders: DataFrame, size: timedelta = SALES_WINDOW) -> DataFrame:
    """Aggregate sales and order count per customer and window."""
    measures = [total_sales(), order_count()]
    return aggregate_by_window(orders, ["customer_id"], size, measures)


def customer_statistics(orders: DataFrame) -> DataFrame:
    """Aggregate all-time sales and order count per customer."""
    return orders.groupBy("customer_id").agg(total_sales(), order_count())


def aggregate_sliding_windows(
    panes: DataFrame, size: timedelta = SLIDING_WINDOW, slide: timedelta = COUNT_WINDOW
) -> DataFrame:
    """Compute sliding-window totals from tumbling ``panes`` of length ``slide``.

    Only the pre-aggregated panes are replicated across overlapping windows, not individual orders.
    """
    window = F.window(
        "window_start", to_interval_string(size), to_interval_string(slide)
    )
    totals = panes.groupBy(window["start"].alias("window_start")).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_sales").cast(LARGE_SALES_TYPE).alias("total_sales"),
    )
    window_end = shift_timestamp("window_start", size).alias("window_end")
    return totals.select("window_start", window_end, "order_count", "total_sales")
