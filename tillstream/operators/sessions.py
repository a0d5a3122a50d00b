"""Sessionize each customer's orders using an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, floor_time, shift_timestamp
from tillstream.operators.windows import order_count, total_sales

SESSION_GAP = 30 * MINUTE


def build_session_fragments(
    orders: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate orders into partial sessions, one per customer and ``gap``-sized bucket."""
    return (
        orders.groupBy("customer_id", floor_time("event_time", gap).alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            order_count(),
            total_sales(),
        )
        .drop("slot")
    )


def merge_sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge fragments and existing sessions that are at most ``gap`` apart.

    A customer has at most one fragment per time bucket, so their window partition does not grow
    with order volume.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = F.coalesce(
        F.col("session_start") > shift_timestamp(max_previous_end, gap), F.lit(True)
    )
    return (
        fragments.withColumn("starts_session", starts_session)
        .withColumn("session_no", F.count_if("starts_session").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            total_sales("total_sales"),
        )
        .drop("session_no")
    )
