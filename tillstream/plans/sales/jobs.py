"""Sales reports over the full order history. Sales are the sum of price, ignoring quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import sales
from tillstream.operators.entities import aggregate_sales_across_feeds
from tillstream.operators.windows import customer_sales
from tillstream.plans.common import read_entities, read_json_orders, read_orders
from tillstream.sources.inputs import stream_input
from tillstream.sources.tables import TableSpec
from tillstream.sources.workspace import Workspace
from tillstream.streaming.group import StreamGroup
from tillstream.streaming.order_streams import (
    start_sessionization,
    start_throttled_notices,
)

HOURLY_SALES = TableSpec(
    "hourly_sales",
    """
    customer_id string, window_start timestamp, window_end timestamp,
    total_sales decimal(34,6), order_count bigint, total_value decimal(38,6)
    """,
    dated_by="window_start",
)
CUSTOMER_LOG = TableSpec(
    "customer_log",
    """
    record_key string, key_sequence bigint, previous_key string,
    order_id string, quantity int, price decimal(24,6), event_time timestamp
    """,
)


def customer_sales_hourly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of hourly sales and order value per customer.

    ``total_sales`` sums price and matches the streaming sales table; ``total_value`` sums price
    times quantity. The table is partitioned by date and overwritten on each run.
    """
    hourly_sales = sales.aggregate_sales_and_value(read_orders(spark, data_dir))
    return Workspace(spark, work_dir).store(HOURLY_SALES, hourly_sales)


def rekey_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rekey orders by customer and store them as a log for chronological replay per customer.

    ``key_sequence`` numbers each customer's rows consecutively from 1, so consumers can detect
    missing rows. The original key is kept in ``previous_key``.
    """
    customer_log = sales.build_customer_log(read_orders(spark, data_dir))
    return Workspace(spark, work_dir).store(CUSTOMER_LOG, customer_log)


def sales_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of each customer's hourly sales after every order.

    This is the sales table's changelog: the last update for an hour matches its row in that table.
    """
    return sales.build_sales_changelog(read_orders(spark, data_dir))


def customer_sales_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's hourly sales with the previous hour, including drops to zero.

    A customer has a row for each hour in which they ordered and for the following hour.
    """
    return sales.compare_hourly_sales(read_orders(spark, data_dir))


def top_customers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales for each hour.

    Ties are broken by lowest customer ID. ``hour_sales`` is the total across all customers, to show
    the top ten's share.
    """
    return sales.rank_top_customers(read_orders(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer and day, by customer, by day and overall.

    ``grain`` identifies the aggregation level; ``active_hours`` counts distinct hours with orders.
    """
    return sales.roll_up_sales(customer_sales(read_orders(spark, data_dir)))


def combined_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly customer sales across the JSON and Avro topics, deduplicating orders.

    Some producers write to both topics, so summing the two sales tables would double-count. The
    earliest record of each order is used, with ties resolved in favor of JSON.
    """
    return aggregate_sales_across_feeds(
        read_json_orders(spark, data_dir), read_entities(spark, data_dir)
    )


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's orders, ending a session after more than 30 minutes of inactivity.

    Open sessions are included. A late order can extend a session or merge two adjacent sessions.
    """
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        sessions = start_sessionization(
            streams, stream_input(spark, data_dir, "order_feed")
        )
    return sessions.read().drop("is_long")


def stream_notification_throttle(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Throttle high-value notifications to one per customer in any one-hour period.

    Suppressed notifications are counted but do not reset the throttle interval. A late order can
    shift subsequent notifications, so the table is updated rather than append-only.
    """
    with StreamGroup(Workspace(spark, work_dir)) as streams:
        notices = start_throttled_notices(
            streams, stream_input(spark, data_dir, "order_feed")
        )
    return notices.read()
