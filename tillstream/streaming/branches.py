"""The outputs that the order service derives from its feeds: routes, window tables, listeners."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillstream.functions.rules import DEFAULT_RULES, Rules
from tillstream.operators import fraud, publish, windows
from tillstream.operators.avro_ingest import first_version_view
from tillstream.operators.entities import ENTITY_STATE_COLUMNS, current_entities
from tillstream.operators.publish import DEFAULT_TOPICS
from tillstream.schemas import RECORD_SORT_COLUMNS, TOPIC_RECORD
from tillstream.sources.tables import TableSpec, keyed_table
from tillstream.streaming.feeds import Branch


def count_table(name: str, *keys: str) -> TableSpec:
    """Define a table of order counts per window and optional grouping keys."""
    schema = "".join(f"{key} string, " for key in keys)
    schema += "window_start timestamp, window_end timestamp, order_count bigint"
    return keyed_table(name, schema, [*keys, "window_start"], "window_start")


def sales_table(name: str) -> TableSpec:
    """Define a table of sales per customer and window."""
    schema = """
        customer_id string, window_start timestamp, window_end timestamp,
        total_sales decimal(34,6), order_count bigint
    """
    return keyed_table(name, schema, ["customer_id", "window_start"], "window_start")


HIGH_VALUE_ORDERS = TableSpec("high_value_topic", TOPIC_RECORD)
FRAUD_ALERTS = TableSpec("alert_topic", TOPIC_RECORD)
JSON_COUNTS = count_table("json_order_counts", "record_key")
JSON_TOTALS = count_table("json_order_totals")
JSON_SALES = sales_table("json_customer_sales")
AVRO_COUNTS = count_table("avro_order_counts", "order_id")
AVRO_TOTALS = count_table("avro_order_totals")
AVRO_SALES = sales_table("avro_customer_sales")
CUSTOMER_STATISTICS = keyed_table(
    "customer_statistics",
    "customer_id string, total_sales decimal(34,6), order_count bigint",
    ["customer_id"],
)
SMS_OUTBOX = TableSpec(
    "sms_outbox",
    "partition_no int, record_offset bigint, order_id string, customer_id string, channel string",
)
FIRST_VERSION_ORDERS = TableSpec(
    "first_version_orders",
    """
    partition_no int, record_offset bigint, order_id string, customer_id string, quantity int,
    price decimal(10,2), order_ts timestamp_ntz, status string, entity_version bigint
    """,
)
CURRENT_ENTITIES = keyed_table(
    "current_entities",
    """
    order_id string, customer_id string, quantity int, price decimal(10,2), status string,
    created_at timestamp, updated_at timestamp, entity_version bigint
    """,
    ["order_id"],
)

_SALES_COLUMNS = ("customer_id", "price", "event_time")


def high_value_route(
    rules: Rules = DEFAULT_RULES, topic: str = DEFAULT_TOPICS.high_value
) -> Branch:
    """Build the branch that routes high-value orders to their own topic."""

    def route(orders: DataFrame) -> DataFrame:
        return publish.to_routed_order_records(
            fraud.filter_high_value_orders(orders, rules), topic
        )

    return Branch(HIGH_VALUE_ORDERS, route)


def fraud_route(
    rules: Rules = DEFAULT_RULES, topic: str = DEFAULT_TOPICS.alerts
) -> Branch:
    """Build the branch that routes fraud alerts to the alert topic."""

    def route(orders: DataFrame) -> DataFrame:
        return publish.to_alert_records(fraud.build_fraud_alerts(orders, rules), topic)

    return Branch(FRAUD_ALERTS, route)


def sms_outbox(rules: Rules = DEFAULT_RULES) -> Branch:
    """Build the branch that emits one SMS request per high-value order."""
    return Branch(SMS_OUTBOX, partial(fraud.sms_requests, rules=rules))


def json_counts() -> Branch:
    """Build the branch that counts orders per record key and ten-second window."""
    return Branch(
        JSON_COUNTS, windows.order_counts, aggregates=("record_key", "event_time")
    )


def json_totals() -> Branch:
    """Build the branch that sums `json_counts` over all keys, giving one row per window."""
    count_orders = partial(windows.order_counts, keys=[])
    return Branch(JSON_TOTALS, count_orders, aggregates=("record_key", "event_time"))


def json_sales() -> Branch:
    """Build the branch that aggregates hourly sales per customer."""
    return Branch(JSON_SALES, windows.customer_sales, _SALES_COLUMNS)


def customer_statistics() -> Branch:
    """Build the branch that aggregates all-time sales per customer."""
    return Branch(
        CUSTOMER_STATISTICS, windows.customer_statistics, ("customer_id", "price")
    )


def avro_counts() -> Branch:
    """Build the branch that counts entity records per order ID and ten-second window.

    The record key is ignored.
    """
    count_entities = partial(_count_entities_per_window, keys=["order_id"])
    return Branch(AVRO_COUNTS, count_entities, aggregates=("order_id", "event_time"))


def avro_totals() -> Branch:
    """Build the branch that sums `avro_counts` over all orders."""
    count_entities = partial(_count_entities_per_window, keys=[])
    return Branch(AVRO_TOTALS, count_entities, aggregates=("event_time",))


def avro_sales() -> Branch:
    """Build the branch for hourly customer sales over entities, counting every order version."""
    return Branch(AVRO_SALES, windows.customer_sales, _SALES_COLUMNS)


def first_version_orders() -> Branch:
    """Build the branch that projects entities of any schema version onto the first version."""
    return Branch(FIRST_VERSION_ORDERS, first_version_view)


def latest_entities() -> Branch:
    """Build the branch that tracks each order's latest state by optimistic-lock version."""
    columns = ("order_id", *ENTITY_STATE_COLUMNS, *RECORD_SORT_COLUMNS)
    return Branch(CURRENT_ENTITIES, current_entities, aggregates=columns)


def _count_entities_per_window(entities: DataFrame, keys: list[str]) -> DataFrame:
    measures = [windows.order_count()]
    return windows.aggregate_by_window(entities, keys, windows.COUNT_WINDOW, measures)
