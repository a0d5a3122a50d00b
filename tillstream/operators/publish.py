"""Serialize typed orders and alerts as topic records, keeping each row's partition and offset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.avro_decode import unscaled_decimal
from tillstream.functions.avro_encode import (
    default_value,
    null_value,
    with_encoded_record,
)
from tillstream.functions.avro_schema import AvroField, AvroSchema
from tillstream.functions.records import headers_literal
from tillstream.operators.avro_ingest import CENTS_LIMIT, decode_avro_entities
from tillstream.operators.json_ingest import INITIAL_STATUS, ORDER_TYPE, TYPE_HEADER
from tillstream.schemas import POSITION_COLUMNS
from tillstream.sources.registry import SchemaRegistry

# The timestamp format that other services expect in JSON payloads.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}


@dataclass(frozen=True)
class Topics:
    """Topic names used by the service. The defaults match what other services expect."""

    orders: str = "orders"
    avro_orders: str = "orders-avro"
    high_value: str = "high-value-orders"
    alerts: str = "fraud-alerts"


DEFAULT_TOPICS = Topics()


def json_order_records(
    orders: DataFrame, topic: str = DEFAULT_TOPICS.orders
) -> DataFrame:
    """Serialize orders as JSON producer records, keyed by order id and with a type header."""
    type_header = headers_literal(**{TYPE_HEADER: ORDER_TYPE})
    return _to_topic_records(
        orders, "order_id", _order_to_json(), F.lit(topic), type_header
    )


def to_routed_order_records(
    orders: DataFrame, topic: str = DEFAULT_TOPICS.high_value
) -> DataFrame:
    """Serialize routed orders as JSON records with their input key and no type header."""
    return _to_topic_records(
        orders, "record_key", _order_to_json(), F.lit(topic), headers_literal()
    )


def to_alert_records(
    alerts: DataFrame, topic: str = DEFAULT_TOPICS.alerts
) -> DataFrame:
    """Serialize fraud alerts as JSON records with the key of the order that triggered them."""
    payload = _to_json(
        orderId="order_id",
        customerId="customer_id",
        reason="reason",
        severity="severity",
        timestamp="alert_ts",
    )
    return _to_topic_records(
        alerts, "record_key", payload, F.lit(topic), headers_literal()
    )


def validate_avro_prices(orders: DataFrame) -> DataFrame:
    """Set ``reject_reason`` for prices with fractional cents or outside the Avro schema's range."""
    cents = F.col("price") * 100
    has_fractional_cents = cents != F.floor(cents)
    is_out_of_range = F.abs(cents) >= CENTS_LIMIT
    reason = F.when(has_fractional_cents, "needs_rounding").when(
        is_out_of_range, "price_range"
    )
    return orders.withColumn("reject_reason", reason)


def avro_order_records(
    orders: DataFrame, schema: AvroSchema, topic: str = DEFAULT_TOPICS.avro_orders
) -> DataFrame:
    """Serialize orders with validated prices as new, pending Avro entities, keyed by order id.

    Any other schema fields are set to null, or to their default if they are not nullable.
    """
    values = {
        **{
            field.name: null_value(field)
            for field in schema.fields
            if field.is_nullable
        },
        "orderId": F.col("order_id"),
        "customerId": F.col("customer_id"),
        "quantity": F.col("quantity"),
        "price": F.col("price") * 100,
        "status": F.lit(INITIAL_STATUS),
        "createdAt": F.unix_millis("event_time"),
        "updatedAt": F.unix_millis("event_time"),
        "version": F.lit(1),
    }
    encoded = with_encoded_record(orders, "payload", schema, values)
    mismatch_error = F.raise_error(f"schema {schema.schema_id} cannot hold a new order")
    return _to_topic_records(
        encoded,
        "order_id",
        F.coalesce("payload", mismatch_error),
        F.lit(topic),
        headers_literal(),
    )


def migrate_to_latest_schema(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Re-encode Avro records with the latest order schema and add their ``old_schema_id``.

    Fields are matched by name; those missing from the writer schema use the new schema's default.
    Records that cannot be migrated keep their original payload and get a ``reject_reason``.
    """
    latest_schema = registry.latest_order_schema()
    writer_schemas = registry.writer_schemas()

    def migrate_field(field: AvroField) -> Column:
        value = F.col("wire")[field.name]
        if field.family == "text":
            value = value.cast("string")
        elif field.family == "decimal":
            value = unscaled_decimal(value)
        ids_without_field = [
            schema.schema_id for schema in writer_schemas if not schema.has(field)
        ]
        return F.when(
            F.col("schema_id").isin(ids_without_field), default_value(field)
        ).otherwise(value)

    decoded = decode_avro_entities(records, registry, also=latest_schema.fields)
    values = {field.name: migrate_field(field) for field in latest_schema.fields}
    reason = F.coalesce("reject_reason", F.when(F.isnull("payload"), "schema_mismatch"))
    payload = F.when(reason.isNull(), F.col("payload")).otherwise(F.col("record_value"))
    return (
        with_encoded_record(decoded, "payload", latest_schema, values)
        .withColumns({"record_value": payload, "reject_reason": reason})
        .select(
            *records.columns, F.col("schema_id").alias("old_schema_id"), "reject_reason"
        )
    )


def _order_to_json() -> Column:
    return _to_json(
        orderId="order_id",
        customerId="customer_id",
        quantity="quantity",
        price="price",
        eventType="event_type",
        status="status",
        timestamp="order_ts",
    )


def _to_json(**columns: str) -> Column:
    fields = (F.col(column).alias(name) for name, column in columns.items())
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def _to_topic_records(
    df: DataFrame, key_col: str, payload: Column, topic: Column, record_headers: Column
) -> DataFrame:
    return df.select(
        F.col(key_col).cast("binary").alias("record_key"),
        payload.cast("binary").alias("record_value"),
        topic.alias("topic"),
        *POSITION_COLUMNS,
        "event_time",
        record_headers.alias("headers"),
    )
