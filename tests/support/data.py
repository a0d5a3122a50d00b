"""Builders for small input tables. All orders, customers and payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tillstream.operators.json_ingest import ALERT_TYPE, ORDER_TYPE, TYPE_HEADER

START = datetime(2024, 1, 1, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3600, 86400

_offsets = count()


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` after 2024-01-01 00:00 UTC."""
    return START + timedelta(seconds=seconds)


def make_order(seconds=0, customer="c", price=1, quantity=1, **columns):
    """Build an order feed row with a unique offset and order ID, unless overridden."""
    offset = next(_offsets)
    order_id = columns.get("order_id", f"o{offset:06d}")
    return {
        "partition_no": 0,
        "record_offset": offset,
        "event_time": timestamp_at(seconds),
        "record_key": order_id,
        "order_id": order_id,
        "customer_id": customer,
        "quantity": quantity,
        "price": Decimal(str(price)),
        "event_type": "ORDER_CREATED",
        "status": "PENDING",
        "order_ts": timestamp_at(int(seconds)).replace(tzinfo=None),
    } | columns


def record(value, seconds=0, **columns):
    """Build a topic record with a unique offset."""
    metadata = {
        "partition_no": 0,
        "record_offset": next(_offsets),
        "event_time": timestamp_at(seconds),
    }
    return {
        "record_key": "k",
        "record_value": value,
        "topic": "t",
        **metadata,
    } | columns


def make_order_json(**fields):
    """Build a minimal valid JSON order, with ``fields`` added or overridden."""
    return json.dumps(
        {"orderId": "o1", "customerId": "c1", "quantity": 5, "price": 99.99} | fields
    )


def make_typed_record(record_type, value, seconds=0):
    """Build a mixed-topic record with the type header for an 'order' or an 'alert'."""
    type_id = {"order": ORDER_TYPE, "alert": ALERT_TYPE}[record_type]
    return record(
        value, seconds, headers=[{"header_key": TYPE_HEADER, "header_value": type_id}]
    )


def make_change_record(op, seconds=0, before=None, **fields):
    """Build a CDC record from order ``fields``; ``before`` overrides them in the before image."""
    images = {"before" if op == "d" else "after": json.loads(make_order_json(**fields))}
    if before is not None:
        images["before"] = json.loads(make_order_json(**fields | before))
    return record(
        json.dumps(
            {"op": op, "ts_ms": int(timestamp_at(seconds).timestamp() * 1000)} | images
        )
    )


def create_arrow_table(rows, schema):
    """Create an Arrow table from dictionaries and a Spark DDL schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows, schema):
    """Create a DataFrame from dictionaries and a Spark DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)
