"""Parse and validate JSON payloads as typed orders and alerts. Bad payloads never fail a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import SECOND, floor_time, utc_wall_clock
from tillstream.functions.numerals import exact_decimal
from tillstream.functions.records import key_text, last_header
from tillstream.functions.rules import SEVERITIES
from tillstream.functions.strict_json import NUMBER, STRING, JsonFields, JsonSchema
from tillstream.operators.validation import accepted, with_validation_result
from tillstream.schemas import POSITION_COLUMNS

# The record type header, its supported values, and the defaults for a new order.
TYPE_HEADER = "__TypeId__"
ORDER_TYPE = "org.example.model.OrderEvent"
ALERT_TYPE = "org.example.model.FraudAlert"
CREATED_EVENT = "ORDER_CREATED"
INITIAL_STATUS = "PENDING"

ORDER_SHAPE = JsonSchema(
    {
        "orderId": STRING,
        "customerId": STRING,
        "quantity": NUMBER,
        "price": NUMBER,
        "eventType": STRING,
        "status": STRING,
        "timestamp": STRING,
    },
    often_absent=("eventType", "status", "timestamp"),
)
ALERT_SHAPE = JsonSchema(
    dict.fromkeys(("orderId", "customerId", "reason", "severity", "timestamp"), STRING),
    often_absent=("timestamp",),
)
REQUEST_SHAPE = JsonSchema({"customerId": STRING, "quantity": NUMBER, "price": NUMBER})

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_MARKED = "_marked"


def decode_json_orders(records: DataFrame) -> DataFrame:
    """Decode each payload into an ``order`` struct, setting ``reject_reason`` if invalid."""
    payload = F.col("record_value").cast("string")
    return with_order(records, ORDER_SHAPE.read(payload), payload.isNull())


def accepted_orders(decoded: DataFrame) -> DataFrame:
    """Return the valid orders from decoded records, with their key, position and event time."""
    return accepted(decoded).select(
        *POSITION_COLUMNS, "event_time", key_text(), "order.*"
    )


def get_valid_json_orders(records: DataFrame) -> DataFrame:
    """Decode JSON topic records and return the valid orders."""
    return accepted_orders(decode_json_orders(records))


def get_valid_json_alerts(records: DataFrame) -> DataFrame:
    """Decode JSON topic records and return the valid alerts."""
    decoded = _with_alert(records, F.col("record_value").cast("string"))
    return accepted(decoded).select(
        *POSITION_COLUMNS, "event_time", key_text(), "alert.*"
    )


def decode_typed_records(records: DataFrame) -> DataFrame:
    """Decode each record as an ``order`` or ``alert`` according to its last type header.

    ``record_type`` is 'order' or 'alert' for valid records. Otherwise it equals ``reject_reason``:
    'bad_payload' or 'unknown_type'. The type is never inferred from the payload.
    """
    header_type = F.col("_announced")
    payload = F.col("record_value").cast("string")
    df = records.withColumn("_announced", last_header(TYPE_HEADER))
    df = with_order(
        df,
        ORDER_SHAPE.read(F.when(header_type == ORDER_TYPE, payload)),
        payload.isNull(),
    )
    df = _null_if_rejected(df, "order")
    df = _null_if_rejected(
        _with_alert(df, F.when(header_type == ALERT_TYPE, payload)), "alert"
    )
    valid_type = F.when(F.isnotnull("order"), "order").when(
        F.isnotnull("alert"), "alert"
    )
    is_known_type = header_type.isin(ORDER_TYPE, ALERT_TYPE)
    reason = F.when(is_known_type, "bad_payload").otherwise("unknown_type")
    return df.withColumns(
        {
            "record_type": F.coalesce(valid_type, reason),
            "reject_reason": F.when(valid_type.isNull(), reason),
        }
    ).drop("_announced")


def select_records_of_type(decoded: DataFrame, record_type: str) -> DataFrame:
    """Filter the output of `decode_typed_records` to one ``record_type`` and flatten its struct."""
    filtered = decoded.filter(F.col("record_type") == record_type)
    return filtered.select(
        *POSITION_COLUMNS, "event_time", key_text(), f"{record_type}.*"
    )


def with_order(df: DataFrame, parsed_json: Column, is_null: Column) -> DataFrame:
    """Add ``order`` and ``reject_reason`` columns for a JSON object parsed by `ORDER_SHAPE`.

    Defaults apply only to absent fields. The timestamp defaults to the row's ``event_time``, so
    reprocessing a record produces the same order.
    """
    fields = ORDER_SHAPE.fields(_MARKED)
    default_ts = utc_wall_clock(floor_time("event_time", SECOND))
    values = {
        "order_id": fields.string("orderId"),
        **_parse_request_fields(fields),
        "event_type": _or_default(
            fields, "eventType", fields.string("eventType"), CREATED_EVENT
        ),
        "status": _or_default(
            fields, "status", fields.string("status"), INITIAL_STATUS
        ),
        "order_ts": _or_default(
            fields, "timestamp", _parse_timestamp(fields), default_ts
        ),
    }
    has_required = fields.has("orderId", "customerId", "quantity", "price")
    return _with_validated_struct(
        df, "order", parsed_json, is_null, has_required, values
    )


def with_request(df: DataFrame, body: Column) -> DataFrame:
    """Parse a JSON body into an order ``request`` struct, setting ``reject_reason`` if invalid."""
    fields = REQUEST_SHAPE.fields(_MARKED)
    parsed_json = REQUEST_SHAPE.read(body)
    values = _parse_request_fields(fields)
    return _with_validated_struct(
        df, "request", parsed_json, body.isNull(), fields.has(*fields.names), values
    )


def _with_alert(df: DataFrame, payload: Column) -> DataFrame:
    fields = ALERT_SHAPE.fields(_MARKED)
    severity = fields.string("severity")
    default_ts = utc_wall_clock(floor_time("event_time", SECOND))
    values = {
        "order_id": fields.string("orderId"),
        "customer_id": fields.string("customerId"),
        "reason": fields.string("reason"),
        "severity": F.when(severity.isin(*SEVERITIES), severity),
        "alert_ts": _or_default(
            fields, "timestamp", _parse_timestamp(fields), default_ts
        ),
    }
    has_required = fields.has("orderId", "customerId", "reason", "severity")
    return _with_validated_struct(
        df, "alert", ALERT_SHAPE.read(payload), payload.isNull(), has_required, values
    )


def _with_validated_struct(
    df: DataFrame,
    struct_col: str,
    parsed_json: Column,
    is_null: Column,
    has_required: Column,
    values: dict[str, Column],
) -> DataFrame:
    """Add a struct of ``values`` and a ``reject_reason``. A null value marks an invalid field."""
    converted = df.withColumn(_MARKED, parsed_json).withColumns(
        {f"_{column}": value for column, value in values.items()}
    )
    reason = (
        F.when(is_null, "null_value")
        .when(F.col(_MARKED).isNull(), "malformed")
        .when(~has_required, "missing_field")
        .when(
            reduce(Column.__or__, (F.isnull(f"_{column}") for column in values)),
            "bad_field",
        )
    )
    value = F.struct(*(F.col(f"_{column}").alias(column) for column in values))
    return with_validation_result(converted, struct_col, value, reason).select(
        *df.columns, struct_col, "reject_reason"
    )


def _parse_request_fields(fields: JsonFields) -> dict[str, Column]:
    return {
        "customer_id": fields.string("customerId"),
        "quantity": fields.unquoted("quantity").try_cast("int"),
        "price": exact_decimal(fields.numeral("price"), 24, 6),
    }


def _parse_timestamp(fields: JsonFields) -> Column:
    text = fields.string("timestamp")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _or_default(
    fields: JsonFields, name: str, value: Column, default: Column | str
) -> Column:
    return F.when(fields.has(name), value).otherwise(default)


def _null_if_rejected(validated: DataFrame, struct_col: str) -> DataFrame:
    valid_value = F.when(F.col("reject_reason").isNull(), F.col(struct_col))
    return validated.withColumn(struct_col, valid_value).drop("reject_reason")
