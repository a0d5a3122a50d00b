"""Decode and validate framed Avro payloads of any schema version into typed order entities."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.avro_decode import (
    IS_COMPLETE,
    decode_record,
    frame_schema_id,
    unscaled_decimal,
)
from tillstream.functions.avro_schema import AvroField
from tillstream.functions.clock import try_from_millis, utc_wall_clock
from tillstream.functions.records import key_text
from tillstream.operators.json_ingest import CREATED_EVENT
from tillstream.operators.validation import accepted, with_validation_result
from tillstream.schemas import POSITION_COLUMNS, PRICE_TYPE
from tillstream.sources.registry import ORDER_FIELDS, SchemaRegistry

# Exclusive bound on the absolute price in cents, since Avro prices are decimal(10,2).
CENTS_LIMIT = 10**10

_ADDED_FIELDS = (AvroField("channel", "string"), AvroField("note", "string"))


def decode_avro_entities(
    records: DataFrame, registry: SchemaRegistry, also: Sequence[AvroField] = ()
) -> DataFrame:
    """Decode topic records, adding ``schema_id`` and either an ``entity`` or a ``reject_reason``.

    Fields are resolved by name against the writer schema. The ``wire`` column holds their raw
    values, along with those of any extra fields listed in ``also``.
    """
    writer_schemas = registry.writer_schemas()
    reader_fields = list(
        {field.name: field for field in (*also, *_ADDED_FIELDS, *ORDER_FIELDS)}.values()
    )
    payload = F.col("record_value")
    wire = F.col("wire")
    cents = F.col("_cents")
    decoded = records.withColumns(
        {
            "schema_id": frame_schema_id(payload),
            "wire": decode_record(payload, writer_schemas, reader_fields),
        }
    ).withColumn("_cents", unscaled_decimal(wire["price"]))

    in_range = cents.between(1 - CENTS_LIMIT, CENTS_LIMIT - 1)
    price = F.when(
        in_range, (cents.cast("decimal(10,0)") * F.expr("0.01")).cast("decimal(10,2)")
    )
    created_at, updated_at = (
        try_from_millis(wire[name]) for name in ("createdAt", "updatedAt")
    )
    invalid_value_conditions = [
        F.length(wire["price"]) == 0,
        wire["createdAt"].isNotNull() & created_at.isNull(),
        wire["updatedAt"].isNotNull() & updated_at.isNull(),
        *(
            ~F.is_valid_utf8(wire[f.name].cast("string"))
            for f in reader_fields
            if f.kind == "string"
        ),
    ]
    reject_reason = (
        F.when(payload.isNull(), "null_value")
        .when(F.col("schema_id").isNull(), "bad_frame")
        .when(
            ~F.col("schema_id").isin([schema.schema_id for schema in writer_schemas]),
            "unknown_schema",
        )
        .when(_any_of([~wire[IS_COMPLETE], *invalid_value_conditions]), "bad_body")
        .when(
            _any_of([wire[field.name].isNull() for field in ORDER_FIELDS]),
            "missing_field",
        )
        .when(price.isNull(), "price_range")
    )
    entity = F.struct(
        wire["orderId"].cast("string").alias("order_id"),
        wire["customerId"].cast("string").alias("customer_id"),
        wire["quantity"].try_cast("int").alias("quantity"),
        price.alias("price"),
        wire["status"].cast("string").alias("status"),
        created_at.alias("created_at"),
        updated_at.alias("updated_at"),
        wire["version"].alias("entity_version"),
        *(wire[field.name].cast("string").alias(field.name) for field in _ADDED_FIELDS),
    )
    overflow_reason = F.when(wire["quantity"].try_cast("int").isNull(), "bad_body")
    return with_validation_result(
        decoded, "entity", entity, F.coalesce(reject_reason, overflow_reason)
    ).drop("_cents")


def accepted_entities(decoded: DataFrame) -> DataFrame:
    """Select the valid decoded entities with their key, position, event time and schema id."""
    return accepted(decoded).select(
        *POSITION_COLUMNS, "event_time", key_text(), "schema_id", "entity.*"
    )


def get_valid_avro_entities(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Decode the records of an Avro topic and return the valid entities."""
    return accepted_entities(decode_avro_entities(records, registry))


def to_order_events(entities: DataFrame) -> DataFrame:
    """Convert entities to the event schema shared by all order jobs, keyed by order id."""
    return entities.select(
        "order_id",
        "customer_id",
        "quantity",
        F.col("price").cast(PRICE_TYPE),
        F.lit(CREATED_EVENT).alias("event_type"),
        "status",
        utc_wall_clock("created_at").alias("order_ts"),
        F.col("order_id").alias("record_key"),
        *POSITION_COLUMNS,
        "event_time",
    )


def first_version_view(entities: DataFrame) -> DataFrame:
    """Project entities onto the first schema version, keeping their partition and offset."""
    return entities.select(
        *POSITION_COLUMNS,
        "order_id",
        "customer_id",
        "quantity",
        "price",
        utc_wall_clock("created_at").alias("order_ts"),
        "status",
        "entity_version",
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(Column.__or__, conditions)
