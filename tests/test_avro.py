"""Avro serialization tests against the Apache Java library. Malformed payloads are synthetic."""

import json
import random
from decimal import Decimal

import pytest

from tests.support.compare import to_sorted_rows
from tests.support.data import create_df, make_order, record
from tests.support.wire import (
    BASE_VERSION,
    encode_avro_order,
    add_wire_header,
    encode_varint,
)
from tillstream.operators import publish
from tillstream.operators.avro_ingest import decode_avro_entities
from tillstream.plans.publishing.jobs import avro_order_publish
from tillstream.schemas import ORDER, TOPIC_RECORD
from tillstream.sources.registry import (
    BASE_ORDER_SCHEMA,
    ORDER_SUBJECT,
    SchemaRegistry,
    SchemaVersion,
)
from tillstream.streaming.feeds import AVRO_QUARANTINE, Branch, avro_feed, ingest

BASE_FIELDS = json.loads(BASE_ORDER_SCHEMA)["fields"]
ADDED_FIELDS = [
    {"name": "note", "type": ["string", "null"], "default": "none"},
    {"name": "gift", "type": "boolean", "default": True},
    {"name": "weight", "type": "double", "default": 1.5},
    {"name": "parcels", "type": ["null", "long"], "default": None},
]


def make_schema_version(schema_id, version, fields, subject=ORDER_SUBJECT):
    schema = {"type": "record", "name": "OrderEntity", "fields": fields}
    return SchemaVersion(schema_id, subject, version, json.dumps(schema))


FIRST_VERSION = SchemaVersion(**BASE_VERSION)
LATEST_VERSION = make_schema_version(2**32 - 2, 2, ADDED_FIELDS + BASE_FIELDS[::-1])
OTHER_SUBJECT_VERSION = make_schema_version(9, 5, BASE_FIELDS[:1], "parcels-value")
NESTED_VERSION = make_schema_version(
    10, 1, [{"name": "tags", "type": {"type": "array", "items": "null"}}], "tags"
)
REGISTRY = SchemaRegistry(
    [FIRST_VERSION, LATEST_VERSION, OTHER_SUBJECT_VERSION, NESTED_VERSION]
)

PLACE_SCHEMA = {
    "type": "record",
    "name": "Place",
    "fields": [{"name": "zip", "type": ["null", "int"]}],
}
NESTED_FIELDS = [
    {"name": "tags", "type": {"type": "array", "items": "string"}, "default": []},
    {"name": "origin", "type": PLACE_SCHEMA, "default": {"zip": None}},
    {
        "name": "stops",
        "type": ["null", {"type": "map", "values": "Place"}],
        "default": None,
    },
    {
        "name": "code",
        "type": ["null", "long", {"type": "fixed", "name": "Code", "size": 2}],
    },
]


@pytest.fixture
def java_payload(spark):
    """Provide a function that converts an Avro JSON record to binary using the Java library."""
    avro = spark._jvm.org.apache.avro

    def encode(schema_version, values):
        schema = avro.Schema.Parser().parse(schema_version.schema_json)
        decoder = avro.io.DecoderFactory.get().jsonDecoder(schema, json.dumps(values))
        datum = avro.generic.GenericDatumReader(schema).read(None, decoder)
        output = spark._jvm.java.io.ByteArrayOutputStream()
        encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
        avro.generic.GenericDatumWriter(schema).write(datum, encoder)
        return add_wire_header(bytes(output.toByteArray()), schema_version.schema_id)

    return encode


def entity(price_hex="00", millis=1704067200000, **fields):
    price = bytes.fromhex(price_hex).decode("latin-1")
    values = {
        "orderId": "o",
        "customerId": "c",
        "quantity": 1,
        "price": price,
        "status": "PENDING",
    }
    return values | {"createdAt": millis, "updatedAt": millis, "version": 1} | fields


DEFAULTS = {"note": {"string": "none"}, "gift": True, "weight": 1.5, "parcels": None}


def decode(spark, payloads, registry=REGISTRY):
    return decode_avro_entities(
        create_df(spark, map(record, payloads), TOPIC_RECORD), registry
    )


def test_published_bytes_match_java_library(spark, java_payload):
    prices = {"0": "00", "1.27": "7f", "1.28": "0080", "-1.28": "80", "-1.29": "ff7f"}
    prices |= {"1000": "0186a0", "99999999.99": "02540be3ff"}
    quantities = [0, 63, 64, -64, -65, 2**31 - 1, -(2**31)]
    customers = ["", "고객", "x" * 63, "x" * 64, "x" * 9000, "\0", "\U0001f600"]
    cases = list(zip(customers, prices, quantities))
    orders_df = create_df(
        spark, [make_order(0, *case, order_id="o") for case in cases], ORDER
    )
    records_df = publish.avro_order_records(orders_df, REGISTRY.latest_order_schema())
    unset_fields = DEFAULTS | {"note": None}
    assert [row.record_value for row in records_df.collect()] == [
        java_payload(
            LATEST_VERSION,
            entity(prices[price], customerId=customer, quantity=quantity)
            | unset_fields,
        )
        for customer, price, quantity in cases
    ]


def test_schema_versions_decode_to_same_entity(spark, java_payload):
    v1_values = entity(
        "ff7f", -1, customerId="고", status="CANCELLED", version=-(2**63)
    )
    v2_values = v1_values | DEFAULTS | {"note": None, "parcels": {"long": 3}}
    first, second = to_sorted_rows(
        decode(
            spark,
            [
                java_payload(FIRST_VERSION, v1_values),
                java_payload(LATEST_VERSION, v2_values),
            ],
        ).select("entity.*")
    )
    assert first == second
    assert first[:5] == ("o", "고", 1, Decimal("-1.29"), "CANCELLED")
    assert (first[5].timestamp(), first[7]) == (-0.001, -(2**63))


def test_reports_first_applicable_reject_reason(spark):
    valid_payload = encode_avro_order()
    cases = {
        valid_payload: None,
        valid_payload + b"later bytes": None,
        encode_avro_order(cents=b"\xff" * 20): None,
        encode_avro_order(cents=10**10 - 1): None,
        None: "null_value",
        **{valid_payload[:size]: "bad_frame" for size in range(5)},
        b"\1" + valid_payload[1:]: "bad_frame",
        add_wire_header(valid_payload[5:], 2**32 - 1): "unknown_schema",
        add_wire_header(
            encode_varint(2**30) + encode_varint(-3) + bytes(2),
            NESTED_VERSION.schema_id,
        ): "missing_field",
        add_wire_header(encode_varint(2**30), NESTED_VERSION.schema_id): "bad_body",
        **{valid_payload[:size]: "bad_body" for size in range(5, len(valid_payload))},
        encode_avro_order(status=5): "bad_body",
        encode_avro_order(status=-1): "bad_body",
        encode_avro_order(quantity=2**31): "bad_body",
        encode_avro_order(customer=b"\xff"): "bad_body",
        encode_avro_order(cents=b""): "bad_body",
        encode_avro_order(millis=2**62): "bad_body",
        add_wire_header(encode_varint(-1) + valid_payload[6:]): "bad_body",
        add_wire_header(encode_varint(2**62) + valid_payload[6:]): "bad_body",
        add_wire_header(b"\xff" * 40): "bad_body",
        add_wire_header(
            encode_varint(2) + bytes(40), LATEST_VERSION.schema_id
        ): "bad_body",
        add_wire_header(b"\2o", OTHER_SUBJECT_VERSION.schema_id): "missing_field",
        **{
            encode_avro_order(cents=n): "price_range"
            for n in (10**10, -(10**10), -(2**63), 2**64 + 1)
        },
    }
    assert (
        dict(decode(spark, cases).select("record_value", "reject_reason").collect())
        == cases
    )


def test_migration_fills_defaults_and_is_idempotent(spark, java_payload):
    v1_values = entity("0005", version=2**63 - 1, status="SHIPPED")
    v2_values = v1_values | {
        "note": None,
        "gift": False,
        "weight": -2.0,
        "parcels": {"long": 300},
    }
    payloads = [
        java_payload(FIRST_VERSION, v1_values) + b"tail",
        java_payload(LATEST_VERSION, v2_values),
        b"junk",
    ]
    canonical_price = {"price": "\5"}
    expected = [
        java_payload(LATEST_VERSION, v | canonical_price)
        for v in (v1_values | DEFAULTS, v2_values)
    ] + [b"junk"]
    for inputs in (payloads, expected):
        records_df = create_df(spark, map(record, inputs), TOPIC_RECORD)
        migrated_df = publish.migrate_to_latest_schema(records_df, REGISTRY)
        actual = migrated_df.select("record_value", "reject_reason").collect()
        assert actual == list(zip(expected, [None, None, "bad_frame"]))


def test_added_nested_fields_are_skipped_defaulted_and_preserved(spark, java_payload):
    nested_schema = make_schema_version(20, 2, NESTED_FIELDS + BASE_FIELDS)
    reordered_schema = make_schema_version(
        21, 3, BASE_FIELDS[:3] + NESTED_FIELDS + BASE_FIELDS[3:]
    )
    registry = SchemaRegistry([FIRST_VERSION, nested_schema, reordered_schema])
    default_entity = entity() | {
        "tags": [],
        "origin": {"zip": None},
        "stops": None,
        "code": None,
    }
    stops = {"map": {"a": {"zip": {"int": 300}}, "b": {"zip": None}}}
    populated_entity = default_entity | {
        "tags": ["x", "", "y" * 200],
        "stops": stops,
        "code": {"Code": "ab"},
    }
    payloads = [
        java_payload(FIRST_VERSION, entity()),
        java_payload(nested_schema, default_entity),
        java_payload(nested_schema, populated_entity),
    ]
    truncated = [payloads[-1][:size] for size in range(5, len(payloads[-1]))]

    decoded = decode(spark, payloads + truncated, registry).collect()
    assert [row.reject_reason for row in decoded] == [None] * 3 + ["bad_body"] * len(
        truncated
    )
    assert len({row.entity for row in decoded[:3]}) == 1
    migrated_df = publish.migrate_to_latest_schema(
        create_df(spark, map(record, payloads), TOPIC_RECORD), registry
    )
    expected = [
        java_payload(reordered_schema, values)
        for values in (default_entity, default_entity, populated_entity)
    ]
    assert [row.record_value for row in migrated_df.collect()] == expected
    orders_df = create_df(spark, [make_order(price=0, order_id="o")], ORDER)
    published_df = publish.avro_order_records(orders_df, registry.latest_order_schema())
    assert published_df.first().record_value == expected[0]


def test_unrepresentable_prices_are_rejected_without_rounding(spark):
    cases = {
        "1.5": None,
        "-99999999.99": None,
        "1.005": "needs_rounding",
        "1e8": "price_range",
    }
    orders_df = create_df(spark, [make_order(price=price) for price in cases], ORDER)
    validated_df = publish.validate_avro_prices(orders_df)
    assert [row.reject_reason for row in validated_df.collect()] == list(cases.values())


def test_registry_loads_schemas_from_service(tmp_path):
    entry = {
        "id": 4,
        "subject": ORDER_SUBJECT,
        "version": 1,
        "schema": BASE_ORDER_SCHEMA,
    }
    (tmp_path / "schemas").write_text(
        json.dumps([entry, entry | {"id": 3, "version": 2}])
    )
    assert (
        SchemaRegistry.from_service(tmp_path.as_uri()).latest_order_schema().schema_id
        == 3
    )
