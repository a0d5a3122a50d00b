"""Test JSON ingestion against Python's JSON parser. The malformed payloads are synthetic."""

import json
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import wire
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.data import START, create_df, make_order, make_order_json, record
from tillstream.functions.strict_json import top_level_fields
from tillstream.operators.changes import parse_change_feed
from tillstream.operators.json_ingest import (
    ALERT_TYPE,
    ORDER_TYPE,
    decode_json_orders,
    decode_typed_records,
    get_valid_json_orders,
)
from tillstream.operators.publish import json_order_records
from tillstream.schemas import ORDER, TEXT_RECORD, TOPIC_RECORD

COMPACT_ORDER_JSON = (
    '{"orderId":"o1","customerId":"c1","quantity":5,"price":99.99,'
    '"eventType":"E","status":"S","timestamp":"2024-02-29T01:02:03"}'
)
VALUES = r"""
    null true 0 -0 01 1. .5 1.0 1e2 +1 - NaN Infinity 2147483647 2147483648 -2147483649 1.0000001
    1.50000000000000000000000000000000000000000000 8.2500000000000000000001 1.25E+3 1e18 0e99
    999999999999999999.999999 "5" "1.50" ".5" "" "|" "5|" "null|" "null" ":" "5:" "null:"
    [5] ["5"] {} {"a":1} [1,]
    "|" "\"" "\\" "\x" "😀" "2023-02-29T00:00:00" "2024-01-01T24:00:00" 'a'
    "2024-01-01T00:00:60" "0000-01-01T00:00:00" "0001-01-01T00:00:00" "2024-01-01T00:00:00Z"
""".split()
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "null",
        "{}",
        "[]",
        '"a"',
        "{1:2}",
        "{null:2}",
        '{"a":"x\\1}',
        '{"a":"\t"}',
    ),
    *(
        COMPACT_ORDER_JSON + suffix
        for suffix in (
            " \n",
            "x",
            "]",
            "}",
            ",",
            ",{}",
            ',{"end":""}]',
            COMPACT_ORDER_JSON,
            "\0",
        )
    ),
    *(prefix + COMPACT_ORDER_JSON for prefix in (" ", "﻿", "[", "/**/")),
    COMPACT_ORDER_JSON.replace("price", "pr\\u0069ce"),
    COMPACT_ORDER_JSON.replace("price", "Price"),
    COMPACT_ORDER_JSON.replace("c1", "\\n" * 30_000),
    '{"nested":' + COMPACT_ORDER_JSON + "}",
    '{"end":"",' + COMPACT_ORDER_JSON[1:],
]


def generate_edge_case_payloads():
    field_names = list(json.loads(COMPACT_ORDER_JSON))
    texts = [
        f'{COMPACT_ORDER_JSON[:-1]},"{name}":{value}}}'
        for name in [*field_names, "x"]
        for value in VALUES
    ]
    texts += [
        COMPACT_ORDER_JSON.replace(old, new)
        for old in ('"c1"', "5", "99.99")
        for new in VALUES
    ]
    texts += [f'{{"{name}":null,{COMPACT_ORDER_JSON[1:]}' for name in field_names]
    members = COMPACT_ORDER_JSON[1:-1].split(",")
    texts += [
        f"{{{','.join(subset)}}}"
        for size in (4, 5, 6)
        for subset in combinations(members, size)
    ]
    texts += [
        COMPACT_ORDER_JSON.replace(f'"{value}"', '""') for value in ("o1", "E", "S")
    ]
    return [None, *(text.encode() for text in texts + EDGE_CASE_TEXTS)]


def generate_mutated_payloads(count):
    rng = random.Random(5)
    tokens = [*(bytes([byte]) for byte in b'{}[]",:\\|.-e01 \n\xff'), b"", b"", b"null"]
    for _ in range(count):
        payload = COMPACT_ORDER_JSON.encode()
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(payload))
            token = rng.choice(tokens)
            end = start + rng.randint(0, 1)
            payload = payload[:start] + token + payload[end:]
        yield payload


def test_reject_reasons_and_values_match_reference_parser(spark):
    payloads = [*generate_edge_case_payloads(), *generate_mutated_payloads(5000)]
    decoded_df = decode_json_orders(
        create_df(spark, map(record, payloads), TOPIC_RECORD)
    )
    actual_rows = to_sorted_rows(
        decoded_df.select("record_offset", "reject_reason", "order.*")
    )
    reason_counts = Counter()
    for payload, (_, reason, *values) in zip(payloads, actual_rows, strict=True):
        expected = wire.parse_order(payload, START.replace(tzinfo=None))
        assert (reason or tuple(values)) == expected, payload
        reason_counts[reason] += 1
    reasons = (None, "malformed", "missing_field", "bad_field")
    assert min(reason_counts[reason] for reason in reasons) > 100


def test_top_level_fields_match_reference_parser(spark):
    payloads = [*generate_edge_case_payloads()[1:], *generate_mutated_payloads(1000)]
    records_df = create_df(spark, map(record, payloads), TOPIC_RECORD)
    actual_rows = records_df.select(
        top_level_fields(F.col("record_value").cast("string"))
    ).collect()
    for payload, (fields,) in zip(payloads, actual_rows, strict=True):
        parsed = wire.parse_strict_json_object(payload)
        expected = (
            None
            if parsed is None
            else sorted((k, v is None) for k, v in parsed.items())
        )
        assert (fields and sorted(map(tuple, fields))) == expected, payload


def test_published_orders_round_trip(spark):
    customers = ["", '"q" \\ /', "\t\n\x01\x7f", "\U0001f600 ", "x" * 2000, "|"]
    prices = ["0", "-0.000001", "999999999999999999.999999", "1000", "0.5", "1"]
    orders_df = create_df(
        spark, [make_order(0, *pair) for pair in zip(customers, prices)], ORDER
    )
    assert_same_rows(get_valid_json_orders(json_order_records(orders_df)), orders_df)


def test_last_type_header_determines_record_type(spark):
    def make_typed_record(payload, *headers):
        return record(
            payload, headers=[{"header_key": k, "header_value": v} for k, v in headers]
        )

    alert_json = '{"orderId":"o","customerId":"c","reason":"r","severity":"LOW"}'
    order_header = ("__TypeId__", ORDER_TYPE)
    alert_header = ("__TypeId__", ALERT_TYPE)
    cases = [
        (
            make_typed_record(
                make_order_json(), alert_header, order_header, ("other", "x")
            ),
            "order",
        ),
        (make_typed_record(alert_json, alert_header), "alert"),
        (make_typed_record(alert_json, order_header), "bad_payload"),
        (
            make_typed_record(alert_json.replace("LOW", "low"), alert_header),
            "bad_payload",
        ),
        (
            make_typed_record(
                alert_json.replace("}", ',"timestamp":null}'), alert_header
            ),
            "bad_payload",
        ),
        (make_typed_record(None, order_header), "bad_payload"),
        (
            make_typed_record(make_order_json(), order_header, ("__TypeId__", None)),
            "unknown_type",
        ),
        (
            make_typed_record(make_order_json(), ("__typeid__", ORDER_TYPE)),
            "unknown_type",
        ),
        (record(make_order_json()), "unknown_type"),
    ]
    decoded_df = decode_typed_records(
        create_df(spark, [row for row, _ in cases], TOPIC_RECORD)
    )
    assert [row.record_type for row in decoded_df.collect()] == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize(
    "separators", [(", ", ": "), (",", ":")], ids=["spaced", "compact"]
)
def test_change_event_requires_operation_timestamp_and_matching_row_image(
    spark, separators
):
    row_image = json.loads(make_order_json())

    def make_change(**overrides):
        defaults = {
            "before": None,
            "after": row_image,
            "source": {"db": "d"},
            "op": "u",
            "ts_ms": 1,
        }
        return json.dumps(defaults | overrides, separators=separators)

    cases = {
        make_change(): "change",
        make_change(before="anything"): "change",
        make_change(op="d", before=row_image, after=[1]): "change",
        make_change(op="d", before=row_image, after=None): "change",
        make_change(after=dict(reversed(row_image.items()))): "change",
        make_change(after={":first": 1} | row_image): "change",
        None: "tombstone",
        make_change(
            after={f":{name}": f":{value}" for name, value in row_image.items()}
        ): "invalid",
        make_change(after=row_image | {"quantity": "5"}): "invalid",
        make_change(after={}): "invalid",
        make_change(op="d"): "invalid",
        make_change(op="U"): "invalid",
        make_change(ts_ms="1"): "invalid",
        make_change(ts_ms=1.0): "invalid",
        make_change(ts_ms=2**62): "invalid",
        make_change(after=make_order_json()): "invalid",
        make_change(after=[row_image]): "invalid",
        make_change(after=row_image | {"status": None}): "invalid",
        make_change()[:-1]: "invalid",
    }
    parsed_rows = parse_change_feed(
        create_df(spark, map(record, cases), TEXT_RECORD)
    ).collect()
    assert {row.record_value: row.record_type for row in parsed_rows} == cases
    assert all(
        (row.order_id is None) == (row.record_type != "change") for row in parsed_rows
    )
