"""Synthetic edge-case inputs: skewed keys, tied timestamps, boundary values and duplicate rows."""

import json
import random

from tests.support.data import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_at,
    make_order,
    make_order_json,
    record,
)
from tests.support.wire import BASE_VERSION, STATUSES, encode_avro_order
from tillstream.operators.json_ingest import ALERT_TYPE, ORDER_TYPE, TYPE_HEADER

CUSTOMERS = ["hot"] * 4 + ["", "a", "A", "a ", "é", "é", "￿", "\U0001f600"]
PRICES = [
    "-100",
    "0",
    "0.01",
    "99.99",
    "100",
    "999.99",
    "1000",
    "4999.99",
    "5000",
    "10000",
]
QUANTITIES = [-100, 0, 1, 1, 1, 2, 100, 101]


def generate_skewed_tables(seed=0, size=300):
    """Generate rows for the input tables. Topic rows are in offset order within each partition."""
    choice = random.Random(seed).choice

    def sample_event_seconds(index):
        day = 4 * index // size - choice([0] * 8 + [1, 2])
        start = day * DAY + choice([0, 30 * MINUTE, HOUR, 2 * HOUR])
        return start + choice([0, 0, 0.001, 9.999, 10, 60])

    def generate_topic(build_row):
        rows = []
        for index in range(size):
            row = build_row(
                sample_event_seconds(index), f"o{choice([0, 0, *range(size // 5)])}"
            )
            rows += [row | {"partition_no": choice([0, 0, 1, 2])}] * choice(
                [1] * 8 + [2, 3]
            )
        return rows

    def build_feed_row(seconds, order_id):
        price = choice([*PRICES, "999.995"])
        key = choice([order_id] * 4 + [None, ""])
        fields = {"order_id": order_id + choice("abc"), "record_key": key}
        return make_order(
            seconds, choice(CUSTOMERS), price, choice(QUANTITIES), **fields
        )

    def build_payload(order_id):
        amounts = {"quantity": choice(QUANTITIES), "price": choice([*PRICES, "free"])}
        ids = {"orderId": order_id, "customerId": choice(CUSTOMERS)}
        return make_order_json(**ids, status=choice(STATUSES), **amounts)

    def build_json_record(seconds, order_id):
        return record(
            build_payload(order_id),
            seconds,
            record_key=choice([order_id] * 4 + [None, ""]),
        )

    def build_avro_record(seconds, order_id):
        amounts = choice(QUANTITIES), round(float(choice(PRICES)) * 100)
        state = (
            choice([0, 0, 0, 1, 2, 5]),
            choice([0, 1000, 5000]),
            choice([0, 1, 1, 2, 3, 5]),
        )
        return record(
            encode_avro_order(order_id, choice(CUSTOMERS), *amounts, *state), seconds
        )

    def build_mixed_record(seconds, order_id):
        alert = {"orderId": order_id, "customerId": "c", "reason": "r"}
        alert["severity"] = choice(["LOW", "HIGH", "CRITICAL", "low"])
        type_id, payload = choice(
            [(ORDER_TYPE, build_payload(order_id)), (ALERT_TYPE, json.dumps(alert))]
        )
        headers = [
            {"header_key": TYPE_HEADER, "header_value": choice([type_id] * 9 + [None])}
        ]
        return record(payload, seconds, headers=headers)

    cdc_payloads = []

    def build_change_record(seconds, order_id):
        op = choice("rcuuudx")
        image = json.loads(build_payload(order_id))
        change = {"op": op, "ts_ms": choice([0, 1, 2]) * HOUR * 1000}
        cdc_payloads.append(
            json.dumps(change | {"before" if op == "d" else "after": image})
        )
        return record(
            choice(
                [cdc_payloads[-1]] * 5
                + [choice(cdc_payloads), choice(cdc_payloads), None]
            ),
            seconds,
        )

    reviews = [
        {
            "review_id": n,
            "order_id": f"o{choice(range(20))}a",
            "reviewed_at": timestamp_at(choice([0, 1])),
        }
        | {"is_fraud": choice([True, False, False, False, None])}
        for n in range(30)
    ]
    calls = [
        {
            "call_id": n,
            "called_at": timestamp_at(sample_event_seconds(n) + choice([0, 300, 600])),
        }
        | {"feed": choice(["json", "avro"])}
        for n in range(0, size, 5)
    ]

    def generate_requests(**column_values):
        timestamps = [timestamp_at(seconds) for seconds in (0, 0, 10, 20.000001, HOUR)]
        return [
            {"request_id": n, "received_at": choice(timestamps)}
            | {name: choice(values) for name, values in column_values.items()}
            for n in range(size)
        ]

    return {
        "order_feed": generate_topic(build_feed_row),
        "json_topic": generate_topic(build_json_record),
        "avro_topic": generate_topic(build_avro_record),
        "mixed_topic": generate_topic(build_mixed_record),
        "change_topic": generate_topic(build_change_record),
        "json_requests": generate_requests(
            request_body=[None, "", *(build_payload("o") for _ in range(9))]
        ),
        "avro_requests": generate_requests(
            customer_param=[None, "", "a"], price_param=[None, "", "1.005"]
        ),
        "fraud_reviews": reviews,
        "stats_calls": calls,
        "schema_versions": [BASE_VERSION],
    }
