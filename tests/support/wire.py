"""Pure-Python, per-record reference codecs for the wire formats, independent of the library's."""

import json
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from tillstream.sources.registry import BASE_ORDER_SCHEMA, ORDER_SUBJECT

STATUSES = ["PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"]
BASE_VERSION = {
    "schema_id": 7,
    "subject": ORDER_SUBJECT,
    "schema_version": 1,
    "schema_json": BASE_ORDER_SCHEMA,
}


def parse_exact_decimal(text, precision, scale):
    """Parse a decimal, or return None if it is invalid or not exact at this precision and scale."""
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    value = Decimal(text)
    if value == 0 or abs(value.adjusted()) > 100:
        return Decimal(0) if value == 0 else None
    unscaled = Fraction(value) * 10**scale
    return (
        value if unscaled.denominator == 1 and abs(unscaled) < 10**precision else None
    )


def parse_strict_json_object(payload):
    """Parse bytes as a single JSON object, returning None for any other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload.decode(), parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_order(payload, received_at):
    """Parse a JSON order and return its seven field values or a reject reason."""
    default_timestamp = received_at.isoformat()
    defaults = {
        "eventType": "ORDER_CREATED",
        "status": "PENDING",
        "timestamp": default_timestamp,
    }
    return _parse_payload(
        payload, ["orderId", "customerId", "quantity", "price"], defaults
    )


def parse_request(body):
    """Parse a JSON order request and return its three field values or a reject reason."""
    return _parse_payload(
        None if body is None else body.encode(), ["customerId", "quantity", "price"], {}
    )


def _parse_payload(payload, required, defaults):
    if payload is None:
        return "null_value"
    fields = parse_strict_json_object(payload)
    if fields is None:
        return "malformed"
    if any(name not in fields for name in required):
        return "missing_field"
    values = tuple(
        _value(name, (defaults | fields)[name]) for name in [*required, *defaults]
    )
    return "bad_field" if None in values else values


def _value(name, value):
    if name == "quantity":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if name == "price":
        return (
            parse_exact_decimal(str(value), 24, 6)
            if type(value) in (int, Decimal, str)
            else None
        )
    if type(value) is not str:
        return None
    if name != "timestamp":
        return value
    try:
        timestamp = datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat() == value else None


def encode_varint(number):
    """Encode an integer as an Avro zigzag varint."""
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def add_wire_header(body, schema_id=BASE_VERSION["schema_id"]):
    """Prefix an Avro body with the magic byte and schema ID."""
    return b"\0" + schema_id.to_bytes(4, "big") + body


def encode_avro_order(
    order_id="o1", customer="c1", quantity=1, cents=100, status=0, millis=0, version=1
):
    """Encode a base-schema order with its wire header. Strings and cents also accept raw bytes."""
    if isinstance(cents, int):
        cents = cents.to_bytes(
            max(cents, ~cents).bit_length() // 8 + 1, "big", signed=True
        )
    parts = [order_id, customer, quantity, cents, status, millis, millis, version]
    parts = [part.encode() if isinstance(part, str) else part for part in parts]
    return add_wire_header(
        b"".join(
            encode_varint(p) if isinstance(p, int) else encode_varint(len(p)) + p
            for p in parts
        )
    )
