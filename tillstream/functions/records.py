"""Column expressions for topic record keys, headers and identifiers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEADERS_TYPE = "array<struct<header_key: string, header_value: binary>>"


def key_text() -> Column:
    """Decode the record key as UTF-8, preserving nulls and replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col("record_key").cast("string")).alias("record_key")


def value_hex() -> Column:
    """Format the payload as lowercase hex so that arbitrary bytes can be displayed."""
    return F.lower(F.hex("record_value")).alias("value_hex")


def last_header(name: str) -> Column:
    """Return the string value of the last header with exactly this name, or null."""
    matching_headers = F.filter("headers", lambda header: header["header_key"] == name)
    return F.try_element_at(matching_headers, F.lit(-1))["header_value"].cast("string")


def headers_literal(**values: str) -> Column:
    """Build a literal array of record headers."""
    entries = (
        F.struct(F.lit(name), F.lit(value.encode())) for name, value in values.items()
    )
    return F.array(*entries).cast(_HEADERS_TYPE)


def name_based_uuid(namespace: uuid.UUID, name: Column) -> Column:
    """Generate a name's version 5 UUID, which is deterministic across task retries and reruns."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))
    variant = F.translate(
        F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    )
    return F.regexp_replace(
        F.overlay(digest, variant, 17, 1),
        "(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "$1-$2-5$3-$4-$5",
    )
