"""Encoding of framed Avro payloads with built-in functions alone."""

from __future__ import annotations

import struct
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.avro_schema import AvroField, AvroSchema
from tillstream.functions.evaluation import let

_VALUE_TYPES = {"number": "bigint", "decimal": "bigint", "text": "string"}
_STRUCT_FORMATS = {"boolean": "<?", "float": "<f", "double": "<d"}


def with_encoded_record(
    rows: DataFrame, name: str, schema: AvroSchema, values: Mapping[str, Column]
) -> DataFrame:
    """Add a column with each row as byte 0, the four-byte schema id and the Avro record.

    ``values`` holds a column per field name: whole numbers for ints, longs and unscaled decimals,
    text for strings and enums, and the wire bytes for other types. Fields without a column take
    their default. The payload is null where the schema cannot hold the row's values.
    """
    given = {}
    on_wire = {}
    parts = [F.lit(b"\0" + schema.schema_id.to_bytes(4, "big"))]
    for place, field in enumerate(schema.fields):
        value, wire = f"_given_{place}", f"_wire_{place}"
        given[value] = (
            values[field.name] if field.name in values else default_value(field)
        )
        on_wire[wire] = _to_wire_value(field, F.col(value))
        parts.append(_encode_field(field, F.col(wire), F.isnull(value)))
    # With a column per step, the generated code stays small enough for the JVM to compile.
    encoded = (
        rows.withColumns(given).withColumns(on_wire).withColumn(name, F.concat(*parts))
    )
    return encoded.drop(*given, *on_wire)


def default_value(field: AvroField) -> Column:
    """A field's declared default, or null, in the form that `with_encoded_record` takes."""
    value = field.default
    if value is not None and field.kind in _STRUCT_FORMATS:
        value = struct.pack(_STRUCT_FORMATS[field.kind], value)
    elif value is not None and field.kind == "bytes":
        value = value.encode("latin-1")
    elif value is not None and field.kind == "decimal":
        value = int.from_bytes(value.encode("latin-1"), "big", signed=True)
    return F.lit(value).cast(_VALUE_TYPES.get(field.family, "binary"))


def null_value(field: AvroField) -> Column:
    """Null as a value for the field."""
    return default_value(replace(field, default=None))


def _to_wire_value(field: AvroField, value: Column) -> Column:
    """The value as the bigint or the bytes that go on the wire; null if the type lacks it."""
    if field.family == "number":
        return value.try_cast("int" if field.kind == "int" else "bigint").cast("bigint")
    if field.kind == "enum":
        return (
            F.nullif(F.array_position(F.lit(list(field.symbols)), value), F.lit(0)) - 1
        )
    if field.kind == "decimal":
        return _to_minimal_signed_bytes(value.cast("bigint"))
    return value.cast("binary")


def _encode_field(field: AvroField, value: Column, is_null: Column) -> Column:
    if field.family == "number" or field.kind == "enum":
        encoded = _encode_zigzag_varint(value)
    elif field.width is None and field.kind != "opaque":
        encoded = F.concat(_encode_zigzag_varint(F.length(value).cast("bigint")), value)
    else:
        encoded = value
    if not field.is_nullable:
        return encoded
    null_index, value_index = (
        bytes([2 * i]) for i in (field.null_branch, 1 - field.null_branch)
    )
    return F.when(is_null, F.lit(null_index)).otherwise(
        F.concat(F.lit(value_index), encoded)
    )


def _encode_zigzag_varint(number: Column) -> Column:
    """A bigint in zig-zag form, seven bits to a byte, least significant first."""
    zigzag = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))
    one_byte = F.char(zigzag).cast("binary")
    several_bytes = let(zigzag, _encode_unsigned_varint)
    return F.when(number.between(-64, 63), one_byte).when(
        number.isNotNull(), several_bytes
    )


def _encode_unsigned_varint(bits: Column) -> Column:
    """Every byte but the last has its top bit set."""

    def byte(start: Column) -> Column:
        rest = F.call_function("shiftrightunsigned", bits, start)
        is_last = F.shiftrightunsigned(rest, 7) == 0
        continued = rest.bitwiseAND(127).bitwiseOR(128)
        return F.when(rest != 0, F.char(F.when(is_last, rest).otherwise(continued)))

    characters = F.transform(F.expr("sequence(0, 63, 7)"), byte)
    return F.encode(F.array_join(characters, ""), "ISO-8859-1")


def _to_minimal_signed_bytes(number: Column) -> Column:
    magnitude = number.bitwiseXOR(F.shiftright(number, 63))
    width = F.shiftright(F.length(F.bin(magnitude)), 3) + 1
    return F.substring(F.unhex(F.lpad(F.hex(number), 16, "0")), -width, 8)
