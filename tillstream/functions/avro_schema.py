"""Minimal Avro record schema model for decoding and encoding.

Only scalar fields are decoded. Arrays, maps, records, fixed types and unions other than nullable
scalars are 'opaque': their wire layout is tracked only to find where they end and pass their
bytes through unchanged.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

# Map each supported Avro type to its type family. Reader and writer fields are compatible
# when their names and families match, e.g. after an int is widened to a long.
_TYPE_FAMILIES = {
    "int": "number",
    "long": "number",
    "string": "text",
    "enum": "text",
    "decimal": "decimal",
    "bytes": "bytes",
    "boolean": "boolean",
    "float": "float",
    "double": "double",
}
_FIXED_WIDTHS = {"boolean": 1, "float": 4, "double": 8}

# A value's binary layout: a fixed byte count, a 'varint', length-prefixed ('sized') bytes, or a
# 'record', 'union' or 'blocks' tuple of nested layouts.
WireLayout = int | str | tuple
_PRIMITIVE_LAYOUTS: dict[str, WireLayout] = {
    "null": 0,
    **_FIXED_WIDTHS,
    **dict.fromkeys(["int", "long"], "varint"),
    **dict.fromkeys(["bytes", "string"], "sized"),
}


class UnsupportedSchema(ValueError):
    """Raised when a schema is not a well-formed record or contains a recursive type."""


@dataclass(frozen=True)
class AvroField:
    """An Avro record field. ``null_branch`` is the union index of the null type, if any."""

    name: str
    kind: str
    null_branch: int | None = None
    symbols: tuple[str, ...] = ()
    default: Any = None
    shape: WireLayout | None = None

    @property
    def family(self) -> str:
        """The type family used to match reader and writer fields."""
        return _TYPE_FAMILIES.get(self.kind) or f"opaque {self.shape}"

    @property
    def is_nullable(self) -> bool:
        """Whether the field accepts null."""
        return self.null_branch is not None

    @property
    def width(self) -> int | None:
        """The size in bytes of a fixed-width primitive, or None for other types."""
        return _FIXED_WIDTHS.get(self.kind)


@dataclass(frozen=True)
class AvroSchema:
    """A registered record schema: its registry ID and its fields in wire order."""

    schema_id: int
    fields: tuple[AvroField, ...]

    @classmethod
    def from_json(cls, schema_id: int, schema_json: str) -> AvroSchema:
        """Parse a JSON schema definition, or raise `UnsupportedSchema`."""
        layouts = dict(_PRIMITIVE_LAYOUTS)
        try:
            field_defs = json.loads(schema_json)["fields"]
            return cls(
                schema_id,
                tuple(_parse_field(field_def, layouts) for field_def in field_defs),
            )
        except (KeyError, TypeError, ValueError) as error:
            raise UnsupportedSchema(f"schema {schema_id}: {error}") from error

    def has(self, field: AvroField) -> bool:
        """Return whether this schema has a field with the same name and type family."""
        return any(
            (f.name, f.family) == (field.name, field.family) for f in self.fields
        )


def _parse_field(
    field_def: dict[str, Any], layouts: dict[str, WireLayout]
) -> AvroField:
    type_def, null_branch = field_def["type"], None
    if isinstance(type_def, list) and len(type_def) == 2 and "null" in type_def:
        null_branch = type_def.index("null")
        type_def = type_def[1 - null_branch]
    name = field_def["name"]
    default = field_def.get("default")
    layout = _resolve_layout(type_def, layouts)
    type_attrs = type_def if isinstance(type_def, dict) else {"type": type_def}
    kind = str(type_attrs["type"])
    if kind == "bytes" and type_attrs.get("logicalType") == "decimal":
        kind = "decimal"
    if kind not in _TYPE_FAMILIES:
        return AvroField(
            name,
            "opaque",
            null_branch,
            (),
            _encode_empty_default(layout, default),
            layout,
        )
    return AvroField(
        name, kind, null_branch, tuple(type_attrs.get("symbols", ())), default
    )


def _resolve_layout(type_def: Any, layouts: dict[str, WireLayout]) -> WireLayout:
    """Resolve a type's wire layout, registering named types in ``layouts`` for later references."""
    match type_def:
        case str(name):
            return layouts[name.rpartition(".")[2]]
        case [*branches]:
            return ("union", *(_resolve_layout(branch, layouts) for branch in branches))
        case {"type": "array", "items": item_type}:
            return ("blocks", _resolve_layout(item_type, layouts))
        case {"type": "map", "values": value_type}:
            return ("blocks", ("record", "sized", _resolve_layout(value_type, layouts)))
        case {"type": "record", "fields": fields}:
            layout = (
                "record",
                *(_resolve_layout(field["type"], layouts) for field in fields),
            )
        case {"type": "fixed", "size": int(size)} if size >= 0:
            layout = size
        case {"type": "enum"}:
            layout = "varint"
        case _:
            return _resolve_layout(type_def["type"], layouts)
    layouts[type_def.get("name", "").rpartition(".")[2]] = layout
    return layout


def _encode_empty_default(shape: WireLayout, default: Any) -> bytes | None:
    """Encode an opaque default of only nulls and empty collections; return None for any other."""
    match shape, default:
        case ("blocks", _), list() | dict() if not default:
            return b"\0"
        case ("union", *branches), None if 0 in branches:
            return bytes([2 * branches.index(0)])
        case ("record", *fields), dict() if len(fields) == len(default):
            parts = list(map(_encode_empty_default, fields, default.values()))
            return None if None in parts else b"".join(parts)
    return b"" if shape == 0 else None
