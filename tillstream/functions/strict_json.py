"""Strict, lossless parsing of JSON objects with built-in Spark functions.

``from_json`` alone is too permissive for monetary data. It ignores trailing text, coerces numbers
into string fields, cannot tell a missing field from an explicit null, and rounds long decimals.
To avoid this, every scalar is first rewritten as a string with a *type marker*: a leading colon if
it was a string, and a trailing colon otherwise::

    {"price": 1.50, "status": "NEW"}   becomes   {":price": "1.50:", ":status": ":NEW"}

Spark's parser then validates the syntax and returns each value with its type and precision intact.
The compact JSON that most producers emit takes a fast path: one regex match gives the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.evaluation import let

_MARKER = ":"
_NUMBER = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
# Java matches an explicit character class several times faster than a negated one.
_COMMON_TEXT = f"[{ascii_letters}{digits} _:.-]*"
_UNESCAPED_TEXT = rf'(?>{_COMMON_TEXT}[^"\\\x00-\x1f]*)'
_FLAT_MEMBER = rf'"\w++":(?:"{_UNESCAPED_TEXT}"|{_NUMBER}|true|false|null)'
# An unquoted token before a colon is not rewritten, so it is still rejected as a field name.
_SCALAR = (
    rf'(?s)"({_COMMON_TEXT}(?:[^"\\]+|\\.?)*+)"?|({_NUMBER}|true|false|null)(?!\s*+:)'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Token:
    """The regex for a value type in compact JSON, and the template that adds its type marker."""

    pattern: str
    marked: str


STRING = Token(f'"({_UNESCAPED_TEXT})"', "{mark}{value}")
NUMBER = Token(f"({_NUMBER})", "{value}{mark}")
OBJECT = Token(rf"(\{{{_FLAT_MEMBER}(?:,{_FLAT_MEMBER})*+\}}|null)", "{value}")


class JsonSchema:
    """The top-level fields to extract, with their expected order and types.

    `read` parses text into one column of marked values, and `fields` provides accessors for them.
    Add that column with ``withColumn`` between the two calls so the text is parsed only once.
    ``usual_form`` and ``often_absent`` only configure the fast path and never affect the result.
    """

    def __init__(
        self, usual_form: Mapping[str, Token], often_absent: Collection[str] = ()
    ) -> None:
        self.names = tuple(usual_form)
        self._usual_form = dict(usual_form)
        self._often_absent = often_absent

    def read(self, text: Column) -> Column:
        """Return the marked field values, or null unless text is one strict UTF-8 JSON object."""
        parsed = _parse_with_end_marker(
            text, self._struct("end: string"), self._to_array
        )
        return F.when(
            F.is_valid_utf8(text), F.coalesce(self._read_usual_form(text), parsed)
        )

    def read_nested(self, nested: Column) -> Column:
        """Like `read`, but for a nested object extracted with `JsonFields.nested`."""
        # The nested object already has type markers unless its parent took the fast path.
        marked = F.when(nested.startswith(f'{{"{_MARKER}'), nested).otherwise(
            _mark_scalars(nested)
        )
        parsed = let(
            F.from_json(marked, self._struct(), _STRICT_JSON_OPTIONS), self._to_array
        )
        return F.when(
            nested.isNotNull(), F.coalesce(self._read_usual_form(nested), parsed)
        )

    def fields(self, column: str) -> JsonFields:
        """Return typed accessors for a column produced by `read`."""
        return JsonFields(self.names, F.col(column))

    def is_usual_and_complete(self, text: Column) -> Column:
        """Cheaply check that the text matches the fast-path format with every field present."""
        return text.rlike(self._pattern(optional=())) & F.is_valid_utf8(text)

    def _read_usual_form(self, text: Column) -> Column:
        """Extract the values on the fast path by rewriting the text to one value per line.

        Each field's own colon is reused as its type marker, so a missing field stays empty.
        """
        lines = (
            token.marked.format(mark=f"${2 * index + 1}", value=f"${2 * index + 2}")
            for index, token in enumerate(self._usual_form.values())
        )
        joined = F.regexp_replace(
            text, self._pattern(self._often_absent), "\n".join(lines)
        )
        return let(joined, lambda values: F.when(values != text, F.split(values, "\n")))

    def _pattern(self, optional: Collection[str]) -> str:
        members = {
            name: f'"{name}"(:){token.pattern}'
            for name, token in self._usual_form.items()
        }
        first, *others = self.names
        rest = (
            f"(?:,{members[n]})?+" if n in optional else f",{members[n]}"
            for n in others
        )
        return rf"\A\{{{members[first]}{''.join(rest)}\}}\z"

    def _struct(self, *extra_fields: str) -> str:
        fields = [f"`{_MARKER}{name}`: string" for name in self.names]
        return f"struct<{', '.join([*fields, *extra_fields])}>"

    def _to_array(self, parsed: Column) -> Column:
        return F.array(*(parsed[f"{_MARKER}{name}"] for name in self.names))


@dataclass(frozen=True)
class JsonFields:
    """Typed accessors for the fields of each row's parsed JSON object."""

    names: tuple[str, ...]
    values: Column

    def has(self, *names: str) -> Column:
        """Return whether all the given fields are present. An explicit null counts as present."""
        present = reduce(Column.__and__, (self._value(name) != "" for name in names))
        return F.coalesce(present, F.lit(False))

    def string(self, name: str) -> Column:
        """Return the value of a string field, or null for any other type."""
        value = self._value(name)
        return F.when(value.startswith(_MARKER), F.substr(value, F.lit(2)))

    def unquoted(self, name: str) -> Column:
        """Return the source text of a number field. Any other type yields non-numeric text."""
        return F.substring_index(self._value(name), _MARKER, 1)

    def numeral(self, name: str) -> Column:
        """Like `unquoted`, but also accept a quoted number."""
        return F.coalesce(self.string(name), self.unquoted(name))

    def nested(self, name: str) -> Column:
        """Return a nested object field, to be parsed by `JsonSchema.read_nested`."""
        value = self._value(name)
        return F.when(value.startswith("{"), value)

    def _value(self, name: str) -> Column:
        return self.values[self.names.index(name)]


def top_level_fields(text: Column) -> Column:
    """Return ``field_name`` and ``is_null`` for each top-level field of a strict JSON object.

    Any other input yields null. A duplicate key is listed once, using its last value.
    """

    def describe_fields(reversed_entries: Column) -> Column:
        names = reversed_entries["key"]
        null_names = F.filter(
            reversed_entries,
            lambda entry, index: (entry["value"] == f"null{_MARKER}")
            & (F.array_position(names, entry["key"]) == index + 1),
        )["key"]
        return F.concat(
            to_structs(F.array_except(names, null_names), False),
            to_structs(null_names, True),
        )

    def to_structs(names: Column, is_null: bool) -> Column:
        return F.transform(
            names,
            lambda name: F.struct(
                F.substr(name, F.lit(2)).alias("field_name"),
                F.lit(is_null).alias("is_null"),
            ),
        )

    fields = _parse_with_end_marker(
        text,
        "map<string, string>",
        lambda parsed: let(F.reverse(F.map_entries(parsed)), describe_fields),
    )
    return F.when(F.is_valid_utf8(text), fields)


def _mark_scalars(text: Column) -> Column:
    return F.regexp_replace(text, _SCALAR, f'"$2{_MARKER}$1"')


def _parse_with_end_marker(
    text: Column, object_type: str, extract: Callable[[Column], Column]
) -> Column:
    """Append a sentinel and parse the text. The sentinel is reached only without trailing content.

    The input cannot spoof the sentinel, because all of its keys carry a type marker.
    """
    wrapped = F.concat(F.lit("["), _mark_scalars(text), F.lit(',{"end":""}]'))
    return let(
        F.from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS),
        lambda items: F.when(F.get(items, 1)["end"].isNotNull(), extract(items[0])),
    )
