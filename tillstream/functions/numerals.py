"""Lossless parsing of untrusted numeric strings, where a plain cast would round, trim or fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_ZERO_PATTERN = r"\A[+-]?[0.]++(?![0-9])"


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer; null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_decimal_numeral(text: Column) -> Column:
    """Check whether a string is a valid decimal; a sign, an exponent and '.5' are allowed."""
    return text.rlike(_DECIMAL_PATTERN)


def needs_rounding(text: Column, scale: int) -> Column:
    """Check whether a decimal string has a non-zero digit beyond ``scale`` decimal places."""
    digits, point_position = _extract_digits_and_point(text)
    return ~text.rlike(_ZERO_PATTERN) & (
        F.length(F.rtrim(digits, F.lit("0"))) - point_position > scale
    )


def exact_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal string, or return null if the type cannot represent it exactly.

    Even ``try_cast`` fails on extreme exponents, so only values known to fit are cast.
    """
    data_type = f"decimal({precision},{scale})"
    fast_path_pattern = (
        rf"\A-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{0,{scale}}})?\z"
    )
    digits, point_position = _extract_digits_and_point(text)
    leading_zeros = F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))
    return (
        F.when(text.rlike(fast_path_pattern), text.try_cast(data_type))
        .when(~is_decimal_numeral(text), None)
        .when(text.rlike(_ZERO_PATTERN), F.lit(0).cast(data_type))
        .when(point_position - leading_zeros > precision - scale, None)
        .when(~needs_rounding(text, scale), text.try_cast(data_type))
    )


def _extract_digits_and_point(text: Column) -> tuple[Column, Column]:
    """Return the significand's digits and the exponent-adjusted decimal point position."""
    integer_part, fraction_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    point_shift = F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    return F.concat(integer_part, fraction_part), F.length(integer_part) + point_shift
