"""Building blocks for array expressions that stay fast on very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` or its nested functions reference it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function.

    Each pass doubles the range that an element covers. This takes O(n log n) time, whereas
    appending to an array one element at a time would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_preceding(value: Column, index: Column) -> Column:
            preceding = F.get(acc, index - F.pow(2, exponent).cast("int"))
            return F.coalesce(combine(preceding, value), value)

        return F.transform(acc, combine_with_preceding)

    def scan(initial: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, scan_step)

    return let(values, scan)
