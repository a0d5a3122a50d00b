"""Helpers for evaluating an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown.

    The optimizer inlines a column's definition into every filter that references it, so a payload
    would be decoded once per reference. It does not inline across a generator. Use the result
    directly in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``expr``, evaluating ``expr`` once however often it is referenced."""
    return F.transform(F.array(expr), lambda x: body(x))[0]
