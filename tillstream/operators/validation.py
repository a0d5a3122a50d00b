"""Helpers for validated rows: input columns, a parsed value and a nullable ``reject_reason``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.evaluation import pushdown_barrier


def with_validation_result(
    df: DataFrame, output_col: str, value: Column, reject_reason: Column
) -> DataFrame:
    """Add the parsed value and its ``reject_reason``, evaluating each only once."""
    result = pushdown_barrier(
        F.struct(value.alias(output_col), reject_reason.alias("reject_reason"))
    )
    return df.withColumn("_outcome", result).select("*", "_outcome.*").drop("_outcome")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("reject_reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, the complement of `accepted`."""
    return validated.filter(F.col("reject_reason").isNotNull())


def clear_accepted_payloads(validated: DataFrame) -> DataFrame:
    """Null out quarantine-only columns on valid records to keep a cached DataFrame small."""
    is_rejected = F.isnotnull("reject_reason")
    raw_columns = {
        name: F.when(is_rejected, F.col(name))
        for name in ("record_value", "topic", "headers")
    }
    return validated.withColumns(raw_columns)
