"""Per-group quantiles: exact via a distributed sort, or approximate via a mergeable sketch."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillstream.operators.ordered import group_sum, running_count, with_window_measures
from tillstream.sources.scratch import checkpoint_dataframe

# Decimals with up to this many digits round-trip through a double without losing precision.
_DOUBLE_DIGITS = 15


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **probabilities: Fraction
) -> DataFrame:
    """Return each group's ``row_count`` n and, per probability q, the value at rank ceil(q * n).

    Unlike Spark's built-in exact percentile, this does not collect a group's values in one task.
    """
    ranked = with_window_measures(
        df.select(*keys, value),
        keys,
        [value],
        place=running_count(),
        row_count=group_sum(F.lit(1)),
    )

    def nearest_rank_quantile(probability: Fraction) -> Column:
        meets_rank = (
            F.col("place") * probability.denominator
            >= F.col("row_count") * probability.numerator
        )
        return F.min(F.when(meets_rank, F.col(value)))

    quantiles = (
        nearest_rank_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*keys, "row_count").agg(*quantiles)


def estimated_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    per_milles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Return the ``row_count`` and a quantile ``estimate`` for each group and ``per_mille``.

    Each estimate is an actual input value, with a rank error of at most ``row_count / accuracy``.
    """
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    summaries = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(F.col(value).cast("double"), probabilities, accuracy).alias(
            "estimate"
        ),
    )
    pairs = F.arrays_zip(F.lit(list(per_milles)).alias("per_mille"), "estimate")
    estimates = summaries.select(
        *keys, "row_count", F.inline(pairs).alias("per_mille", "estimate")
    )
    reordered = estimates.select(*keys, "per_mille", "row_count", "estimate")
    return _resolve_original_values(reordered, df, keys, value)


def _resolve_original_values(
    estimates: DataFrame, source_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Convert estimates from doubles back to the source column's type.

    Decimals that exceed double precision are looked up in the source data instead of being cast.
    """
    value_type = source_df.schema[value].dataType
    if isinstance(value_type, DecimalType):
        estimates = checkpoint_dataframe(estimates)
        is_inexact = F.abs("estimate") >= 10.0 ** (_DOUBLE_DIGITS - value_type.scale)
        if not estimates.filter(is_inexact).isEmpty():
            as_double = F.col(value).cast("double").alias("estimate")
            value_lookup = source_df.groupBy(*keys, as_double).agg(
                F.min(value).alias(value)
            )
            joined = estimates.join(value_lookup, [*keys, "estimate"])
            return joined.withColumn("estimate", F.col(value)).select(
                *estimates.columns
            )
    return estimates.withColumn("estimate", F.col("estimate").cast(value_type))
