"""Per-key aggregations and joins that preserve parallelism under data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.schemas import ORDER_FACT_COLUMNS, RECORD_SORT_COLUMNS
from tillstream.sources.scratch import stage_to_parquet

Transform = Callable[[DataFrame], DataFrame]

# A key is hot if it has at least MIN_HOT_ROWS rows and exceeds any of these thresholds: a fraction
# of all rows, a multiple of the average rows per task, or an absolute row count.
HOT_KEY_SHARE = 1 / 8
HOT_KEY_LOAD_FACTOR = 2
HOT_ROWS = 2_000_000
MIN_HOT_ROWS = 1_000
# Only the largest keys are treated as hot, which bounds the data collected and broadcast.
# Every other key then holds less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000
SAMPLED_SHARE = 0.02
_SALTS_PER_TASK = 4


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from each key's first row, with partial aggregation before the shuffle."""
    first_row = F.min(F.struct(*dict.fromkeys([*order, *columns]))).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row)
        .select(*keys, *(f"_first.{name}" for name in columns))
    )


def deduplicate_orders(
    orders: DataFrame, columns: Sequence[str] = ORDER_FACT_COLUMNS
) -> DataFrame:
    """Deduplicate by order id, keeping ``columns`` from the earliest record."""
    return first_per_key(orders, ["order_id"], RECORD_SORT_COLUMNS, columns)


def split_on_hot_keys(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to the few groups that are too large for one task and ``ordinary`` to the rest.

    The transforms must be equivalent, so that sampling for hot keys never affects the result.
    The input is read more than once: checkpoint it first if it is expensive to compute.
    """
    if not keys:
        return hot(df)
    is_hot = _sampled_hot_key_condition(df, keys)
    if is_hot is None:
        return ordinary(df)
    return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates using a window, or a broadcast join to avoid shuffling hot-key rows."""

    def aggregate_with_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return subset.withColumns(
            {name: agg_expr.over(window) for name, agg_expr in totals.items()}
        )

    def aggregate_with_broadcast(subset: DataFrame) -> DataFrame:
        keyed = subset.withColumn("_key", F.struct(*keys))
        aggregates = keyed.groupBy("_key").agg(
            *(agg_expr.alias(name) for name, agg_expr in totals.items())
        )
        return keyed.join(F.broadcast(aggregates), "_key").drop("_key")

    return split_on_hot_keys(df, keys, aggregate_with_window, aggregate_with_broadcast)


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], row_count: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, distributing hot keys across tasks.

    ``row_count`` names the ``lookup`` column that holds each key's row count. Rows with hot keys
    are salted, and the matching ``lookup`` row is replicated for every salt value.
    """
    staged_lookup = stage_to_parquet(lookup)
    columns = [*df.columns, *staged_lookup.drop(*keys).columns]
    is_hot = _hot_key_condition(staged_lookup, keys, F.col(row_count))
    return _salted_join(
        df, staged_lookup, keys, "left", is_hot, F.spark_partition_id()
    ).select(*columns)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Hot keys are detected by sampling ``df``, and their rows are salted by hashing ``salt_column``.
    """
    return _salted_join(
        df,
        lookup,
        keys,
        how,
        _sampled_hot_key_condition(df, keys),
        F.xxhash64(salt_column),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
    salt_expr: Column,
) -> DataFrame:
    if is_hot is None:
        return df.join(lookup, list(keys), how)
    num_salts = F.when(is_hot, _SALTS_PER_TASK * get_shuffle_partitions(df)).otherwise(
        1
    )
    # Unlike a random salt, this one is deterministic across task retries.
    salted = df.withColumn("_salt", F.pmod(salt_expr, num_salts).cast("int"))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _sampled_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    return _hot_key_condition(
        df.select(*keys).sample(SAMPLED_SHARE, seed=0), keys, 1 / SAMPLED_SHARE
    )


def _hot_key_condition(
    df: DataFrame, keys: Sequence[str], weight: Column | float
) -> Column | None:
    """Return a hot-key predicate, or None if no key is hot. Each row counts ``weight`` times."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    weighted = df.select(F.expr(key_hash).alias("hash"), F.lit(weight).alias("size"))
    key_sizes = weighted.rollup("hash").agg(F.sum("size").alias("size"))
    candidates = key_sizes.filter(F.col("size") >= MIN_HOT_ROWS).orderBy(F.desc("size"))
    top_key_sizes = dict(candidates.take(MAX_HOT_KEYS + 1))
    max_fraction = min(HOT_KEY_SHARE, HOT_KEY_LOAD_FACTOR / get_shuffle_partitions(df))
    threshold = min(HOT_ROWS, max_fraction * top_key_sizes.pop(None, 0))
    hot_hashes = [
        str(hash_value)
        for hash_value, size in top_key_sizes.items()
        if size > threshold
    ]
    return F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else None
