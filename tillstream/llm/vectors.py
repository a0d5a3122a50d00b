"""Shared vector search helpers: input validation, tiled execution and top-k merging."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillstream.operators.groups import get_shuffle_partitions

# Approximate number of queries that a task runs against one vector shard at a time.
BLOCK_QUERIES = 4096


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return each valid ``vec_id`` with its ``embedding`` cast to double precision.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite)
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated_df.select(F.col("vec_id").cast("long"), vector)


def search_in_tiles(
    shards: DataFrame,
    queries: DataFrame,
    n_queries: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Cogroup each ``shard`` with each block of queries routed to it, and apply ``search``.

    Neither side is broadcast, so both can be arbitrarily large. Returns ``query_id``, ``vec_id``
    and ``score`` columns.
    """
    n_blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))

    def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        keyed_df = df.withColumn("shard", F.col("shard").cast("long")).withColumn(
            "block", block
        )
        return keyed_df.repartition(
            get_shuffle_partitions(df), "shard", "block"
        ).groupBy("shard", "block")

    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    query_block = F.pmod(F.hash("vec_id"), F.lit(n_blocks))
    tiles = group_by_tile(shards, all_blocks).cogroup(
        group_by_tile(queries, query_block)
    )
    return tiles.applyInArrow(search, f"query_id long, vec_id long, score {score_type}")


def top_k_per_query(candidates: DataFrame, k: int, sort_order: Column) -> DataFrame:
    """Merge per-tile results into the top ``k`` per query, breaking ties by smaller ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(sort_order, "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
