"""Source mixing to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents a fractional copy count. Rounding these independently
would give an error that grows with the square root of the document count. Instead, documents are
paired and fractional mass, measured in words, is transferred until one has an integer count. The
direction is randomized to preserve each document's expected count (Deville and Tille, 1998). The
unresolved document in each group moves up a reduction tree, so a source of any size ends with at
most one fractional count, which is rounded to the nearest integer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import splitmix64_hash
from tillstream.llm.documents import (
    DOC_KEY_COLUMNS,
    to_doc_id,
    select_with_doc_key,
    join_and_number_duplicates,
    unwrap_rows,
    wrap_rows,
)
from tillstream.llm.staging import staged, stages_result
from tillstream.llm.tasks import apply_in_slices
from tillstream.llm.words import TokenizedTexts
from tillstream.operators.groups import salted_join, get_shuffle_partitions
from tillstream.operators.ordered import running_count, with_window_measures

# Approximate number of documents processed by each node of the reduction tree.
FAN_IN = 1000
# A row's duplicates are exploded in chunks of at most this size, which are spread across tasks.
REPEATS_AT_ONCE = 10_000
_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "source_key"]

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    Sizes are word counts. A budget of ``volume`` times the corpus size is split across sources by
    ``weights``: either a mapping, where missing sources have weight 0, or a sequence cycled over
    the sources in code point order. Each target is capped at ``max_copies`` times the source size,
    and the excess is redistributed to the other sources by weight. Each source ends within half a
    document of its target. The result depends only on the rows and the seed.

    Returns one row per input row, with its ``doc_id``, ``source``, ``size`` and ``copies``, and its
    source's ``source_size`` and ``target``. Null is treated as a separate source, sorted last. Null
    texts and texts without words have size 0 and are never sampled. Duplicate rows and null ids are
    treated like any others. Other columns are ignored, and empty input gives an empty result.
    """
    rows = _explode_duplicates(
        _plan_document_copies(docs, weights, volume, max_copies, seed)
    )
    return rows.select(
        to_doc_id(), "source", "size", "source_size", "target", _copies_per_row()
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated by the copy count that `plan_mix` computes."""
    plan = _plan_document_copies(docs, weights, volume, max_copies, seed).filter(
        F.col("copies") > 0
    )
    keyed = wrap_rows(docs).withColumn("source_key", F.xxhash64("row.source"))
    rows = join_and_number_duplicates(
        keyed, plan.select(*_KEY_COLUMNS, "repeats", "copies"), _KEY_COLUMNS
    )
    return unwrap_rows(
        rows.select("row", F.explode(F.array_repeat(F.lit(0), _copies_per_row())))
    )


def _explode_duplicates(distinct_docs: DataFrame) -> DataFrame:
    """Explode each document into one row per occurrence, numbered by ``repeat``."""
    chunk_start = F.explode(F.sequence(F.lit(1), "repeats", F.lit(REPEATS_AT_ONCE)))
    chunks = distinct_docs.withColumn("first", chunk_start)
    is_skewed = F.col("repeats") > REPEATS_AT_ONCE
    skewed_chunks = chunks.filter(is_skewed).repartition(
        get_shuffle_partitions(distinct_docs), *_KEY_COLUMNS, "first"
    )
    chunk_end = F.least("repeats", F.col("first") + REPEATS_AT_ONCE - 1)
    repeat = F.explode(F.sequence("first", chunk_end))
    return (
        chunks.filter(~is_skewed)
        .unionByName(skewed_chunks)
        .withColumn("repeat", repeat)
    )


def _copies_per_row() -> Column:
    """Distribute a document's copies evenly across its duplicate rows."""
    return F.expr("int((copies + repeats - repeat) div repeats)").alias("copies")


@stages_result
def _plan_document_copies(
    docs: DataFrame, weights: Weights, volume: float, max_copies: int, seed: int
) -> DataFrame:
    """Return one row per document with its occurrence count (``repeats``) and total ``copies``."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(TokenizedTexts(texts).bounds))

    word_count = apply_in_slices(count_words, "text", "long")
    rows = select_with_doc_key(
        docs,
        F.xxhash64("source").alias("source_key"),
        "source",
        word_count.alias("size"),
    )
    distinct_docs = staged(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("repeats"))
    )
    source_sizes = distinct_docs.groupBy("source_key", "source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
        F.ceil(F.count("*") / FAN_IN).alias("leaves"),
    )
    sources = _with_targets(
        staged(_with_weights(staged(source_sizes), weights)), volume, max_copies
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    expected_copies = sampling_rate * F.col("repeats")
    seeded_hash = F.xxhash64(*_KEY_COLUMNS, F.lit(seed))
    unrounded = salted_join(
        distinct_docs, sources.drop("source"), ["source_key"], "id"
    ).withColumns(
        {
            "copies": F.floor(expected_copies),
            "mass": (expected_copies - F.floor(expected_copies)) * F.col("size"),
            "ticket": seeded_hash,
            "node": F.pmod(seeded_hash, F.col("leaves")),
        }
    )
    sampled = _run_tree_sampling(
        unrounded, sources.agg(F.max("leaves")).first()[0] or 1
    )
    copies = F.col("copies") + (2 * F.col("mass") > F.col("size")).cast("long")
    return sampled.select(
        *distinct_docs.columns, "source_size", "target", copies.alias("copies")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    weight_array = F.lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        keys = F.array(
            *(F.xxhash64(F.lit(source).cast("string")) for source in weights)
        )
        index = F.array_position(keys, F.col("source_key")) - 1
        return sources.withColumn(
            "weight", F.coalesce(F.get(weight_array, index), F.lit(0.0))
        )
    flagged = sources.withColumn("unnamed", F.col("source").isNull())
    ranked = with_window_measures(
        flagged, [], ["unnamed", "source"], rank=running_count()
    )
    weight = F.get(weight_array, (F.col("rank") - 1) % len(values))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Compute each source's ``target`` by water-filling.

    The words per unit of weight are increased until the uncapped sources use the remaining budget.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _run_tree_sampling(df: DataFrame, n_nodes: int) -> DataFrame:
    """Sample level by level, moving fractional rows up the tree until each source has one node."""
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
    resolved_dfs = []
    while True:
        df = df.groupBy("source_key", "node").applyInArrow(
            _sample_node, _to_nullable_schema(df)
        )
        if n_nodes == 1:
            return reduce(DataFrame.unionByName, resolved_dfs, df)
        df = staged(df)
        resolved_dfs.append(df.filter(~is_fractional))
        df = df.filter(is_fractional).withColumn(
            "node", F.floor(F.col("node") / FAN_IN)
        )
        n_nodes = -(-n_nodes // FAN_IN)


def _to_nullable_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _sample_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("ticket")
    masses = pivotal_sample(
        *(node[name].to_numpy() for name in ("mass", "size", "ticket"))
    )
    return node.set_column(node.column_names.index("mass"), "mass", pa.array(masses))


def pivotal_sample(
    masses: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Transfer mass within pairs until at most one item is strictly between 0 and its size.

    Preserves the total mass and each item's expected mass. Any two items are paired at most once,
    so hashing their ``seeds`` gives an independent random draw.
    """
    masses = masses.astype(float)
    while len(pending := np.flatnonzero((masses > 0) & (masses < sizes))) > 1:
        left, right = pending[:-1:2], pending[1::2]
        pair_mass = masses[left] + masses[right]
        left_max = np.minimum(sizes[left], pair_mass)
        right_max = np.minimum(sizes[right], pair_mass)
        gain = left_max - masses[left]
        loss = right_max - masses[right]
        draws = (
            splitmix64_hash(
                splitmix64_hash(seeds[left]) + seeds[right].astype(np.uint64)
            )
            / 2.0**64
        )
        fill_left = draws * (gain + loss) < loss
        masses[left] = np.where(fill_left, left_max, pair_mass - right_max)
        masses[right] = np.where(fill_left, pair_mass - left_max, right_max)
    return masses
