"""Exact near-duplicate clustering, using a Jaccard join on token-combination prefixes.

1. Count shingles across the corpus and sort each document's set by ascending frequency.
   Deduplicate identical sets.
2. Index each set's prefix: rare shingles individually, and frequent ones in pairs or triples, which
   stay selective where a single shingle would match everything. The prefix is extended until any
   similar set must share one of these signatures (Wang et al., "Local similarity search for
   unstructured text", 2016).
3. Verify the sets that share a signature against its leader only: the set with the smallest
   fraction of shingles missed before that signature. This connects even a very large cluster of
   near duplicates in linear time.
4. If a leader's followers still span several components, verify those outside the largest component
   against all its followers, in tiles of bounded size. This ensures that no edge between two
   clusters is missed.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus_counts import map_with_frequencies
from tillstream.llm.documents import (
    DOC_KEY_COLUMNS,
    to_doc_id,
    join_and_number_duplicates,
    unwrap_rows,
    wrap_rows,
)
from tillstream.llm.shingle_sets import (
    Shingles,
    is_similar,
    find_spanning_edges,
    overlaps,
    with_shingle_sets,
    compute_signatures,
)
from tillstream.llm.staging import staged, stages_result
from tillstream.llm.tasks import apply_in_slices, slice_batches
from tillstream.operators.components import connected_components
from tillstream.operators.groups import (
    salted_join,
    get_shuffle_partitions,
    with_group_totals,
)

# Approximate limits on the number of shingles and sets on each side of a tile.
TILE_SHINGLES = 2**19
TILE_SETS = 1024
# A grid with fewer tiles than tasks is subdivided, down to this many sets per tile side.
_MIN_TILE_SETS = 100
_EDGES_PER_TASK = 500_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. Two documents share
    an edge if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, is at
    least ``threshold``. A text with fewer than ``shingle_words`` words is one shingle; a null or
    blank text has none and matches nothing. Texts may have any length. Duplicate rows count as one
    document and produce one output row. A document with a null id is matched like any other, but
    ``component_id`` is null only if its component has no other id. Other columns are ignored, and
    an empty input produces an empty result.
    """
    return _group_documents(docs, shingle_words, threshold).select(
        to_doc_id(),
        F.col("size").alias("n_shingles"),
        to_doc_id("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, unchanged.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    groups = _group_documents(docs, shingle_words, threshold)
    representatives = groups.filter(
        F.struct(*DOC_KEY_COLUMNS) == F.col("first")
    ).select(*DOC_KEY_COLUMNS)
    numbered = join_and_number_duplicates(
        wrap_rows(docs), representatives, DOC_KEY_COLUMNS
    )
    return unwrap_rows(numbered.filter(F.col("repeat") == 1))


@stages_result
def _group_documents(
    docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Return each document's key and ``size``, with the smallest key in its group as ``first``."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    documents = staged(_build_shingle_sets(docs, shingle_words, threshold))
    candidates = documents.filter(F.col("digest").isNotNull())
    set_aggs = (
        F.first(name).alias(name) for name in ("size", "shingles", "frequencies")
    )
    distinct_sets = candidates.groupBy("digest").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("least"), *set_aggs
    )
    sets = staged(distinct_sets.withColumn("set", F.monotonically_increasing_id()))

    labelled = staged(
        _with_component_ids(
            sets.select("set", "digest", "least"),
            _cluster_similar_sets(sets, threshold),
        )
    )
    with_representatives = with_group_totals(
        labelled, ["component"], first=F.min("least")
    )
    members = candidates.select(*DOC_KEY_COLUMNS, "size", "digest")
    grouped = salted_join(
        members, with_representatives.select("digest", "first"), ["digest"], "id"
    ).drop("digest")
    singletons = documents.filter(F.col("digest").isNull())
    return grouped.unionByName(
        singletons.select(
            *DOC_KEY_COLUMNS, "size", F.struct(*DOC_KEY_COLUMNS).alias("first")
        )
    )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Build each document's shingle set, with a ``digest`` that only identical sets share.

    The digest is null if the document cannot match any other.
    """
    sets = map_with_frequencies(
        docs,
        lambda texts: Shingles(texts, shingle_words),
        lambda chunk, shingles, frequencies: with_shingle_sets(
            chunk, shingles, frequencies, threshold
        ),
        "id long, text_hash long, size long, shingles binary, frequencies binary",
    )
    n_shared = F.length("frequencies")
    doc_key = F.concat_ws(":", *DOC_KEY_COLUMNS)
    digest = F.when(n_shared < F.col("size"), doc_key).otherwise(
        F.sha2("shingles", 256)
    )
    return sets.withColumn("digest", F.when(n_shared > 0, digest))


def _cluster_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``component`` of each ``set`` that has at least one edge."""
    followers = _find_leader_candidates(sets, threshold)
    components = _find_connected_components(
        _find_leader_edges(followers, sets, threshold)
    )
    follower_edges = _find_follower_edges(
        staged(_with_component_ids(followers, components)), sets, threshold
    )
    return (
        components
        if follower_edges.isEmpty()
        else _find_connected_components(components.unionByName(follower_edges))
    )


@stages_result
def _find_leader_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``set`` and its ``size`` with each signature's ``leader``, excluding self-pairs."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            signatures_per_set = [
                compute_signatures(
                    np.frombuffer(hashes, np.uint64).tolist(),
                    frequencies,
                    size,
                    threshold,
                )
                for _, size, hashes, frequencies in zip(*batch.to_pydict().values())
            ]
            keys = np.array(
                [key for signatures in signatures_per_set for key in signatures],
                np.uint64,
            ).view(np.int64)
            miss_counts = pa.array(
                [
                    count
                    for signatures in signatures_per_set
                    for count in signatures.values()
                ],
                pa.int64(),
            )
            row_indices = np.repeat(
                np.arange(len(batch)),
                [len(signatures) for signatures in signatures_per_set],
            )
            postings = batch.select(["set", "size"]).take(row_indices)
            yield postings.append_column("signature", pa.array(keys)).append_column(
                "missed", miss_counts
            )

    index = sets.select("set", "size", "shingles", "frequencies").mapInArrow(
        build_postings, "set long, size long, signature long, missed long"
    )
    missed_share = F.col("missed") / F.col("size")
    leader = F.min(F.struct(missed_share.alias("missed_share"), "set"))
    with_leaders = with_group_totals(staged(index), ["signature"], leader=leader)
    # The smaller of two similar sets misses at most this fraction of its shingles, so a signature
    # can be pruned if all of its sets miss more.
    within_miss_bound = F.col("leader.missed_share") <= float(
        (1 - threshold) / (1 + threshold)
    )
    pairs = with_leaders.filter(within_miss_bound).select(
        F.col("leader.set").alias("leader"), "set", "size"
    )
    return pairs.filter(F.col("leader") != F.col("set")).distinct()


@stages_result
def _find_leader_edges(
    followers: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    set_shingles = sets.select("set", "size", "shingles")
    leaders = set_shingles.toDF("leader", "leader_size", "leader_shingles")
    sizes = F.col("size"), F.col("leader_size")
    overlap = apply_in_slices(overlaps, F.struct("shingles", "leader_shingles"), "long")
    return (
        salted_join(followers, leaders, ["leader"], "set")
        .filter(is_similar(F.least(*sizes), *sizes, threshold))
        .join(set_shingles.drop("size"), "set")
        .withColumn("overlap", overlap)
        .filter(is_similar(F.col("overlap"), *sizes, threshold))
        .select("set", "leader")
    )


@stages_result
def _find_follower_edges(
    followers: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges between components by comparing sets that share a leader."""

    def count_axis_tiles(load: Column, n_members: Column) -> Column:
        min_tiles = F.least(
            n_members / _MIN_TILE_SETS, F.lit(math.sqrt(get_shuffle_partitions(sets)))
        )
        return F.ceil(F.greatest(load, min_tiles))

    load = F.greatest(F.col("size") / TILE_SHINGLES, F.lit(1 / TILE_SETS))
    largest = F.max(F.struct("load", "members", "component"))
    outside_largest = (F.sum(name) - largest[name] for name in ("load", "members"))
    leader_grids = (
        followers.groupBy("leader", "component")
        .agg(F.sum(load).alias("load"), F.count("*").alias("members"))
        .groupBy("leader")
        .agg(
            F.count("*").alias("components"),
            largest["component"].alias("largest"),
            count_axis_tiles(*outside_largest).alias("tile_rows"),
            count_axis_tiles(F.sum("load"), F.sum("members")).alias("tile_columns"),
        )
        .filter(F.col("components") > 1)
    )
    members = salted_join(followers, staged(leader_grids), ["leader"], "set")
    probe_tiles = F.when(
        F.col("component") != F.col("largest"), _assign_tiles(stray=True)
    )
    tiles = F.concat(_assign_tiles(stray=False), F.coalesce(probe_tiles, F.array()))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        probe_sets = tile.filter(tile["stray"])
        candidate_sets = tile.filter(pc.invert(tile["stray"]))
        return find_spanning_edges(probe_sets, candidate_sets, threshold)

    return (
        members.join(sets.select("set", "shingles"), "set")
        .select("leader", "component", "size", "shingles", F.inline(tiles))
        .groupBy("leader", "row", "column")
        .applyInArrow(find_tile_edges, "set long, component long")
    )


def _assign_tiles(stray: bool) -> Column:
    """Return the tiles in its leader's grid that a set is replicated to.

    With ``stray``, used for probe sets outside the largest component, these form one row of the
    grid. Otherwise they form one column.
    """

    def build_tile(index: Column) -> Column:
        row = F.pmod(F.xxhash64("set"), F.col("tile_rows")) if stray else index
        column = index if stray else F.pmod(F.xxhash64("set"), F.col("tile_columns"))
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(stray).alias("stray")
        )

    n_tiles = F.col("tile_columns" if stray else "tile_rows")
    return F.transform(F.sequence(F.lit(0), n_tiles - 1), build_tile)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    # Larger partitions let each task merge more edges locally, so fewer iterations are needed.
    repartitioned = edges.repartition(
        max(1, math.ceil(edges.count() / _EDGES_PER_TASK))
    )
    string_edges = repartitioned.select(
        *(F.col(name).cast("string") for name in edges.columns)
    )
    components = connected_components(string_edges)
    return components.select(
        F.col("node").cast("long").alias("set"), F.col("component").cast("long")
    )


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "set", "left")
    return joined.withColumn("component", F.coalesce("component", "set"))
