"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.sources.scratch import stage_to_parquet, stage_and_clean_up

# Maximum Arrow batches of edges that a task buffers at once; one million edges by default.
MAX_BUFFERED_BATCHES = 100


def connected_components(
    edges: DataFrame, batches_at_once: int = MAX_BUFFERED_BATCHES
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative id of its ``component``.

    Each iteration merges every node into the lowest-hash node connected to it within any one task's
    edges. Even merging only direct neighbours contracts the graph by a constant factor regardless
    of topology (Boegeholz et al., "In-database connected component analysis", 2020), so a chain of
    n nodes takes at most about log n iterations.
    """

    def compute_labels() -> DataFrame:
        remaining_edges = stage_to_parquet(edges.toDF("node", "neighbour"))
        merges = []
        for seed in count():
            merges.append(
                stage_to_parquet(
                    _find_merge_targets(remaining_edges, seed, batches_at_once)
                )
            )
            remaining_edges = stage_to_parquet(
                _contract_edges(remaining_edges, merges[-1])
            )
            if remaining_edges.isEmpty():
                break
        labels = merges.pop()
        for merge_targets in reversed(merges):
            labels = stage_to_parquet(_compose_merges(merge_targets, labels))
        return labels.withColumnRenamed("target", "component")

    return stage_and_clean_up(edges.sparkSession, compute_labels)


def _find_merge_targets(edges: DataFrame, seed: int, batches_at_once: int) -> DataFrame:
    def find_local_components(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(edges_pdf.to_numpy().ravel())
        ranks = pd.util.hash_array(nodes, hash_key=f"{seed:016d}").astype(np.int64)
        rank_order = np.argsort(ranks)
        ranked_edges = np.argsort(rank_order)[endpoints].reshape(-1, 2)
        # Union-find on nodes numbered in hash order: link each edge's higher root to its lower
        # root until convergence.
        parent = np.arange(len(nodes))
        while np.ptp(roots := parent[ranked_edges], axis=1).any():
            np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        root_indices = rank_order[parent]
        return pd.DataFrame(
            {
                "node": nodes[rank_order],
                "target": nodes[root_indices],
                "rank": ranks[root_indices],
            }
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, batches_at_once)):
            yield find_local_components(pd.concat(chunk))

    candidates = edges.mapInPandas(
        process_partition, "node string, target string, rank bigint"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "target"))["target"].alias("target")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    relabelled = edges.join(merge_targets.toDF("node", "one"), "node").join(
        merge_targets.toDF("neighbour", "other"), "neighbour"
    )
    endpoints = F.least("one", "other").alias("node"), F.greatest("one", "other").alias(
        "neighbour"
    )
    return (
        relabelled.where(F.col("one") != F.col("other")).select(*endpoints).distinct()
    )


def _compose_merges(merge_targets: DataFrame, final_targets: DataFrame) -> DataFrame:
    joined = merge_targets.join(final_targets.toDF("target", "final"), "target", "left")
    return joined.select("node", F.coalesce("final", "target").alias("target"))
