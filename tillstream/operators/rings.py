"""Detect fraud rings: customers who place identical suspicious orders at the same time.

A *meeting* is a group of flagged orders with the same price, quantity and ten-second window.
Customers and meetings form a bipartite graph whose edges are called *visits*. Customer pairs are
never fully materialized, because a meeting of n customers would produce O(n^2) of them.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import window_number
from tillstream.functions.rules import DEFAULT_RULES, Rules
from tillstream.operators.components import connected_components
from tillstream.operators.groups import (
    salted_join,
    get_shuffle_partitions,
    with_group_totals,
)
from tillstream.operators.windows import COUNT_WINDOW
from tillstream.sources.scratch import (
    cached,
    checkpoint_dataframe,
    stage_to_parquet,
    stage_and_clean_up,
)

# Approximate maximum number of edges per task for a single customer or meeting.
VISITS_PER_SLICE = 100_000
# Rings with more edges than this are never loaded into a single task.
MAX_LOCAL_RING_VISITS = 100_000
_BATCH_ROWS = 10_000
_NODE_COLUMNS = ("customer_id", "meeting")


def find_shared_meetings(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the customers of each ``meeting`` with at least two; ``host`` is their minimum id."""
    window = window_number("event_time", COUNT_WINDOW).alias("window")
    meeting = F.struct("price", "quantity", window)
    edges = orders.where(rules.is_flagged()).select(
        meeting.alias("meeting"), "customer_id"
    )
    with_hosts = with_group_totals(
        checkpoint_dataframe(edges.distinct()),
        ["meeting"],
        host=F.min("customer_id"),
        size=F.count("*"),
    )
    return with_hosts.where(F.col("size") > 1).drop("size")


def assign_rings(meetings: DataFrame) -> DataFrame:
    """Return each linked customer's ring id (the ring's minimum customer id) and ring size."""
    with_ring_ids = with_group_totals(
        _find_customer_components(meetings),
        ["component"],
        ring_id=F.min("customer_id"),
        ring_size=F.count("*"),
    )
    return with_ring_ids.drop("component")


def get_confirmed_fraud_customers(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct customers on any record of an order that analysts labelled as fraud."""
    fraud_order_ids = stage_to_parquet(labels.where("is_fraud").select("order_id"))
    order_customers = orders.select("order_id", "customer_id")
    return (
        order_customers.join(fraud_order_ids, "order_id", "semi")
        .select("customer_id")
        .distinct()
    )


def compute_fraud_distances(confirmed: DataFrame, meetings: DataFrame) -> DataFrame:
    """Compute the hop count from each connected customer to the nearest one with confirmed fraud.

    Only rings with a confirmed customer are searched. Rings with up to `MAX_LOCAL_RING_VISITS`
    edges use a single-task breadth-first search (BFS), regardless of path length. Larger rings use
    a distributed BFS.
    """

    def compute_distances() -> DataFrame:
        edges = stage_to_parquet(meetings)
        sources = stage_to_parquet(
            confirmed.withColumn("nearest_confirmed_id", F.col("customer_id"))
        )
        members = _find_customer_components(edges).join(sources, "customer_id", "left")
        ring_edges = stage_to_parquet(
            salted_join(
                edges.select(*_NODE_COLUMNS), members, ["customer_id"], "meeting"
            )
        )
        with_counts = with_group_totals(
            ring_edges,
            ["component"],
            size=F.count("*"),
            sources=F.count("nearest_confirmed_id"),
        )
        reachable = stage_to_parquet(with_counts.where(F.col("sources") > 0))
        is_small = F.col("size") <= MAX_LOCAL_RING_VISITS
        distances = [
            _run_local_bfs(reachable.where(is_small)),
            sources.withColumn("hops", F.lit(0)),
        ]
        if not reachable.where(~is_small).isEmpty():
            distances += _run_distributed_bfs(reachable.where(~is_small), sources)
        return reduce(DataFrame.unionByName, distances)

    return stage_and_clean_up(meetings.sparkSession, compute_distances)


def _find_customer_components(meetings: DataFrame) -> DataFrame:
    host_edges = meetings.where(F.col("customer_id") != F.col("host")).select(
        "customer_id", "host"
    )
    return connected_components(host_edges).toDF("customer_id", "component")


def _run_local_bfs(edges: DataFrame) -> DataFrame:
    """Run an in-memory BFS on one ring at a time and return the customers reached."""

    def search_ring(ring: Iterator[tuple]) -> Iterator[tuple[str, int, str]]:
        meetings_by_customer = defaultdict(list)
        customers_by_meeting = defaultdict(list)
        visited = set()
        for _, customer, meeting, is_confirmed in ring:
            meetings_by_customer[customer].append(meeting)
            customers_by_meeting[meeting].append(customer)
            if is_confirmed:
                visited.add(customer)
        # Every BFS level preserves this order, so ties go to the smallest confirmed id.
        queue = deque((customer, 0, customer) for customer in sorted(visited))
        while queue:
            customer, hops, source_id = queue.popleft()
            for meeting in meetings_by_customer[customer]:
                for neighbour in set(customers_by_meeting.pop(meeting, ())) - visited:
                    visited.add(neighbour)
                    queue.append((neighbour, hops + 1, source_id))
                    yield queue[-1]

    def search_rings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row for batch in batches for row in batch.itertuples(index=False, name=None)
        )
        distances = (
            row for _, ring in groupby(rows, itemgetter(0)) for row in search_ring(ring)
        )
        while chunk := list(islice(distances, _BATCH_ROWS)):
            yield pd.DataFrame(
                chunk, columns=["customer_id", "hops", "nearest_confirmed_id"]
            )

    meeting = F.col("meeting").cast("string")
    is_confirmed = F.isnotnull("nearest_confirmed_id")
    return (
        edges.select(
            "component", "customer_id", meeting, is_confirmed.alias("is_confirmed")
        )
        .repartition("component")
        .sortWithinPartitions("component")
        .mapInPandas(
            search_rings, "customer_id string, hops int, nearest_confirmed_id string"
        )
    )


def _run_distributed_bfs(edges: DataFrame, sources: DataFrame) -> list[DataFrame]:
    """Run a multi-source BFS and return one DataFrame of customers per hop count.

    Edges are partitioned once by customer and once by meeting, so each iteration shuffles only the
    nodes it reaches. High-degree customers and meetings are salted into several slices.
    """
    edges, levels = edges.select(*_NODE_COLUMNS), []
    for node_col in _NODE_COLUMNS:
        with_degree = with_group_totals(edges, [node_col], visits=F.count("*"))
        with_slice_count = with_degree.withColumn(
            f"{node_col}_slices", F.ceil(F.col("visits") / VISITS_PER_SLICE)
        )
        edges = stage_to_parquet(with_slice_count.drop("visits"))
    customers = edges.select("customer_id", "customer_id_slices").distinct()
    previous = frontier = stage_to_parquet(customers.join(sources, "customer_id"))
    with (
        cached(_partition_visits(edges, *_NODE_COLUMNS)) as by_customer,
        cached(_partition_visits(edges, *reversed(_NODE_COLUMNS))) as by_meeting,
    ):
        while not frontier.isEmpty():
            meeting_frontier = _expand_frontier(frontier, by_customer, *_NODE_COLUMNS)
            neighbours = _expand_frontier(
                meeting_frontier, by_meeting, *reversed(_NODE_COLUMNS)
            )
            # The graph is undirected, so a neighbour is either unvisited or in the last two levels.
            unvisited = neighbours.join(previous.union(frontier), "customer_id", "anti")
            previous, frontier = frontier, stage_to_parquet(unvisited)
            hops = F.lit(len(levels) + 1).alias("hops")
            levels.append(frontier.select("customer_id", hops, "nearest_confirmed_id"))
    return levels


def _partition_visits(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    salted = edges.withColumn(
        "slice", F.pmod(F.xxhash64(dst_col), F.col(f"{src_col}_slices"))
    )
    projected = salted.select(src_col, "slice", dst_col, f"{dst_col}_slices")
    partitioned = projected.repartition(get_shuffle_partitions(edges), src_col, "slice")
    return partitioned.sortWithinPartitions(src_col, "slice")


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return the frontier's neighbours, each with the smallest confirmed id that reaches it."""
    all_slices = F.explode(F.sequence(F.lit(0), F.col(f"{src_col}_slices") - 1))
    return (
        edges.join(frontier.withColumn("slice", all_slices), [src_col, "slice"])
        .groupBy(dst_col, f"{dst_col}_slices")
        .agg(F.min("nearest_confirmed_id").alias("nearest_confirmed_id"))
    )
