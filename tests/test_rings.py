"""Test fraud rings and distances on worst-case graphs: long chains and high-degree nodes."""

import random

import pytest
from tests.support.data import timestamp_at, make_order
from tillstream.operators import rings
from tillstream.operators.components import connected_components
from tillstream.plans.fraud.jobs import fraud_ring_distance, fraud_rings
from tillstream.sources.scratch import cached


def make_concurrent_orders(window_index, *customers):
    return [
        make_order(10 * window_index, customer, price=6000) for customer in customers
    ]


def test_connected_components_merge_across_small_edge_batches(spark):
    chain_lengths = {"a": 300, "b": 40, "": 1}
    edges = [
        (f"{name}/{n}", f"{name}/{n + 1}")
        for name in chain_lengths
        for n in range(chain_lengths[name])
    ]
    random.Random(3).shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    try:
        labels = connected_components(
            spark.createDataFrame(edges), batches_at_once=1
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({component for _, component in labels}) == len(chain_lengths)
    assert all(
        node.split("/")[0] == component.split("/")[0] for node, component in labels
    )


def test_frontier_expansion_does_not_reshuffle_visits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = ["customer_id", "meeting", "customer_id_slices", "meeting_slices"]
    visits_df = session.createDataFrame([("a", 1, 1, 1)], columns)
    frontier_df = session.createDataFrame(
        [("a", 1, "a")], [*columns[::2], "nearest_confirmed_id"]
    )
    with cached(rings._partition_visits(visits_df, *columns[:2])) as partitioned_df:
        expanded_df = rings._expand_frontier(frontier_df, partitioned_df, *columns[:2])
        assert expanded_df.collect() == [(1, 1, "a")]
        join_plan = (
            expanded_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("SortMergeJoin")[2]
        )
    assert join_plan.index("InMemoryTableScan") < join_plan.index("Exchange")
