"""Test mixing targets against hand-computed values, and pivotal sampling's sums and means."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_df,
    max_partition_fraction,
    with_extra_columns,
    words_of,
)
from tillstream.llm import jobs, mixing
from tillstream.llm.mixing import mix, pivotal_sample, plan_mix

SCHEMA = "doc_id long, source string, text string"


def assert_near_targets(plan):
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            assert abs(row.copies - (row.size and row.target / row.source_size)) < 1


def test_pivotal_sampling_preserves_sum_and_expected_values():
    sizes = np.array([1, 10, 100, 7, 30, 5, 4])
    masses = np.array([0.9, 2, 50, 0, 30, 1, 3.5])
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            pivotal_sample(masses, sizes, rng.integers(-(2**63), 2**63, 7))
            for _ in range(4000)
        ]
    )
    assert samples.sum(axis=1) == pytest.approx(masses.sum())
    assert ((samples > 0) & (samples < sizes)).sum(axis=1).max() == 1
    assert (samples >= 0).all() and (samples <= sizes).all()
    assert samples.mean(axis=0) / sizes == pytest.approx(masses / sizes, abs=0.03)


def test_redistributes_excess_from_capped_sources(spark):
    """Of 1,500 words, 'B' is capped at 20, then 'é' at 480; 'a' and the null source split the rest."""
    sizes = {"é": 240, None: 450, "a": 300, "B": 10}
    rows = [(0, source, "w " * size) for source, size in sizes.items()]
    plan = plan_mix(create_df(spark, rows, SCHEMA), (3, 1, 2), volume=1.5).collect()
    assert {row.source: row.target for row in plan} == {
        "B": 20,
        "a": 250,
        "é": 480,
        None: 750,
    }


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, small_groups_are_hot, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["a", "a", "b", "c", None]), "w " * rng.randrange(40))
        for n in range(600)
    ]
    docs = create_df(spark, rows, SCHEMA)
    weights = {"a": 1, "b": 2, None: 1.5}
    plan = sorted(plan_mix(docs, weights, volume=0.8).collect())
    assert len(plan) == 600 and not any(row.copies for row in plan if row.source == "c")
    assert_near_targets(plan)
    assert sorted(plan_mix(docs.repartition(5), weights, volume=0.8).collect()) == plan


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [(None, "a", "x y")] * 9 + [
        (1, "a", None),
        (2, "b", " "),
        (3, "c", "w " * 300_000),
    ]
    rows += [(3, "a", "p"), (3, "a", "q")]
    extra_columns = ("size", "copies", "row", "repeat", "source_key")
    docs = with_extra_columns(create_df(spark, rows, SCHEMA), *extra_columns)
    weights = {"a": 1, "b": 1, "c": 10_000}
    plan = plan_mix(docs, weights).collect()
    assert len(plan) == len(rows)
    assert_near_targets(plan)
    actual = mix(docs, weights).collect()
    assert {row[3:] for row in actual} == {extra_columns}
    expected_counts = Counter(
        (r.doc_id, r.source, r.size) for r in plan for _ in range(r.copies)
    )
    assert (
        Counter((r.doc_id, r.source, len(words_of(r.text))) for r in actual)
        == expected_counts
    )


def test_heavily_duplicated_row_does_not_skew_partitions(
    spark, small_groups_are_hot, monkeypatch
):
    monkeypatch.setattr(mixing, "REPEATS_AT_ONCE", 7)
    docs = create_df(spark, [(1, "a", "x y")] * 600, SCHEMA)
    plan_df = plan_mix(docs, (1,), volume=1.5)
    mixed_df = mix(docs, (1,), volume=1.5)
    assert Counter(row.copies for row in plan_df.collect()) == {1: 300, 2: 300}
    assert mixed_df.collect() == [(1, "a", "x y")] * 900
    assert (
        max_partition_fraction(plan_df) < 0.7 and max_partition_fraction(mixed_df) < 0.7
    )


def test_empty_input_returns_no_rows(spark):
    assert mix(create_df(spark, [], SCHEMA), (1,)).collect() == []


def test_job_upsamples_corpus_by_50_percent(spark, data_dir):
    report = jobs.source_mix(spark, data_dir).collect()
    assert_near_targets(report)
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in report))
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in report)
