"""Tests for approximate and exact vector search against a brute-force baseline."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpora import assert_job_matches_sql, create_df, with_extra_columns
from tillstream.llm import adaptive_scan, exact_search, jobs, vectors
from tillstream.llm.adaptive_scan import build_index
from tillstream.llm.exact_search import quantize, top_inner_products

DENSE_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
INVALID_VECTORS = [
    (None, [1.0]),
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf, 1.0]),
]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 70)
    monkeypatch.setattr(adaptive_scan, "SHARD_COMPONENTS", 48 * 400)
    monkeypatch.setattr(exact_search, "SHARD_VECTORS", 90)


def brute_force_top_k(rows, queries, k, metric, sign=1):
    for query_id, query in queries:
        scored = sorted(
            (sign * metric(query, v), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, n + 1, vec_id, sign * score)
            for n, (score, vec_id) in enumerate(scored[:k])
        )


def compute_recall(results, rows, queries):
    vectors_by_id = dict(rows)
    for row in results:
        assert row.score == pytest.approx(
            math.dist(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), 1e-12
        )
    expected = list(brute_force_top_k(rows, queries, 10, math.dist))
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    return len({row[::2] for row in results} & {row[::2] for row in expected}) / len(
        expected
    )


def test_recall_with_clustered_and_duplicate_vectors(spark, small_tiles):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] * 2
    points += rng.normal(size=points.shape)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(create_df(spark, rows, DENSE_SCHEMA))
    queries_df = create_df(spark, rows[::25], DENSE_SCHEMA)
    results = sorted(index.search(queries_df, 10).collect())
    assert index.list_sizes.sum() == len(rows)
    assert index.centroids.probes < len(index.list_sizes) / 2
    assert (
        index.recall(queries_df, 10) == compute_recall(results, rows, rows[::25]) > 0.93
    )
    assert [row.vec_id for row in results[:10]] == list(range(3, 33, 3))
    low_tolerance_results = sorted(index.search(queries_df, 10, tolerance=-1).collect())
    assert compute_recall(low_tolerance_results, rows, rows[::25]) < compute_recall(
        results, rows, rows[::25]
    )


def test_nearest_neighbour_search_handles_invalid_and_duplicate_rows(spark):
    rows = [
        (1, [3.0]),
        (1, [3.0]),
        (1, [9.0]),
        (2, [3.0, 4.0]),
        (3, [3.0, -4.0]),
        (4, [0.0]),
        (5, []),
    ]
    df = with_extra_columns(
        create_df(spark, rows + INVALID_VECTORS, DENSE_SCHEMA),
        "list",
        "shard",
        "score",
        "rank",
    )
    high_dim_df = create_df(spark, [(9, [3.0, *[0.0] * 20, 3.0])], DENSE_SCHEMA)
    result_df = build_index(df).search(
        df.unionByName(high_dim_df, allowMissingColumns=True), 10
    )
    assert sorted(result_df.collect()) == [
        *[(1, 1, 2, 4.0), (1, 2, 3, 4.0), (2, 1, 1, 4.0), (2, 2, 3, 8.0)],
        *[
            (3, 1, 1, 4.0),
            (3, 2, 2, 8.0),
            (9, 1, 1, 3.0),
            (9, 2, 2, 5.0),
            (9, 3, 3, 5.0),
        ],
    ]


def test_nearest_neighbours_job_has_at_least_90_percent_recall(spark, data_dir):
    rows = sorted(
        row[:2] for row in jobs.read_table(spark, data_dir, "embeddings").collect()
    )
    results = sorted(jobs.nearest_neighbours(spark, data_dir).collect())
    assert (
        compute_recall(results, rows, [row for row in rows if row[0] % 100 == 0]) >= 0.9
    )


@pytest.mark.parametrize("scale", [1, 10**6])
def test_inner_products_with_ties_and_rare_and_common_terms(spark, small_tiles, scale):
    def inner_product(left, right):
        return sum(weight * right.get(term, 0) for term, weight in left.items())

    rng, rows = random.Random(scale), []
    for vec_id in range(300):
        terms = rng.sample(range(4), rng.randrange(3)) + rng.sample(
            range(4, 90), rng.randrange(3)
        )
        rows.append((vec_id, {term: rng.randint(-2, 2) * scale for term in terms}))
    sparse_rows = [
        (vec_id, list(vector), list(vector.values())) for vec_id, vector in rows
    ]
    malformed_rows = [
        (None, [1], [9]),
        (-1, None, None),
        (-2, [1, 2], [9]),
        (-3, [1], [None]),
    ]
    df = create_df(spark, sparse_rows + malformed_rows, SPARSE_SCHEMA)
    result_df = top_inner_products(df, df.filter("vec_id % 2 = 0"), 5)
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(rows, rows[::2], 5, inner_product, -1)
    )


def test_inner_products_handle_invalid_and_duplicate_rows(spark):
    rows = [
        (1, [-0.3, 1.0]),
        (1, [-0.3, 1.0]),
        (2, [0.0]),
        (3, []),
        (4, [0.9]),
        (5, [0.0, 1e30]),
    ]
    df = with_extra_columns(
        create_df(spark, rows + INVALID_VECTORS, DENSE_SCHEMA),
        "terms",
        "entries",
        "shard",
    )
    sparse_df = quantize(df, 4)
    result_df = top_inner_products(sparse_df, sparse_df.filter("vec_id <= 1"), 9)
    assert sorted(result_df.collect()) == [
        (1, 1, 5, 2**63 - 1),
        (1, 2, 2, 0),
        (1, 3, 3, 0),
        (1, 4, 4, -6),
    ]


@pytest.mark.parametrize(("rows", "queries"), [([], [(1, [1.0])]), ([(1, [1.0])], [])])
def test_empty_corpus_or_queries_return_no_results(spark, rows, queries):
    rows = create_df(spark, rows, DENSE_SCHEMA)
    queries = create_df(spark, queries, DENSE_SCHEMA)
    assert build_index(rows).search(queries, 3).collect() == []
    assert (
        top_inner_products(quantize(rows, 1), quantize(queries, 1), 3).collect() == []
    )


def test_inner_product_job_matches_sql(spark, data_dir):
    assert_job_matches_sql(jobs.highest_inner_products, spark, data_dir)
