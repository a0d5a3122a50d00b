"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    create_df,
    with_extra_columns,
    words_of,
)
from tillstream.llm import jaccard_join, jobs
from tillstream.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tillstream.llm.shingle_sets import compute_signatures

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(texts, shingle_words, threshold_percent):
    def build_shingles(words):
        starts = range(max(len(words) - shingle_words, 0) + 1) if words else ()
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = [
        build_shingles(words_of((text or "").translate(LOWER))) for text in texts
    ]
    group_ids = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts, each derived from an earlier text by editing a few words."""
    rng, texts = random.Random(seed), []
    for n_words, cluster_size in [(3, 20), (9, 40), (30, 60), (56, 90), (130, 60)]:
        cluster = [[f"w{rng.randrange(400)}" for _ in range(n_words)]]
        for _ in range(cluster_size):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = rng.choices(
                    "Aab", k=rng.randrange(2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster[1:])
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (2, 80)])
def test_matches_brute_force(spark, small_groups_are_hot, monkeypatch, length, percent):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 16)
    long_text = " ".join(map(str, range(60_000)))
    texts = [
        *generate_near_duplicates(length),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        long_text,
        long_text[999:],
    ]
    groups_df = near_duplicate_groups(
        create_df(spark, enumerate(texts)), length, percent / 100
    )
    assert sorted(groups_df.collect()) == brute_force_groups(texts, length, percent)


def test_links_pair_at_threshold_when_signature_leader_is_dissimilar(spark):
    """The long text is the leader for every signature of the two short texts but matches neither."""

    def generate_text(prefix, n_words):
        return " ".join(f"{prefix}_{i}" for i in range(n_words))

    shared = generate_text("shared", 16)
    filler = generate_text("filler", 200)
    texts = [f"{shared} {filler}", f"{shared} a b", f"{shared} c d", f"{shared} e f g"]
    texts += [f"{filler} {generate_text(prefix, 200)}" for prefix in range(9)]
    groups_df = near_duplicate_groups(create_df(spark, enumerate(texts)), 1, 0.8)
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        1,
        1,
        *range(3, 13),
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_similar_sets_share_signature_regardless_of_frequencies(threshold):
    rng = random.Random(7)
    for _ in range(400):
        overlap = rng.randint(1, 120)
        n_unshared = int(overlap / threshold) - overlap
        n_left_only = rng.randint(0, n_unshared // 2)
        freq_classes = rng.choice([[1, 7, 12], [7], [12], [7, 12]])
        pool = [
            (rng.choice(freq_classes), rng.getrandbits(64))
            for _ in range(overlap + n_unshared)
        ]
        # Worst case: the unshared shingles are the rarest, so they fill the sets' prefixes.
        pool = sorted(pool) if rng.random() < 0.5 else pool
        signatures = []
        for members in (pool[:n_left_only] + pool[n_unshared:], pool[n_left_only:]):
            frequencies, shingles = zip(*sorted(members))
            signatures.append(
                compute_signatures(
                    list(shingles), bytes(frequencies), len(members), threshold
                )
            )
        assert (
            min(
                signatures[0][key]
                for key in signatures[0].keys() & signatures[1].keys()
            )
            <= n_left_only
        )


def test_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (None, "A  B"),
        (7, "a b"),
        (None, "c"),
        (4, None),
        (5, ""),
        (3, "d"),
    ]
    docs = with_extra_columns(
        create_df(spark, rows), "id", "row", "repeat", "first", "size"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = sorted(deduplicated_df.collect(), key=str)
    assert [row[:2] for row in actual] == [
        (3, "a b"),
        (3, "d"),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
    assert {row[2:] for row in actual} == {("id", "row", "repeat", "first", "size")}


def test_deduplication_is_independent_of_input_order(spark, small_groups_are_hot):
    rows = [(1, "a flood", f"s{n % 7}") for n in range(1, 300)] + [
        (2, "b", "y"),
        (2, "b", "x"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = create_df(spark, ordered_rows, "doc_id long, text string, others string")
        assert sorted(drop_near_duplicates(docs).collect()) == [
            (1, "a flood", "s0"),
            (2, "b", "x"),
        ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_job_matches_sql(jobs.similar_documents, spark, data_dir)
