"""Test substring deduplication against a brute-force sliding-window scan."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    create_df,
    with_extra_columns,
    words_of,
)
from tillstream.llm import jobs
from tillstream.llm.substring_dedup import remove_repeated_passages


def find_duplicate_word_positions(texts, window_size):
    """Yield, for each text, the set of word positions covered by a previously seen window."""
    seen = set()
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        yield duplicate_positions


def generate_overlapping_texts(seed):
    """Generate small-vocabulary texts that reuse slices of earlier texts and a common passage."""
    rng = random.Random(seed)
    common = [f"c{n}" for n in range(14)]
    texts = [rng.choices("abcdef", k=40)]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(30)
        parts = [
            rng.choices("abc", k=rng.randrange(12)),
            source[start : start + 30],
            common,
        ]
        rng.shuffle(parts)
        texts.append([word for part in parts[: rng.randint(1, 3)] for word in part])
    return [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in text)
        for text in texts
    ]


@pytest.mark.parametrize(("length", "anchor"), [(20, None), (7, 2)])
def test_matches_brute_force(spark, small_groups_are_hot, length, anchor):
    long_text = " ".join(str(n % 70_001) for n in range(150_000))
    texts = [
        *generate_overlapping_texts(length),
        *EDGE_CASE_TEXTS,
        "x " * 5000,
        "y z " * 40,
        long_text,
    ]
    actual = remove_repeated_passages(
        create_df(spark, enumerate(texts)), length, anchor
    ).collect()
    assert len(actual) == len(texts)
    for row, text, removed in zip(
        sorted(actual), texts, find_duplicate_word_positions(texts, length)
    ):
        words = words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        assert row.repeats == list(zip(starts, ends))
        assert removed or row.text == text


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (None, "a b c z"),
        (5, "x\na b  c\n\ny "),
        (5, "x\na b  c\n\ny "),
        (2, "a b c"),
        (2, "a b c"),
    ]
    docs = with_extra_columns(
        create_df(spark, rows), "id", "row", "cut", "start", "repeats", "n_words"
    )
    actual = remove_repeated_passages(docs, 3).collect()
    assert sorted((row.text, row.doc_id, row.n_removed) for row in actual) == [
        *[("a b c", 2, 0)] * 2,
        *[("x\ny ", 5, 3)] * 2,
        ("z", None, 3),
    ]
    assert {(row.id, row.row, row.cut, row.start) for row in actual} == {
        ("id", "row", "cut", "start")
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_job_matches_sql(jobs.repeated_passages, spark, data_dir)
