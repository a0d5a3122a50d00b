"""Test byte pair encoding against tiktoken and verify encode/decode round trips."""

import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    ids_of,
    tricky_texts,
    with_extra_columns,
)
from tillstream.llm import bpe, jobs
from tillstream.llm.fragments import FragmentEncoder
from tillstream.llm.pair_merging import WIDTHS, PairMerger


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.rank_encoder(ranks)


@settings(max_examples=600, deadline=None)
@given(st.lists(tricky_texts, max_size=6))
def test_fragment_encoding_matches_full_text_encoding(encoder, tiktoken_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(ids_of, encoded)) == list(map(tiktoken_ids, texts))


def test_unicode_pretokenization_matches_tiktoken(encoder, tiktoken_ids):
    """An apostrophe starts a contraction only after a letter, a digit or whitespace."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, sys.maxunicode + 1, 97),
    ]
    for start in range(0, len(code_points), 4096):
        text = "".join(f"{chr(code)}'s" for code in code_points[start : start + 4096])
        assert ids_of(encoder.encode(pa.array([text]))[0].as_py()) == tiktoken_ids(text)


def test_width_boundaries_and_tied_pairs_match_tiktoken(encoder, tiktoken_ids):
    rng = random.Random(1)
    lengths = [width + delta for width in WIDTHS for delta in (-1, 0, 1)] + [3000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "ab", "then")
    ]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert list(map(ids_of, encoded)) == list(map(tiktoken_ids, texts))


def test_merger_prefers_exact_token_match_and_leftmost_tied_pair():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    ids, bounds = PairMerger(ranks).encode([b"aaa", b"xyz", b"xyzx"])
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        [256, 97],
        [257],
        [*b"xyzx"],
    ]


def test_fragment_cache_eviction_does_not_change_token_ids(encoder, tiktoken_ids):
    bounded_encoder = FragmentEncoder(
        lambda batch: encoder.encode(pa.array(batch)), memory_bytes=24
    )
    for text in ("one two three four", "four three two one five"):
        assert ids_of(
            bounded_encoder.encode(pa.array([text]))[0].as_py()
        ) == tiktoken_ids(text)


def test_edge_case_rows_round_trip(spark, ranks, tiktoken_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "word " * 600_000, "xy" * 20_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_extra_columns(
        create_df(spark, rows), "token_ids", "n_tokens", "decoded", "a.b"
    )
    round_trip_df = bpe.round_trip(docs, ranks)
    assert (
        round_trip_df.collect() == bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    )
    actual = (
        round_trip_df.withColumn("ids", bpe.id_array("token_ids")).toArrow().to_pylist()
    )
    assert [(row["doc_id"], row["text"], row["a.b"]) for row in actual] == [
        (*r, "a.b") for r in rows
    ]
    for row in actual:
        assert row["ids"] == ids_of(row["token_ids"]) == tiktoken_ids(row["text"] or "")
        assert (row["n_tokens"], row["decoded"].decode()) == (
            len(row["ids"]),
            row["text"] or "",
        )


def test_decodes_null_and_unknown_token_ids(spark, ranks):
    ids = np.array([ranks[b"a"], 10**9], "<u4").tobytes()
    decoded_df = bpe.decode(
        create_df(spark, [(None,), (ids,)], "token_ids binary"), ranks
    )
    assert [row.decoded.decode() for row in decoded_df.collect()] == ["", "a�"]


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.decode(bpe.encode(create_df(spark, []), ranks), ranks).collect() == []


def test_job_reports_every_document(spark, data_dir, tiktoken_ids):
    def build_expected_row(doc):
        ids = np.array(tiktoken_ids(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        )
        return doc.doc_id, len(ids), *digests

    expected = map(
        build_expected_row, jobs.read_table(spark, data_dir, "documents").collect()
    )
    assert sorted(jobs.bpe_round_trip(spark, data_dir).collect()) == sorted(expected)
