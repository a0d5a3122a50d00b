"""Test token files: Huffman code optimality, lossless round trips and parity with `tokenizers`."""

import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, ids_of, with_extra_columns
from tillstream.llm import jobs
from tillstream.llm.arrays import sizes_to_bounds
from tillstream.llm.huffman import (
    BLOCK_TOKENS,
    MAX_CODE_BITS,
    HuffmanCode,
    code_lengths,
)
from tillstream.llm.token_files import read_token_files, tokenize, write_token_files


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, limit):
    def is_prefix_code(lengths):
        return sum(2.0**-length for length in lengths) <= 1

    lengths = code_lengths(np.array(counts), limit).tolist()
    assert is_prefix_code(lengths) and 1 <= min(lengths) <= max(lengths) <= limit
    candidate_lengths = filter(
        is_prefix_code, product(range(1, limit + 1), repeat=len(counts))
    )
    assert np.dot(lengths, counts) == np.dot(list(candidate_lengths), counts).min()


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 5, 8, 9]), np.array([3, 1, 3, 2]))
    (data, bounds), _ = code.encode(np.array([5, 9, 3, 8]), np.array([0, 4]))
    assert data[: bounds[-1]].tolist() == [0b0_10_110_11, 0b1_0000000]


@pytest.mark.parametrize(("symbols", "limit"), [(1, 1), (40, 6), (40, MAX_CODE_BITS)])
def test_sequences_round_trip_and_blocks_decode_independently(symbols, limit):
    vocab_ids = np.arange(symbols) * 1000
    rng = np.random.default_rng(0)
    code = HuffmanCode(vocab_ids, code_lengths(2 ** np.arange(symbols), limit))
    sizes = np.array([700, 0, 1, BLOCK_TOKENS - 1, BLOCK_TOKENS, BLOCK_TOKENS + 1, 0])
    ids = rng.choice(vocab_ids, sizes.sum())
    encoded, (checkpoints, _) = code.encode(ids, sizes_to_bounds(sizes))
    assert code.decode(encoded, checkpoints, sizes).tolist() == ids.tolist()
    second_block = code.decode(encoded, checkpoints[1:2], np.array([BLOCK_TOKENS]))
    assert second_block.tolist() == ids[BLOCK_TOKENS : 2 * BLOCK_TOKENS].tolist()


@pytest.mark.parametrize("name", [jobs.TOKENIZER_DEFINITION, "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    all_letters = " a".join(filter(str.isalpha, map(chr, range(0x20000))))
    texts = [*EDGE_CASE_TEXTS, all_letters]
    docs = with_extra_columns(create_df(spark, enumerate(texts)), "token_ids")
    actual = tokenize(docs, jobs.tokenizer_file(name), end_id=7).collect()
    assert [ids_of(row.token_ids) for row in actual] == [
        [*ids, 7] for ids in encode_with_reference_tokenizer(name, texts)
    ]


def test_writes_all_rows_sorted_by_doc_id(spark, tmp_path):
    rows = [(-4, [70_000] * 600), (2, [1]), (2, [1]), (2, [5, 6]), (3, None), (4, [])]
    rows += [(doc_id, [doc_id] * 3) for doc_id in range(10, 60)] + [(None, [9])]
    packed_rows = [
        (doc_id, ids and np.array(ids, "<u4").tobytes() or None) for doc_id, ids in rows
    ]
    tokens_df = create_df(spark, reversed(packed_rows), "doc_id long, token_ids binary")
    write_token_files(
        with_extra_columns(tokens_df, "id", "file", "n_tokens"), str(tmp_path), 8, 100
    )

    files = sorted(tmp_path.glob("documents/*.parquet"))
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 3 and stored_ids == [doc_id for doc_id, _ in rows]
    actual = read_token_files(spark, str(tmp_path)).orderBy("start", "doc_id").collect()
    assert [ids_of(row.token_ids) for row in actual] == [ids or [] for _, ids in rows]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(tokens_df, str(tmp_path))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_token_ids_round_trips(spark, tmp_path, rows):
    write_token_files(
        create_df(spark, rows, "doc_id long, token_ids binary"), str(tmp_path)
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == [(1, 0, 0, b"")][: len(rows)]
    )


def test_job_reports_every_document(spark, data_dir):
    docs = sorted(jobs.read_table(spark, data_dir, "documents").collect())
    reference_ids = encode_with_reference_tokenizer(
        jobs.TOKENIZER_DEFINITION, [doc.text for doc in docs]
    )
    ids_with_eos = [np.array([*ids, 0], "<u4") for ids in reference_ids]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = [
        (doc.doc_id, offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, ids_with_eos)
    ]
    assert sorted(jobs.token_file_round_trip(spark, data_dir).collect()) == expected
