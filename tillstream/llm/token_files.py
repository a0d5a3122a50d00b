"""Read and write a tokenised corpus as compressed files in training order.

A token directory contains two Parquet tables. Spark writes both, so they work on any file system
it supports and task retries do not leave duplicate files.

* ``code``: the code length in ``bits`` for each ``token_id``, which is enough to rebuild the
  canonical Huffman code.
* ``documents``: ``doc_id``, its ``start`` offset in the global token stream, ``n_tokens``, the
  encoded ids (``coded``), and ``checkpoints``, the bit offset of each block of 256 ids. Rows are
  sorted by ascending ``doc_id``, both within each file and across files in part-number order.
"""

from __future__ import annotations

import json
import math
from codecs import charmap_decode
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm.arrays import (
    sizes_to_bounds,
    pack_list,
    pack_binary,
    unpack_list,
    unpack_binary,
)
from tillstream.llm.bpe import token_count
from tillstream.llm.documents import sort_id
from tillstream.llm.fragments import (
    TEXT_BYTES_PER_BATCH,
    TOKEN_ID_DTYPE,
    FragmentEncoder,
)
from tillstream.llm.huffman import HuffmanCode, code_lengths
from tillstream.llm.staging import staged
from tillstream.llm.tasks import (
    SLICE_BYTES,
    apply_in_slices,
    slice_batches,
    broadcast_with_worker_cache,
)
from tillstream.operators.groups import get_shuffle_partitions
from tillstream.sources.scratch import staging_scope

# Exclusive upper bound on token ids. Limits the collected counts and the broadcast code table.
MAX_VOCABULARY = 2**22
_SAMPLED_IDS_PER_FILE = 32
# Cache misses are slow with the tokenizers library, so each worker keeps a large fragment cache.
_MEMORY_BYTES = 64 * 2**20
_CODE_SCHEMA = "token_id long, bits long"
_DOCUMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, coded binary"
)
# Byte-level vocabularies map printable bytes to themselves and the rest sequentially from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int | None = None
) -> DataFrame:
    """Tokenise ``text`` with the tokenizers library, adding or replacing packed ``token_ids``.

    No special tokens are added, and special-token strings in the input are treated as plain text.
    ``end_id``, if given, is appended to every document. Null text is treated as empty. All rows and
    other columns are preserved.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, definition, _build_library_encoder
    )

    def tokenize_texts(texts: pa.Array) -> pa.Array:
        return get_encoder()(texts)

    ids = apply_in_slices(tokenize_texts, "text", "binary", TEXT_BYTES_PER_BATCH)
    suffix = np.array([] if end_id is None else [end_id], TOKEN_ID_DTYPE).tobytes()
    return docs.withColumn("token_ids", F.concat(ids, F.lit(suffix)))


def write_token_files(
    tokens: DataFrame, path: str, max_bits: int = 20, tokens_per_file: int = 2**27
) -> None:
    """Write each row's ``doc_id`` and packed ``token_ids`` to a token directory, which must be new.

    The Huffman code is built from global token counts, with code lengths capped at ``max_bits``.
    Tokens are encoded before the sort, so only compressed data is shuffled. Duplicate rows are
    kept; ties on ``doc_id`` are ordered by content, and null ids sort last. Null ``token_ids`` are
    treated as empty. Other columns are ignored, and empty input reads back as an empty table.
    """
    spark = tokens.sparkSession
    with staging_scope(spark):
        df = tokens.select(F.col("doc_id").cast("long"), "token_ids")
        df = staged(
            df.withColumn("n_tokens", F.coalesce(token_count("token_ids"), F.lit(0)))
        )
        ids, counts = _count_ids(df)
        lengths = code_lengths(counts, max_bits)
        code_df = spark.createDataFrame(pa.table({"token_id": ids, "bits": lengths}))
        code_df.coalesce(1).write.parquet(f"{path}/code")
        n_files = max(
            get_shuffle_partitions(df), math.ceil(counts.sum() / tokens_per_file)
        )
        documents = _encode_sorted_documents(
            df, _broadcast_huffman_code(spark, ids, lengths), n_files
        )
        documents.write.parquet(f"{path}/documents", compression="none")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and packed ``token_ids`` from a token directory.

    Filters on ``doc_id`` or ``start`` are pushed down to skip files and decode only matching rows.
    """
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    get_code = _broadcast_huffman_code(
        spark, code_table["token_id"].to_numpy(), code_table["bits"].to_numpy()
    )

    def decode_documents(rows: pa.StructArray) -> pa.Array:
        encoded, checkpoints, sizes = rows.flatten()
        ids = get_code().decode(
            unpack_binary(encoded), unpack_list(checkpoints)[0], sizes.to_numpy()
        )
        return pack_binary(
            ids.astype(TOKEN_ID_DTYPE, copy=False), sizes_to_bounds(sizes.to_numpy())
        )

    decoder_input = F.struct("coded", "checkpoints", "n_tokens")
    ids = apply_in_slices(decode_documents, decoder_input, "binary", SLICE_BYTES // 2)
    documents = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    return documents.select("doc_id", "start", "n_tokens", ids.alias("token_ids"))


def _build_library_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        decoded = (
            text.decode(errors="replace")
            for text in pack_binary(*unpack_binary(texts)).to_pylist()
        )
        ids = (tokenizer.encode(text, add_special_tokens=False).ids for text in decoded)
        return pa.array(
            [np.array(token_ids, TOKEN_ID_DTYPE).tobytes() for token_ids in ids],
            pa.binary(),
        )

    def encode_fragments(fragments: Sequence[bytes]) -> pa.Array:
        ids = []
        bounds = [0]
        tokenize_word = tokenizer.model.tokenize
        for fragment in fragments:
            text = fragment.decode(errors="replace")
            if text.removeprefix(" ").isalpha():
                # A single word needs no pre-tokenisation; calling the model directly is 3x as fast.
                ids += [
                    token.id
                    for token in tokenize_word(
                        charmap_decode(fragment, None, _BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                ids += tokenizer.encode(text, add_special_tokens=False).ids
            bounds.append(len(ids))
        return pack_binary(np.array(ids, TOKEN_ID_DTYPE), np.array(bounds))

    if _splits_like_gpt2(json.loads(definition)):
        return FragmentEncoder(encode_fragments, memory_bytes=_MEMORY_BYTES).encode
    return encode_texts


def _splits_like_gpt2(definition: dict) -> bool:
    """Return whether tokenising by fragment gives the same ids as tokenising the whole text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _count_ids(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct token ids and their counts. Tasks pre-aggregate to one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches):
            ids, _ = unpack_binary(batch["token_ids"], TOKEN_ID_DTYPE)
            if ids.max(initial=0) >= MAX_VOCABULARY:
                raise ValueError(f"token ids must be below {MAX_VOCABULARY}")
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = df.select("token_ids").mapInArrow(
        count_partition, "token_id long, n long"
    )
    totals = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("token_id")
    )
    return totals["token_id"].to_numpy(), totals["n"].to_numpy()


def _broadcast_huffman_code(
    spark: SparkSession, ids: np.ndarray, lengths: np.ndarray
) -> Callable[[], HuffmanCode]:
    return broadcast_with_worker_cache(
        spark, (ids, lengths), lambda table: HuffmanCode(*table)
    )


def _encode_sorted_documents(
    df: DataFrame, get_code: Callable[[], HuffmanCode], n_files: int
) -> DataFrame:
    """Build the encoded documents table, range-partitioned by id and sorted within partitions."""
    df = df.withColumn("id", sort_id())
    upper_bounds = _sample_range_boundaries(df, n_files)

    def get_file_indices(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(upper_bounds, ids.to_numpy()), pa.int32())

    file_sizes = np.zeros(n_files, np.int64)
    file_totals = df.groupBy(
        apply_in_slices(get_file_indices, "id", "int").alias("file")
    ).sum("n_tokens")
    for file_index, n_tokens in file_totals.collect():
        file_sizes[file_index] = n_tokens
    file_offsets = pa.array(sizes_to_bounds(file_sizes))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded, checkpoints = get_code().encode(
                *unpack_binary(batch["token_ids"], TOKEN_ID_DTYPE)
            )
            file_indices = get_file_indices(batch["id"])
            yield (
                batch.select(["doc_id", "n_tokens"])
                .add_column(1, "start", file_offsets.take(file_indices))
                .append_column("checkpoints", pack_list(*checkpoints))
                .append_column("coded", pack_binary(*encoded))
                .append_column("file", file_indices)
            )

    file_window = Window.partitionBy("file").orderBy(
        F.asc_nulls_last("doc_id"), "n_tokens", "coded"
    )
    running_total = F.sum("n_tokens").over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window function sorts each partition, and the write preserves that order.
    return (
        df.mapInArrow(encode_partition, f"{_DOCUMENT_SCHEMA}, file int")
        .repartitionById(n_files, "file")
        .withColumn("start", F.col("start") + running_total - F.col("n_tokens"))
        .drop("file")
    )


def _sample_range_boundaries(df: DataFrame, n_files: int) -> np.ndarray:
    """Return the maximum id for each file except the last. Sampling affects only file sizes."""
    fraction = min(1.0, _SAMPLED_IDS_PER_FILE * n_files / max(df.count(), 1))
    sample = np.sort(
        df.select("id").sample(fraction, seed=0).toArrow()["id"].to_numpy()
    )
    return (
        sample[np.arange(1, n_files) * len(sample) // n_files]
        if len(sample)
        else sample
    )
