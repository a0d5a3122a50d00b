"""Substring deduplication: remove passages seen earlier in the corpus using seed-and-extend.

1. **Winnow.** Each window of ``min_words`` words is anchored on its minimum-hash n-gram of
   ``anchor_words`` words, so identical windows get identical anchors (Schleimer et al., 2003).
2. **Seed.** Each occurrence of a repeated anchor is joined to its first occurrence in the corpus,
   so a passage with n copies produces n - 1 seeds rather than n squared.
3. **Extend.** Each seed is extended left and right while the words match. A match of at least
   ``min_words`` is a repeat. Overlapping or adjacent repeats are merged into maximal spans.
4. **Reseed.** A window not covered by the extension may still match an occurrence other than the
   first. These windows are joined again with the whole window as the key, which makes the result
   exact.

Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    sizes_to_bounds,
    parent_row_indices,
    pack_binary,
    concat_ranges,
    run_bounds,
    unpack_list,
    unpack_binary,
)
from tillstream.llm.corpus_counts import map_with_frequencies
from tillstream.llm.documents import DOC_KEY_COLUMNS, unwrap_rows, wrap_rows
from tillstream.llm.staging import staged, stages_result
from tillstream.llm.tasks import apply_in_slices, slice_batches, to_struct_array
from tillstream.llm.words import TokenizedTexts, position_multipliers, hash_ngrams
from tillstream.operators.groups import with_group_totals

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_POSITION_SCHEMA = "id long, text_hash long, start long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Matches are found in the original input, before any removal. ``anchor_words`` affects only
    performance.

    Returns every row with the deduplicated ``text`` (each word is removed along with its trailing
    whitespace), the original word count ``n_words``, ``n_removed``, and the maximal ``repeats`` as
    word offsets (``start``, exclusive ``end``). These overwrite columns of the same name; all other
    columns are preserved. Null and empty texts have no words and are unchanged. Duplicate rows are
    treated as one document and get the same result. Null ids sort last. Texts may be of any length,
    and empty input produces empty output.
    """
    anchor_words = anchor_words or (min_words + 1) // 2
    if not 0 < anchor_words < min_words:
        raise ValueError("anchor_words must be positive and less than min_words")
    repeats_df = _find_maximal_repeats(docs, min_words, anchor_words)
    repeats = F.coalesce("repeats", F.array())
    spans = repeats["start"].alias("starts"), repeats["end"].alias("ends")
    return_type = "text string, n_words long, n_removed long"
    deduplicated = apply_in_slices(_cut_out, F.struct("row.text", *spans), return_type)
    df = (
        wrap_rows(docs)
        .join(repeats_df, DOC_KEY_COLUMNS, "left")
        .withColumn("cut", deduplicated)
    )
    output_columns = {
        name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")
    }
    return unwrap_rows(df, **output_columns, repeats=repeats)


@stages_result
def _find_maximal_repeats(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the merged ``repeats`` spans for each document with at least one repeat."""
    extended = _find_and_extend_seeds(docs, min_words, anchor_words)
    unresolved = extended.filter(F.col("window").isNotNull())
    reseeded = with_group_totals(
        unresolved, ["window"], first=F.min(F.struct(*_POSITION_COLUMNS))
    )
    duplicates = reseeded.filter(F.struct(*_POSITION_COLUMNS) != F.col("first")).drop(
        "first"
    )
    matches = extended.filter(F.col("window").isNull()).unionByName(duplicates)

    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("passage", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats"))
    )


@stages_result
def _find_and_extend_seeds(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return word spans: confirmed repeats, and unresolved windows with a hash in ``window``."""
    shared_anchors = map_with_frequencies(
        docs,
        lambda texts: _Anchors(texts, min_words, anchor_words),
        _find_shared_anchors,
        f"{_POSITION_SCHEMA}, anchor long, flanks binary",
    )
    first_occurrence = F.min(
        F.struct(F.struct(*_POSITION_COLUMNS).alias("place"), "flanks")
    )
    seeds = (
        with_group_totals(staged(shared_anchors), ["anchor"], first=first_occurrence)
        .filter(F.struct(*_POSITION_COLUMNS) != F.col("first.place"))
        .select(
            *_POSITION_COLUMNS,
            "anchor",
            "flanks",
            F.col("first.flanks").alias("first_flanks"),
        )
    )
    return seeds.mapInArrow(
        lambda batches: (
            _extend_seeds(batch, min_words, anchor_words)
            for batch in slice_batches(batches)
        ),
        f"{_POSITION_SCHEMA}, end long, window long",
    )


class _Anchors:
    """Winnowed anchors of a text column, each with the span of the windows that selected it."""

    def __init__(
        self, texts: pa.ChunkedArray, min_words: int, anchor_words: int
    ) -> None:
        words = TokenizedTexts(texts)
        self.word_bounds = words.bounds
        self._hashes = words.hashes()
        remaining = words.remaining()
        ngram_hashes = hash_ngrams(self._hashes, remaining, anchor_words)
        flank_size = min_words - anchor_words
        self._around = np.r_[-flank_size:0, anchor_words:min_words]

        # Pack the position into the low 32 bits so the minimum key is the leftmost minimum hash.
        keys = (ngram_hashes >> 32 << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_keys = keys.copy()
        for offset in range(1, flank_size + 1):
            np.minimum(min_keys[:-offset], keys[offset:], out=min_keys[:-offset])
        windows = np.flatnonzero(remaining >= min_words)
        anchor_positions = (min_keys[windows] & 0xFFFFFFFF).astype(np.int64)
        runs = run_bounds(anchor_positions)
        self.starts = anchor_positions[runs[:-1]]
        self._span_starts = windows[runs[:-1]]
        self._span_ends = windows[runs[1:] - 1] + min_words
        self.fingerprints = ngram_hashes[self.starts]

    def flanks(self, indices: np.ndarray) -> np.ndarray:
        """Return one row of left and right word hashes per given anchor, zero outside its span."""
        positions = self.starts[indices, None] + self._around
        starts = self._span_starts[indices, None]
        ends = self._span_ends[indices, None]
        return self._hashes.take(positions, mode="clip") * (
            (positions >= starts) & (positions < ends)
        )


def _find_shared_anchors(
    docs: pa.Table, anchors: _Anchors, frequencies: np.ndarray
) -> pa.Table:
    shared = np.flatnonzero(frequencies)
    starts = anchors.starts[shared]
    flanks = anchors.flanks(shared)
    doc_indices = np.searchsorted(anchors.word_bounds, starts, "right") - 1
    return pa.table(
        {
            **{name: docs[name].take(doc_indices) for name in DOC_KEY_COLUMNS},
            "start": starts - anchors.word_bounds[doc_indices],
            "anchor": anchors.fingerprints[shared].view(np.int64),
            "flanks": pack_binary(
                flanks.ravel(), np.arange(len(shared) + 1) * flanks.shape[1]
            ),
        }
    )


def _extend_seeds(
    seeds: pa.RecordBatch, min_words: int, anchor_words: int
) -> pa.RecordBatch:
    flank_size = min_words - anchor_words
    flanks, first_flanks = (
        unpack_binary(seeds[name], np.uint64)[0].reshape(-1, 2 * flank_size)
        for name in ("flanks", "first_flanks")
    )
    starts = seeds["start"].to_numpy()
    anchors = seeds["anchor"].to_numpy()
    max_left, max_right = _extension_lengths(flanks != 0)
    left, right = _extension_lengths((flanks != 0) & (flanks == first_flanks))
    repeats = np.flatnonzero(left + right >= flank_size)

    # Identify each window containing the anchor by the anchor's word offset within it.
    offsets = np.arange(flank_size + 1)
    is_in_span = (offsets <= max_left[:, None]) & (
        flank_size - offsets <= max_right[:, None]
    )
    is_matched = (offsets <= left[:, None]) & (flank_size - offsets <= right[:, None])
    unresolved, offsets = np.nonzero(is_in_span & ~is_matched)
    context = flanks[
        unresolved[:, None], (flank_size - offsets)[:, None] + np.arange(flank_size)
    ]
    window_hashes = (
        (context @ position_multipliers(flank_size)).view(np.int64)
        + anchors[unresolved]
        + offsets
    )
    window_starts = starts[unresolved] - offsets

    return pa.record_batch(
        {
            **{
                name: seeds[name].take(np.r_[repeats, unresolved])
                for name in DOC_KEY_COLUMNS
            },
            "start": np.r_[(starts - left)[repeats], window_starts],
            "end": np.r_[
                (starts + anchor_words + right)[repeats], window_starts + min_words
            ],
            "window": pa.concat_arrays(
                [pa.nulls(len(repeats), pa.int64()), pa.array(window_hashes)]
            ),
        }
    )


def _extension_lengths(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count consecutive true values in a flank mask, going left and right from the anchor."""
    left, right = np.hsplit(mask, 2)
    return left[:, ::-1].cumprod(axis=1).sum(axis=1), right.cumprod(axis=1).sum(axis=1)


def _cut_out(rows: pa.StructArray) -> pa.StructArray:
    texts, starts, ends = rows.flatten()
    words = TokenizedTexts(texts)
    (starts, span_bounds), (ends, _) = unpack_list(starts), unpack_list(ends)
    doc_indices = parent_row_indices(span_bounds)
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.bounds[doc_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[doc_indices] + ends],
        words.text_bounds[doc_indices + 1],
    )
    output_bytes = np.delete(
        words.data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    output_bounds = (
        words.text_bounds - sizes_to_bounds(byte_ends - byte_starts)[span_bounds]
    )
    masked_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return to_struct_array(
        text=pack_binary(output_bytes, output_bounds)
        .view(pa.string())
        .take(masked_indices),
        n_words=np.diff(words.bounds),
        n_removed=np.diff(sizes_to_bounds(ends - starts)[span_bounds]),
    )
