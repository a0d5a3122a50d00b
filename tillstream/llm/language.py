"""Word-based language identification with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its known n-grams, using the largest n
with a match. A text's score is the mean over its words (Jauhiainen et al., "HeLI, a word-based
backoff method for language identification", 2016). Words are lowercased runs of letters and marks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    GOLDEN_RATIO,
    parent_row_indices,
    concat_ranges,
    run_bounds,
    splitmix64_hash,
)
from tillstream.llm.documents import unwrap_rows
from tillstream.llm.staging import staged
from tillstream.llm.tasks import (
    apply_in_slices,
    slice_batches,
    broadcast_with_worker_cache,
    to_struct_array,
)
from tillstream.llm.words import TokenizedTexts
from tillstream.sources.scratch import staging_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# A feature unseen in a language is assumed to be this many times rarer than the pruning threshold.
_UNSEEN_DISCOUNT = 10
# A feature's kind is its n-gram length, or this value for a whole word.
_WORD_FEATURE = 0


@dataclass(frozen=True)
class LanguageModel:
    """Sparse log frequencies of hashed words and n-grams.

    Entries ``bounds[i]`` to ``bounds[i + 1]`` belong to ``features[i]``. For each entry, ``users``
    holds an index into ``languages``, and ``gains`` holds the log frequency relative to an unseen
    feature.
    """

    languages: list[str]
    longest_gram: int
    features: np.ndarray
    bounds: np.ndarray
    users: np.ndarray
    gains: np.ndarray


def train_language_model(
    docs: DataFrame,
    longest_gram: int = 5,
    min_share: float = 2e-6,
    max_entries: int = 4_000_000,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of every ``text`` with a non-null ``lang``.

    Features are kept if their relative frequency is at least ``min_share`` among a language's words
    or n-grams of the same length; rarer words back off to their n-grams. The threshold is doubled
    until the model has at most ``max_entries``, which bounds the data collected and broadcast.
    Duplicate rows are each counted. Languages whose texts contain no words are omitted.
    """
    with staging_scope(docs.sparkSession):
        counts = staged(
            _count_features(docs.filter(F.col("lang").isNotNull()), longest_gram)
        )
        totals = staged(counts.groupBy("lang", "kind").agg(F.sum("n").alias("total")))
        word_totals = totals.filter(F.col("kind") == _WORD_FEATURE).orderBy(
            F.desc("total"), "lang"
        )
        languages = [row.lang for row in word_totals.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        share = F.col("n") / F.col("total")
        counts_with_totals = counts.join(F.broadcast(totals), ["lang", "kind"])
        while counts_with_totals.filter(share >= min_share).count() > max_entries:
            min_share *= 2
        gain = F.log(share * _UNSEEN_DISCOUNT / min_share).cast("float")
        lang_index = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        frequent = counts_with_totals.filter(share >= min_share)
        entries = frequent.select(
            "feature", lang_index.cast("short").alias("user"), gain.alias("gain")
        )
        table = entries.toArrow().sort_by("feature")
    features, lang_indices, gains = (column.to_numpy() for column in table.columns)
    bounds = run_bounds(features)
    return LanguageModel(
        languages, longest_gram, features[bounds[:-1]], bounds, lang_indices, gains
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each whole ``text`` as ``lang_pred``, with a ``score``.

    The score is the predicted language's softmax probability, from 0 to 1. It increases with the
    margin over other languages and with the square root of the word count. Ties go to the language
    with the most training words. Null texts and texts without letters get 'und' and 0, as do all
    texts if the model is empty. Existing columns with these two names are overwritten. All rows
    are kept, and other columns pass through without being inspected.
    """
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, vars(model), lambda fields: LanguageModel(**fields)
    )

    def predict(texts: pa.Array) -> pa.StructArray:
        return _predict(texts, get_model())

    # Limit the slice size, since its score matrix has one cell per distinct word and language.
    slice_limit = 2**26 // max(32, len(model.languages))
    prediction = apply_in_slices(
        predict, "text", "lang_pred string, score double", slice_limit
    )
    rows = docs.select(F.struct("*").alias("row"), prediction.alias("found"))
    return unwrap_rows(
        rows, lang_pred=F.col("found.lang_pred"), score=F.col("found.score")
    )


class _WordFeatures:
    """Extracts words (runs of letters) from whitespace-free tokens and hashes their features."""

    def __init__(self, tokens: pa.Array) -> None:
        lines = b"\n".join([b"", *tokens.to_numpy(zero_copy_only=False), b""])
        text = lines.decode(errors="replace").lower()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
        categories = np.zeros(codes.max() + 1, np.uint8)
        distinct_codes = np.flatnonzero(np.bincount(codes))
        categories[distinct_codes] = [
            ord(unicodedata.category(chr(code))[0]) for code in distinct_codes
        ]
        categories = categories[codes]
        is_letter = categories == ord("L")
        in_word = is_letter | (categories == ord("M"))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        has_letter = np.logical_or.reduceat(is_letter, boundaries[::2])
        self._starts = boundaries[::2][has_letter]
        self._ends = boundaries[1::2][has_letter]
        self.tokens = (
            np.searchsorted(np.flatnonzero(codes == ord("\n")), self._starts) - 1
        )

        # Rolling hash: any substring is hashed from two prefix sums. Non-word characters map to 1.
        symbols = (codes * in_word + 1).view(np.uint64)
        powers = np.full(len(codes), GOLDEN_RATIO, np.uint64).cumprod()
        self._sums = np.r_[np.uint64(0), (symbols * powers).cumsum()]
        self._inverses = np.full(
            len(codes), pow(GOLDEN_RATIO, -1, 2**64), np.uint64
        ).cumprod()

    def features(
        self, word_indices: np.ndarray, kind: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given words' feature hashes of one kind, and the word index of each hash."""
        starts = self._starts[word_indices]
        ends = self._ends[word_indices]
        if kind != _WORD_FEATURE:
            padding = int(kind > 1)
            ngram_counts = np.maximum(ends - starts + 2 * padding - kind + 1, 0)
            word_indices = np.repeat(word_indices, ngram_counts)
            starts = concat_ranges(starts - padding, ngram_counts)
            ends = starts + kind
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return (
            splitmix64_hash(hashes * GOLDEN_RATIO + kind).view(np.int64),
            word_indices,
        )


def _count_features(docs: DataFrame, longest_gram: int) -> DataFrame:
    """Count the features of each language and kind.

    Tokens are aggregated first, so n-grams are extracted only once per distinct token and language.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokenized = TokenizedTexts(batch["text"])
            langs = batch["lang"].dictionary_encode()
            tokens, token_indices = tokenized.dictionary()
            lang_indices = langs.indices.to_numpy().astype(np.int64)[
                parent_row_indices(tokenized.bounds)
            ]
            pairs, counts = np.unique(
                lang_indices << 32 | token_indices, return_counts=True
            )
            labels = langs.dictionary.take(pairs >> 32)
            tokens = tokens.take(pairs & 0xFFFFFFFF)
            yield pa.record_batch({"lang": labels, "token": tokens, "n": counts})

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            extractor = _WordFeatures(batch["token"])
            for kind in range(longest_gram + 1):
                features, word_indices = extractor.features(
                    np.arange(len(extractor.tokens)), kind
                )
                rows = pa.table(
                    batch.select(["lang", "n"]).take(extractor.tokens[word_indices])
                )
                rows = rows.append_column("feature", pa.array(features))
                groups = rows.group_by(["lang", "feature"], use_threads=False)
                sums = groups.aggregate([("n", "sum")]).select(
                    ["lang", "feature", "n_sum"]
                )
                yield from sums.append_column(
                    "kind", pa.repeat(kind, len(sums))
                ).to_batches()

    return (
        docs.select(F.col("lang").cast("string"), "text")
        .mapInArrow(count_tokens, "lang string, token binary, n long")
        .groupBy("lang", "token")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(count_features, "lang string, feature long, n_sum long, kind long")
        .groupBy("lang", "kind", "feature")
        .agg(F.sum("n_sum").alias("n"))
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    if not model.languages:
        return to_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    tokenized = TokenizedTexts(texts)
    tokens, token_indices = tokenized.dictionary()
    extractor = _WordFeatures(tokens)
    text_indices = parent_row_indices(tokenized.bounds)

    def sum_per_text(word_values: np.ndarray | None) -> np.ndarray:
        token_sums = np.bincount(extractor.tokens, word_values, len(tokens))
        return np.bincount(text_indices, token_sums[token_indices], len(texts))

    n_words = sum_per_text(None)
    totals = np.array(
        [sum_per_text(scores) for scores in _score_words(extractor, model)]
    )
    logits = (totals - totals.max(axis=0)) / np.sqrt(np.maximum(n_words, 1))
    best_lang = np.where(n_words > 0, totals.argmax(axis=0), len(model.languages))
    return to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(best_lang),
        score=(n_words > 0) / np.exp(logits).sum(axis=0),
    )


def _score_words(extractor: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Return a score matrix with one row per language and one column per word."""
    n_words = len(extractor.tokens)
    scores = np.zeros((len(model.languages), n_words))
    unscored = np.arange(n_words)
    for kind in (
        (_WORD_FEATURE, *range(model.longest_gram, 0, -1))
        if len(model.features)
        else ()
    ):
        features, word_indices = extractor.features(unscored, kind)
        encoded = pa.array(features).dictionary_encode()
        positions = np.searchsorted(model.features, encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        is_known = model.features.take(positions, mode="clip") == features
        positions = positions[is_known]
        word_indices = word_indices[is_known]
        n_known = np.bincount(word_indices, minlength=n_words)
        n_entries = model.bounds[positions + 1] - model.bounds[positions]
        entries = concat_ranges(model.bounds[positions], n_entries)
        word_indices = np.repeat(word_indices, n_entries)
        flat_indices = model.users[entries].astype(np.int64) * n_words + word_indices
        np.add.at(
            scores.ravel(), flat_indices, model.gains[entries] / n_known[word_indices]
        )
        unscored = unscored[n_known[unscored] == 0]
    return scores
