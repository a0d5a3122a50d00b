"""Format conversations as training sequences, with a loss mask aligned by byte offsets.

Each conversation is rendered in full and tokenized once. The byte span of each trainable turn is
then mapped to token spans by binary search. The chat template for a turn is::

    <|im_start|>role<|im_sep|>text<|im_end|>

Each control string is a single token, so no token crosses the boundary of a turn's text. Roles and
texts are escaped by adding a backslash wherever ``<`` is followed by zero or more backslashes and
``|``. The escaping is reversible and ensures they contain no control strings.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    sizes_to_bounds,
    pack_list,
    parent_row_indices,
    pack_binary,
    concat_ranges,
    unpack_list,
    unpack_binary,
)
from tillstream.llm.bpe import rank_encoder, tokens_by_id
from tillstream.llm.fragments import TOKEN_ID_DTYPE
from tillstream.llm.staging import staged
from tillstream.llm.tasks import (
    apply_in_slices,
    broadcast_with_worker_cache,
    to_struct_array,
)
from tillstream.operators.groups import salted_join
from tillstream.operators.ordered import running_sum, with_window_measures

START, SEPARATOR, END = CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
_SORT_COLUMNS = ["unnumbered", "turn", "rendered"]
_FORMATTED_SCHEMA = (
    "text string, token_ids binary, token_ends array<int>, loss_mask array<boolean>"
)


def control_ids(ranks: Mapping[bytes, int]) -> dict[str, int]:
    """Assign token ids to the control strings, starting after the highest vocabulary id."""
    return {
        text: token_id
        for token_id, text in enumerate(CONTROLS, max(ranks.values()) + 1)
    }


def format_conversations(
    turns_df: DataFrame,
    ranks: Mapping[bytes, int],
    train_on_roles: Collection[str] = ("assistant",),
    train_on_end_of_turn: bool = True,
    part_bytes: int = 2**22,
) -> DataFrame:
    """Render and tokenize conversations from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    The result has ``conv_id``, the rendered ``text``, its packed ``token_ids``, each token's end
    byte offset in ``token_ends``, and ``loss_mask``. The mask is true for the text of turns by
    ``train_on_roles`` and, if ``train_on_end_of_turn`` is set, for their end-of-turn tokens.

    Each conversation normally yields one row, with ``part`` 0 and ``is_whole`` true. One longer
    than ``part_bytes`` (by default far beyond any model's context window) is split at turn
    boundaries into parts of about that size. Concatenating the parts gives the full conversation.

    Turns are sorted by number, nulls last, then by rendered text; duplicate rows are preserved.
    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    role, body = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.concat(F.lit(START), escape(role), F.lit(SEPARATOR))
    rendered_df = turns_df.select(
        F.struct("conv_id").alias("key"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.concat(header, escape(body), F.lit(END)).alias("rendered"),
        F.octet_length(header).alias("head_bytes"),
        role.isin(*train_on_roles).alias("learned"),
    )
    turn = F.struct(*_SORT_COLUMNS, "head_bytes", "learned")
    conversations_df = (
        _with_parts(rendered_df, part_bytes)
        .groupBy("key", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    get_encoder = broadcast_with_worker_cache(
        turns_df.sparkSession, dict(ranks), _LossMaskEncoder
    )

    def encode_conversations(column: pa.ListArray) -> pa.StructArray:
        return get_encoder().encode(column, 0 if train_on_end_of_turn else len(END))

    formatted = apply_in_slices(encode_conversations, "turns", _FORMATTED_SCHEMA)
    return conversations_df.withColumn("formatted", formatted).select(
        "key.conv_id",
        F.coalesce("part", F.lit(0)).alias("part"),
        F.col("part").isNull().alias("is_whole"),
        "formatted.*",
    )


def escape(text: Column) -> Column:
    """Escape any sequence that could be mistaken for a control string."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore the original text. Inverse of `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(turn, "|".join(map(re.escape, CONTROLS)))
        return F.struct(
            unescape(fields[1]).alias("role"), unescape(fields[2]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, re.escape(END)), ""), parse_turn)


def with_learned_texts(formatted_df: DataFrame) -> DataFrame:
    """Add ``learned_texts``: the unescaped text of each span where the loss mask is true."""
    span_inputs = F.struct("text", "token_ends", "loss_mask")
    spans = apply_in_slices(_masked_stretches, span_inputs, "array<string>")
    return formatted_df.withColumn("learned_texts", F.transform(spans, unescape))


def _with_parts(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's ``part`` number, which is null if its conversation is not split."""
    size = F.octet_length("rendered")
    sizes_df = rows.groupBy("key").agg(F.sum(size).alias("size"))
    oversized_df = staged(sizes_df.filter(F.col("size") > part_bytes))
    if oversized_df.isEmpty():
        return rows.withColumn("part", F.lit(None).cast("long"))
    joined_df = staged(salted_join(rows, oversized_df, ["key"], "turn", "left"))
    cumulative_df = with_window_measures(
        joined_df.filter(F.isnotnull("size")),
        ["key"],
        _SORT_COLUMNS,
        through=running_sum(size),
    )
    split_df = cumulative_df.withColumn(
        "part", F.floor((F.col("through") - size) / part_bytes)
    )
    return joined_df.filter(F.isnull("size")).unionByName(
        split_df, allowMissingColumns=True
    )


class _LossMaskEncoder:
    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        controls = control_ids(ranks)
        self._encoder = rank_encoder(ranks, controls)
        tokens = tokens_by_id(
            {
                **ranks,
                **{text.encode(): token_id for text, token_id in controls.items()},
            }
        )
        self._token_bytes = np.diff(unpack_binary(tokens)[1])

    def encode(
        self, conversations: pa.ListArray, excluded_suffix_bytes: int
    ) -> pa.StructArray:
        """Tokenize a batch of conversations and build their loss masks.

        Intermediate offsets are relative to the start of the batch's concatenated texts.
        """
        *_, rendered, header_bytes, is_trainable = conversations.flatten().flatten()
        data, turn_bounds = unpack_binary(rendered)
        text_bounds = turn_bounds[
            sizes_to_bounds(conversations.value_lengths().to_numpy())
        ]
        texts = pack_binary(data, text_bounds).view(pa.string())
        token_ids = self._encoder.encode(texts)
        ids, id_bounds = unpack_binary(token_ids, TOKEN_ID_DTYPE)
        offsets = sizes_to_bounds(self._token_bytes[ids])

        is_trainable = is_trainable.to_numpy(zero_copy_only=False)
        span_starts = (turn_bounds[:-1] + header_bytes.to_numpy())[is_trainable]
        span_ends = turn_bounds[1:][is_trainable] - excluded_suffix_bytes
        start_idx = np.searchsorted(offsets[1:], span_starts, "right")
        stop_idx = np.searchsorted(offsets[:-1], span_ends, "left")
        mask = np.zeros(len(ids), bool)
        mask[concat_ranges(start_idx, stop_idx - start_idx)] = True

        token_ends = (offsets[1:] - text_bounds[parent_row_indices(id_bounds)]).astype(
            np.int32
        )
        return to_struct_array(
            text=texts,
            token_ids=token_ids,
            token_ends=pack_list(token_ends, id_bounds),
            loss_mask=pack_list(mask, id_bounds),
        )


def _masked_stretches(rows: pa.StructArray) -> pa.ListArray:
    texts, token_ends, mask = rows.flatten()
    (data, text_bounds), (token_ends, id_bounds) = unpack_binary(texts), unpack_list(
        token_ends
    )
    offsets = np.r_[0, token_ends + text_bounds[parent_row_indices(id_bounds)]]
    # Each text starts with a control token excluded from the loss, so no span crosses two texts.
    span_edges = offsets[
        np.flatnonzero(np.diff(unpack_list(mask)[0], prepend=False, append=False))
    ]
    starts = span_edges[::2]
    sizes = span_edges[1::2] - span_edges[::2]
    spans = pack_binary(
        data[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)
    ).view(pa.string())
    return pack_list(spans, np.searchsorted(starts, text_bounds))
