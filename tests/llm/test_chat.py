"""Test chat formatting against tiktoken and by round-trip parsing. All turns are synthetic."""

import random
from itertools import accumulate, compress

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, ids_of, with_extra_columns
from tillstream.llm.chat import (
    CONTROLS,
    control_ids,
    format_conversations,
    parse_turns,
    with_learned_texts,
)
from tillstream.llm.pieces import SPLIT_PATTERN

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=control_ids(ranks),
    )


def collect_parsed_conversations(formatted_df):
    return (
        with_learned_texts(formatted_df)
        .withColumn("turns", parse_turns(F.col("text")))
        .collect()
    )


def test_loss_mask_covers_assistant_response_and_end_token(spark, ranks, encoding):
    turns_df = create_df(
        spark, [(1, 1, "assistant", "\n Hi <|x"), (1, 0, "user", "Hello")], SCHEMA
    )
    (row,) = format_conversations(turns_df, ranks).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Hello<|im_end|>"
        "<|im_start|>assistant<|im_sep|>\n Hi <\\|x<|im_end|>"
    )
    target_ids = compress(ids_of(row.token_ids), row.loss_mask)
    assert encoding.decode(list(target_ids)) == "\n Hi <\\|x<|im_end|>"


def test_adversarial_texts_round_trip_without_injecting_turns(spark, ranks, encoding):
    rng = random.Random(4)
    parts = [
        *CONTROLS,
        "<",
        "|",
        "\\",
        ">",
        "<\\|",
        " ",
        "\n\n",
        "assistant",
        "é🙂",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=6)) for _ in range(300)),
        "long " * 50_000,
    ]
    roles = ["assistant", "assistant", "user", None, "user<|im_sep|>"]
    rows = [(n // 4, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    actual = collect_parsed_conversations(
        format_conversations(
            create_df(spark, rows, SCHEMA), ranks, ["assistant"], False
        )
    )
    assert len(actual) == rows[-1][0] + 1
    for row in actual:
        turns = [
            (role or "", text or "")
            for key, _, role, text in rows
            if key == row.conv_id
        ]
        assert row.turns == turns
        assert row.learned_texts == [
            text for role, text in turns if role == "assistant" and text
        ]
        ids = ids_of(row.token_ids)
        assert ids == encoding.encode(row.text, allowed_special="all")
        assert row.token_ends == list(
            accumulate(map(len, encoding.decode_tokens_bytes(ids)))
        )


def test_handles_nulls_ties_duplicates_and_column_collisions(spark, ranks):
    rows = [
        (None, None, "a", "last"),
        (None, 3, "b", "x"),
        (None, 3, "a", "y"),
        (None, 3, "a", "y"),
    ]
    turns_df = with_extra_columns(
        create_df(spark, rows, SCHEMA), "key", "part", "turns", "rendered"
    )
    (row,) = collect_parsed_conversations(format_conversations(turns_df, ranks))
    assert (row.conv_id, row.part, row.is_whole, any(row.loss_mask)) == (
        None,
        0,
        True,
        False,
    )
    assert row.turns == [("a", "y"), ("a", "y"), ("b", "x"), ("a", "last")]


def test_split_conversation_matches_unsplit_output(spark, ranks, small_groups_are_hot):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(200)]
    turns_df = create_df(
        spark, [*rows, (1, None, "assistant", "end"), (2, 0, "user", "short")], SCHEMA
    )
    *parts, short_row = sorted(
        format_conversations(turns_df, ranks, part_bytes=1000).collect()
    )
    unsplit_row, expected_short = sorted(
        format_conversations(turns_df, ranks).collect()
    )
    assert (
        short_row == expected_short
        and len(parts) > 8
        and not any(part.is_whole for part in parts)
    )
    for column in ("text", "token_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit_row[column]
        )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        collect_parsed_conversations(
            format_conversations(create_df(spark, [], SCHEMA), ranks)
        )
        == []
    )


def test_physical_plan_encodes_conversations_only_once(spark, ranks):
    formatted_df = format_conversations(
        create_df(spark, [(1, 0, "user", "Hello")], SCHEMA), ranks
    )
    plan = (
        with_learned_texts(formatted_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("encode_conversations(") == 1
