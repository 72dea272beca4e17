"""Tests for chat formatting. All chat turns built here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from farelake.llm.chat import (
    START,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from farelake.llm.queries import chat_digests, table
from tests.llm.corpus import to_multiset, read_table


def read_back(spark, rows, **options):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_df = turns_df.withColumns(
        {name: lit(0) for name in ("part", "turns", "mask", "entry")}
    )
    formatted_df = format_conversations(conflicting_df, **options)
    parsed_df = formatted_df.withColumns(
        {"turns": parse_turns(col("formatted")), "loss": extract_loss_text(col("mask"))}
    )
    return parsed_df.orderBy("conv_id", "part").collect()


def test_consecutive_turns_with_same_role_share_a_block(spark):
    rows = [
        (1, 3, "assistant", "B"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "A <|x|>"),
        (1, 1, "user", "there"),
    ]
    [conversation] = read_back(spark, rows)
    assert conversation.formatted == (
        "<|im_start|>user\nHi<|im_sep|>there<|im_end|>\n<|im_start|>assistant\nA <\\|x|><|im_sep|>B<|im_end|>\n"
    )
    assert [span.text for span in conversation.mask if span.loss] == ["A <\\|x|>", "B"]
    assert conversation.loss == "A <|x|>B"


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|",
        "$1",
        "é😀",
        "%",
        "+",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "a\nb <|im_end|>%"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
        for _ in range(600)
    ]
    [conversation] = read_back(spark, [(7, i, *turn) for i, turn in enumerate(turns)])
    assert list(map(tuple, conversation.turns)) == turns
    assert conversation.loss == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_long_single_role_conversation_forms_one_block(spark):
    [conversation] = read_back(spark, [(1, i, "user", "x" * 1000) for i in range(1000)])
    assert conversation.formatted.count(START) == 1 and len(conversation.turns) == 1000


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    null_id_row, conversation = read_back(
        spark, [*rows, (1, 5, None, "who"), (None, 0, "assistant", None)]
    )
    assert list(map(tuple, conversation.turns)) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "who"),
        ("user", "last"),
    ]
    assert (
        null_id_row.conv_id,
        list(map(tuple, null_id_row.turns)),
        null_id_row.loss,
    ) == (None, [("assistant", "")], "")


def test_splits_oversized_conversations_into_parts(spark):
    two_turn_bytes = 2 * len("<|im_start|>user\n0<|im_end|>\n")
    rows = [(1, i, "user", str(i)) for i in range(5)] + [
        (2, 0, "user", "a"),
        (2, 9, "user", "b"),
    ]
    parts = read_back(spark, rows, part_bytes=two_turn_bytes)
    assert [[turn.text for turn in part.turns] for part in parts] == [
        ["0", "1"],
        ["2", "3"],
        ["4"],
        ["a", "b"],
    ]
    assert [(part.part, part.is_whole) for part in parts] == [
        (0, False),
        (1, False),
        (2, False),
        (0, True),
    ]


def test_splitting_skewed_conversations_preserves_turns_and_order(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(1, i, ("user", "assistant")[i % 3 > 0], f"é <|{i}") for i in range(900)]
    rows += [(2, 0, "assistant", "again")] * 900 + [
        (None, None, "user", str(i)) for i in range(900)
    ]
    rows += [
        (3, 0, "assistant", "short"),
        (4, 0, "assistant", "x" * 2050),
        (4, 1, None, None),
    ]
    random.Random(0).shuffle(rows)
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    split_df = format_conversations(turns_df, part_bytes=2000)
    assert split_df.agg(F.max(octet_length("formatted"))).first()[0] < 2200
    actual_df, expected_df = (
        chat_digests(df).drop("formatted_chars")
        for df in (split_df, format_conversations(turns_df))
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert dict(actual_df.select("conv_id", "n_turns").collect()) == {
        1: 900,
        2: 900,
        None: 900,
        3: 1,
        4: 2,
    }


def test_handles_empty_input(spark):
    assert read_back(spark, []) == []


def test_digests_match_source_turns(spark, data_dir):
    folder = data_dir / "sf0.01"
    conversations = defaultdict(list)
    for row in sorted(read_table(folder, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    digests = chat_digests(
        format_conversations(table(spark, str(folder), "conversations"))
    ).collect()
    assert len(digests) == len(conversations)
    for row in digests:
        serialized_turns = "".join(
            f"{role}\n{text}\n" for role, text in conversations[row.conv_id]
        )
        loss_text = "".join(
            text for role, text in conversations[row.conv_id] if role == "assistant"
        )
        assert (row.n_turns, row.turns_sha256) == (
            len(conversations[row.conv_id]),
            sha256(serialized_turns.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
