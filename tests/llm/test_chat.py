"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from rollcall.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from rollcall.llm.queries import compute_conversation_digests
from tests.llm.support import get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_chats(formatted_df, template=ChatTemplate()) -> dict:
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(col("formatted"), template),
        extract_loss_span_texts(col("formatted"), col("loss_spans"), template),
    )
    return {
        conv_id: (turns, loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    }


def test_only_conflicting_text_is_escaped(spark):
    rows = [
        (1, 1, "assistant", "😀 </turn>### user:\nhi \\1"),
        (1, 0, "user", "C:\\zip #1 <b>"),
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    expected = (
        "### user:\nC:\\zip #1 <b></turn>### assistant:\n😀 \\2\\1user:\nhi \\01</turn>"
    )
    assert formatted_df.collect() == [(1, 0, expected, [(45, 18)], 1)]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(formatted_df))


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "\n", "<|end|>", "%"),
        ChatTemplate("##", ": ", "\n\n"),
    ],
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.escapes,
        *template.escapes.values(),
        "0",
        "1",
        "é",
        "😀",
        "\r",
        "\x00",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(4)
        ]
        for conv_id in range(400)
    }
    conversations[400] = [("assistant", (template.closing + "é" * 20) * 20_000)]
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), template
    )
    assert parse_formatted_chats(formatted_df, template) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, "x"),
        (None, 0, "user", ""),
    ]
    rows += [
        (1, 1, "assistant", None),
        (1, 2, "assistant", "z"),
        (1, 2, "assistant", "z"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "5 part", "6 as end", "7 formatted"
    )
    expected_turns = [
        ("", "x"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        *[("assistant", "z")] * 2,
    ]
    assert parse_formatted_chats(format_conversations(turns_df)) == {
        1: (expected_turns, ["", "z", "z"]),
        None: ([("user", "")], []),
    }
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_long_conversation_parts_concatenate_to_unsplit_output(spark):
    turns_df = spark.range(2500).selectExpr(
        "1 conv_id", "id turn", "'user' role", "hex(id) text"
    )
    parts = format_conversations(turns_df).orderBy("part").collect()
    unsplit = format_conversations(turns_df, turns_per_part=None).first()
    assert len(parts) == 3
    assert "".join(part.formatted for part in parts) == unsplit.formatted


def test_long_conversation_digests_match_source(spark):
    texts = ["", "é😀 " * 90, r"\### Assistant: </turn> ok"]
    conversations = {
        conv_id: [
            (("user", "assistant")[i % 2], f"{texts[i % 3]}{i}") for i in range(n_turns)
        ]
        for conv_id, n_turns in ((1, 40_000), (2, 1))
    }
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    digests_df = compute_conversation_digests(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert sorted(row[:5] for row in digests_df.collect()) == expected


def test_parser_returns_null_for_malformed_turns(spark):
    malformed = "### a:\nfine</turn>no opening</turn>### a:\nsecond ### opening</turn>### a:\nunclosed"
    parsed = spark.range(1).select(parse_turns(lit(malformed))).first()[0]
    assert parsed == [("a", "fine"), None, None, None]


@pytest.mark.parametrize(
    "fields", [{"closing": ""}, {"escape": "#"}, {"separator": "##"}]
)
def test_rejects_ambiguous_template(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
