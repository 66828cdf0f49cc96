"""Tests for conversation deduplication and rendering. All chat turns are synthetic."""

import random
import re

import pytest

from panelworks.llm import chat as collapse
from panelworks.llm.chat import (
    Template,
    TurnColumns,
    maximal_conversations,
    render_conversations,
)
from panelworks.llm.queries import CONVERSATIONS
from tests.compare import assert_same_rows

SIMPLE_TEMPLATE = Template("[", "]", ";")


def test_removes_prefix_and_duplicate_conversations(spark, many_partitions):
    rng = random.Random(3)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(turns, k=rng.randint(1, 6))) for _ in range(200)] + [
        tuple(turns * 3)
    ] * 100
    rows = [
        (n, 10 * index + n % 7, *turn)
        for n, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = [
        (chats.index(chat), len(chat), chats.count(chat))
        for chat in set(chats) - prefixes
    ]
    turns_df = spark.createDataFrame(
        rows, "chat int, `at` int, who string, content string"
    )
    assert_same_rows(
        maximal_conversations(turns_df, TurnColumns("chat", "at", "who", "content")),
        expected,
    )


def test_loss_spans_cover_assistant_turns_including_end_tokens(spark):
    turns = [
        ("system", "Be 😀"),
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "Bye"),
        ("assistant", ""),
    ]
    rows = [
        (length, index, *turn)
        for length in (2, 3, 5)
        for index, turn in enumerate(turns[:length])
    ]
    (row,) = render_conversations(
        spark.createDataFrame(rows, CONVERSATIONS.schema)
    ).collect()
    assert (row.conv_id, row.part, row.n_turns) == (5, 0, 5)
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Héllo<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "z" * 500_000
    rows = [
        (1, None, "u", "last"),
        (1, 5, None, None),
        (1, 5, "unknown", ""),
        (None, 0, "u", "of none"),
    ]
    rows += [
        (2, 0, "u", "tie"),
        (2, 0, "u", "tie"),
        (2, 0, "u", "TIE"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
    ]
    rows += [(5, 0, "u", long_text), (6, 0, "u", long_text + "!")]
    turns_df = spark.createDataFrame(rows, CONVERSATIONS.schema)
    turns_df = turns_df.selectExpr("*", "0 AS position", "0 AS content", "0 AS part")
    texts = {
        row.conv_id: row.text
        for row in render_conversations(turns_df, SIMPLE_TEMPLATE).collect()
    }
    assert texts.pop(2) in ("[u]tie;[u]TIE;", "[u]TIE;[u]tie;")
    assert texts == {
        1: "[unknown];[u]last;",
        3: "[ab]c;",
        4: "[a]bc;",
        5: f"[u]{long_text};",
        6: f"[u]{long_text}!;",
    }


def test_long_conversation_is_hashed_across_tasks_and_rendered_in_parts(
    spark, many_partitions
):
    rows = [
        (conv_id, turn, "u", str(turn))
        for conv_id, length in ((1, 700), (2, 1000))
        for turn in range(length)
    ]
    turns_df = spark.createDataFrame(rows, CONVERSATIONS.schema)
    parts = sorted(
        render_conversations(turns_df, SIMPLE_TEMPLATE, turns_per_part=300).collect()
    )
    assert [row[:4] for row in parts] == [
        (2, 0, 300, 4),
        (2, 1, 300, 4),
        (2, 2, 300, 4),
        (2, 3, 100, 4),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"[u]{turn};" for turn in range(1000)
    )


@pytest.mark.parametrize("turns_per_part", [1, 2])
def test_prefix_deduplication_is_independent_of_part_size(spark, turns_per_part):
    rng = random.Random(5)
    chats = ["".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(80)]
    rows = [
        (conv_id, index, "u", text)
        for conv_id, chat in enumerate(chats)
        for index, text in enumerate(chat)
    ]
    turns_df = spark.createDataFrame(rows, CONVERSATIONS.schema)
    actual = {}
    for row in sorted(
        render_conversations(
            turns_df, SIMPLE_TEMPLATE, turns_per_part=turns_per_part
        ).collect()
    ):
        actual[row.conv_id] = actual.get(row.conv_id, "") + "".join(
            re.findall("[ab]", row.text)
        )
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    assert actual == {chats.index(chat): chat for chat in set(chats) - prefixes}


def test_splits_conversations_before_user_turns(spark):
    roles = ["system", *["user", "assistant", "tool", "assistant"] * 5]
    turns_df = spark.createDataFrame(
        [(1, turn, role, str(turn)) for turn, role in enumerate(roles)],
        CONVERSATIONS.schema,
    )
    parts = sorted(
        render_conversations(turns_df, SIMPLE_TEMPLATE, turns_per_part=7).collect()
    )
    assert [row[1:4] for row in parts] == [(0, 9, 3), (1, 8, 3), (2, 4, 3)]
    assert all(row.text.startswith("[user]") for row in parts[1:])
    assert "".join(row.text for row in parts) == "".join(
        f"[{role}]{turn};" for turn, role in enumerate(roles)
    )


@pytest.mark.parametrize("turns_per_part", [1, 4])
def test_deduplicates_across_split_and_unsplit_conversations(
    spark, many_partitions, turns_per_part
):
    rng = random.Random(5)
    chats = ["".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60)]
    # Duplicate rows push the row count of some short conversations above turns_per_part.
    rows = [
        (n, index, "u", text)
        for n, chat in enumerate(chats)
        for index, text in enumerate(chat)
    ]
    rows += [row for row in rows if row[0] % 3 == 0] * 2
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = [
        (
            chats.index(chat),
            part,
            chats.count(chat),
            "".join(f"[u]{text};" for text in chat[start:][:turns_per_part]),
        )
        for chat in set(chats) - prefixes
        for part, start in enumerate(range(0, len(chat), turns_per_part))
    ]
    turns_df = spark.createDataFrame(rows, CONVERSATIONS.schema)
    rendered_df = render_conversations(
        turns_df, SIMPLE_TEMPLATE, turns_per_part=turns_per_part
    )
    assert_same_rows(
        rendered_df.select("conv_id", "part", "n_copies", "text"), expected
    )


def test_text_is_shuffled_once_with_auto_broadcast_disabled(
    spark, tables, settings, monkeypatch, capsys
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_materialize = collapse.materialize
    monkeypatch.setattr(
        collapse,
        "materialize",
        lambda df, label: df.explain("formatted") or original_materialize(df, label),
    )
    render_conversations(spark.read.parquet(f"{tables}/conversations.parquet")).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        len(
            [
                columns
                for columns in exchange_inputs
                if re.search(r"\b(text|buf)#", columns)
            ]
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert render_conversations(CONVERSATIONS.empty(spark)).collect() == []
