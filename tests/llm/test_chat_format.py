"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from hourcast.llm.chat_format import (
    audit_examples,
    format_conversations,
    parse_messages,
    extract_loss_text,
)
from tests.builders import collect_sorted_tuples, values
from tests.llm.corpus import LONG_TEXT, collect_by_id, with_conflicting_columns


def build_conversations(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df, "part", "message", "messages", "formatted")


def test_merges_consecutive_same_role_messages_and_limits_loss_to_assistant_text(spark):
    rows = [(1, 2, "assistant", "b</turn>"), (1, 0, "user", "\N{CYCLONE}")]
    rows.append((1, 1, "assistant", "a"))
    assert values(
        format_conversations(build_conversations(spark, rows)),
        "formatted",
        "loss_spans",
    ) == [
        (
            "<turn>user<text>\N{CYCLONE}</turn>\n<turn>assistant<text>a<text>b<\\/turn></turn>\n",
            [{"start": 46, "length": 1}, {"start": 53, "length": 9}],
        )
    ]


def test_escapes_markers_in_text_and_roles(spark):
    rng = random.Random(0)
    fragments = ["<turn>", "</turn>", "</turn>\n", "<text>"]
    fragments += ["<", "\\", "turn>", "text>", "/", "\n", "$1"]

    def make_payload():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", "user", make_payload()]), make_payload())
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id in conversations
        for turn, message in enumerate(conversations[conv_id])
    ]
    parsed_df = format_conversations(build_conversations(spark, rows[::-1])).select(
        "conv_id",
        parse_messages(F.col("formatted")).alias("messages"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    assert collect_by_id(parsed_df, "messages", "trained", key="conv_id") == {
        conv_id: (
            [{"role": role, "text": text} for role, text in messages],
            "".join(text for role, text in messages if role == "assistant"),
        )
        for conv_id, messages in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "assistant", LONG_TEXT)] * 2
    examples_df = format_conversations(build_conversations(spark, rows))
    expected = "<turn><text></turn>\n<turn>user<text>a<text>b<text>z</turn>\n"
    assert values(examples_df.filter("conv_id = 1"), "formatted", "loss_spans") == [
        (expected, [])
    ]
    audit_rows = collect_sorted_tuples(
        audit_examples(examples_df), "conv_id", "n_turns", "loss_chars"
    )
    assert audit_rows == [(None, 2, 2 * len(LONG_TEXT)), (1, 4, 0)]


def test_splits_long_conversation_without_dropping_messages(spark):
    rows = [(1, turn, "user", f"{turn}") for turn in range(25)]
    parts_df = format_conversations(
        build_conversations(spark, rows), turns_per_example=10
    ).orderBy("part")
    texts = [
        part_texts
        for (part_texts,) in values(
            parts_df, parse_messages(F.col("formatted"))["text"]
        )
    ]
    assert list(map(len, texts)) == [10, 10, 5] and sum(texts, []) == [
        row[3] for row in rows
    ]


def test_empty_input_returns_no_rows_and_plan_has_one_shuffle_and_no_python_udfs(
    spark, capsys
):
    audit_df = audit_examples(format_conversations(build_conversations(spark, [])))
    audit_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert audit_df.collect() == []
