"""Format conversations as training text with a loss mask, using only DataFrame operations.

A turn is rendered as `<turn>role<text>message</turn>` plus a newline. Consecutive messages from
the same role share a turn, each prefixed with `<text>` to preserve message boundaries. If a role
or message contains one of the three markers, it is escaped with a backslash after the `<`. Input
can therefore never open or close a turn, and removing the backslash restores it exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.arrays import let

TURN_START = "<turn>"
MESSAGE_START = "<text>"
TURN_END = "</turn>\n"

# Matches what follows a marker's `<`, including any existing escape backslashes.
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|/turn|text)>)"


def format_conversations(
    messages: DataFrame,
    trained_role: str = "assistant",
    turns_per_example: int | None = None,
) -> DataFrame:
    """Return the `formatted` text and the `loss_spans` of `trained_role` per `conv_id` and `part`.

    `messages` has `conv_id`, `turn`, `role` and `text`. A span has a zero-based `start` and a
    `length` in characters, and covers one message excluding markers. By default a conversation is
    one row, part 0. If it may be too long for a row, `turns_per_example` splits it by turn number
    into parts that are formatted by separate tasks; nothing is dropped.

    A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and
    null turns sort last. Ties are broken by role and text, and duplicate rows are kept. Text is
    never truncated, extra columns are ignored, and empty input produces empty output.
    """
    part = F.floor(F.col("turn") / turns_per_example) if turns_per_example else F.lit(0)
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    conversations = (
        messages.select(
            "conv_id", part.cast("long").alias("part"), message.alias("message")
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
    )
    merged_turns = _merge_consecutive_messages(F.col("messages"))
    example = F.transform(
        F.array(merged_turns), lambda turns: _render_turns(turns, trained_role)
    )
    return conversations.select("conv_id", "part", F.inline(example))


def _merge_consecutive_messages(messages: Column) -> Column:
    """Group consecutive same-role messages into turns, each with an escaped role and texts."""

    def add_message(turns: Column, message: Column) -> Column:
        role = _escape_markers(message["role"])
        text = _escape_markers(message["text"])
        last = F.size(turns) - 1
        merged_turn = turns[last].withField(
            "texts", F.array_append(turns[last]["texts"], text)
        )
        new_turn = F.struct(role.alias("role"), F.array(text).alias("texts"))
        return F.when(
            F.get(turns, last)["role"] == role,
            F.array_append(F.slice(turns, 1, last), merged_turn),
        ).otherwise(F.array_append(turns, new_turn))

    empty_turns = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(messages, empty_turns, add_message)


def _render_turns(turns: Column, trained_role: str) -> Column:
    def render_turn(turn: Column) -> Column:
        def render_message(text: Column, index: Column) -> Column:
            prefix = F.when(
                index == 0, F.concat(F.lit(TURN_START), turn["role"])
            ).otherwise("")
            suffix = F.when(index == F.size(turn["texts"]) - 1, TURN_END).otherwise("")
            return F.struct(
                F.concat(prefix, F.lit(MESSAGE_START), text, suffix).alias("written"),
                (F.length(prefix) + len(MESSAGE_START)).alias("lead"),
                F.when(turn["role"] == trained_role, F.length(text)).alias("trained"),
            )

        return F.transform(turn["texts"], render_message)

    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        start = acc["offset"] + fragment["lead"]
        span = F.struct(start.alias("start"), fragment["trained"].alias("length"))
        spans = F.when(fragment["trained"].isNull(), acc["spans"])
        return F.struct(
            (acc["offset"] + F.length(fragment["written"])).alias("offset"),
            spans.otherwise(F.array_append(acc["spans"], span)).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return let(
        F.flatten(F.transform(turns, render_turn)),
        lambda fragments: F.struct(
            F.array_join(fragments["written"], "").alias("formatted"),
            F.aggregate(fragments, initial_state, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        ),
    )


def parse_messages(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original `role` and `text` of each message."""

    def parse_turn(fields: Column) -> Column:
        role = _unescape_markers(fields[0]).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda text: F.struct(role, _unescape_markers(text).alias("text"))
        )

    turns = F.regexp_extract_all(
        formatted, F.lit(f"(?s){TURN_START}(.*?){TURN_END}"), 1
    )
    return F.flatten(
        F.transform(turns, lambda turn: let(F.split(turn, MESSAGE_START), parse_turn))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text of all loss spans, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape_markers(
            F.substring(formatted, span["start"] + 1, span["length"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted examples and return counts and SHA-256 digests of their contents."""
    messages = parse_messages(F.col("formatted"))
    lines = F.transform(
        messages, lambda m: F.concat_ws("\n", m["role"], m["text"], F.lit(""))
    )
    loss_text = extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    return examples.select(
        "conv_id",
        F.size(messages).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def _unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")
