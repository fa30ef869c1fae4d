r"""Format conversations as training text with a loss mask, and parse them back. Uses only Spark expressions.

Adjacent turns with the same role are merged into one message::

    <|im_start|>role\nfirst text<|im_sep|>second text<|im_end|>\n

Within a text, ``<|`` is escaped as ``<\|``, ``<\|`` as ``<\\|`` and so on. Escaped text therefore never contains a
special token, and the escaping is reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.corpus import read_corpus_table, sanitize_utf8
from almanac.scaling.ordering import WindowGroups, next_value, row_position, previous

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"
_MESSAGES_TYPE = "array<struct<role: string, has_loss: boolean, opens: boolean, closes: boolean, texts: array<string>>>"


def escape(text: Column) -> Column:
    """Escape anything that looks like a special token."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Invert ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", segment_turns: int = 1024
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``(conv_id, segment, n_messages, formatted, loss_spans)``.

    ``loss_spans`` are the zero-based code point ranges of ``formatted`` that contain the texts of ``loss_role``.
    Conversations longer than ``segment_turns`` turns are split into multiple rows, which bounds the turns a task
    collects per group. A message may span segments and is counted in the one where it starts. Concatenating the
    segments gives the same text for any segment size.

    A null role or text is treated as empty, null turns sort last, and rows with a null id form one conversation. Ties
    on turn are broken by role and text, and duplicate rows are kept as separate turns. Texts are never split or
    truncated. Empty input produces empty output, and extra columns are ignored.
    """
    sanitized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("has_no_turn"),
        "turn",
        sanitize_utf8("role").alias("role"),
        sanitize_utf8().alias("text"),
    )
    window_exprs = {
        "place": row_position(),
        "role_before": previous("role"),
        "role_after": next_value("role"),
    }
    numbered_df = WindowGroups.of(sanitized_df, "conversation").in_order(
        sanitized_df, ["has_no_turn", "turn", "role", "text"], **window_exprs
    )
    turn = F.struct(
        "place",
        F.url_encode("role").alias("role"),
        escape(F.col("text")).alias("text"),
        (F.col("role") == loss_role).alias("has_loss"),
        F.expr("role IS DISTINCT FROM role_before AS opens"),
        F.expr("role IS DISTINCT FROM role_after AS closes"),
    )
    return (
        numbered_df.groupBy(
            "conversation",
            F.floor((F.col("place") - 1) / segment_turns).alias("segment"),
        )
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conversation.conv_id",
            "segment",
            _merge_adjacent_turns(F.col("turns")).alias("messages"),
        )
        .select(
            "conv_id",
            "segment",
            F.size(F.filter("messages", lambda message: message["opens"]))
            .cast("long")
            .alias("n_messages"),
            F.array_join(F.transform("messages", _render_message), "").alias(
                "formatted"
            ),
            _loss_spans(F.col("messages")).alias("loss_spans"),
        )
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    def merge_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        texts = F.array_append(last["texts"], turn["text"])
        merged = last.withField("texts", texts).withField("closes", turn["closes"])
        fields = (
            turn[name].alias(name) for name in ("role", "has_loss", "opens", "closes")
        )
        return F.when(
            last["role"] == turn["role"],
            F.array_append(F.slice(messages, 1, F.size(messages) - 1), merged),
        ).otherwise(
            F.array_append(
                messages, F.struct(*fields, F.array(turn["text"]).alias("texts"))
            )
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), merge_turn)


def _message_prefix(message: Column) -> Column:
    """Return the message's role header, or a separator if it continues from the previous segment."""
    return F.when(
        message["opens"], F.concat(F.lit(START), message["role"], F.lit("\n"))
    ).otherwise(SEPARATOR)


def _render_message(message: Column) -> Column:
    suffix = F.when(message["closes"], END).otherwise("")
    return F.concat(
        _message_prefix(message), F.array_join(message["texts"], SEPARATOR), suffix
    )


def _loss_spans(messages: Column) -> Column:
    """Compute the loss mask spans by folding over the messages with a running character offset."""

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(
            offset.cast("long").alias("at"), spans.cast(_SPANS_TYPE).alias("spans")
        )

    def fold_message(acc: Column, message: Column) -> Column:
        def fold_text(state: Column, text: Column) -> Column:
            span = F.struct(
                state["at"].alias("start"), F.length(text).cast("long").alias("length")
            )
            spans = F.when(
                message["has_loss"], F.array_append(state["spans"], span)
            ).otherwise(state["spans"])
            return make_state(state["at"] + F.length(text) + len(SEPARATOR), spans)

        return F.aggregate(
            message["texts"],
            make_state(acc["at"] + F.length(_message_prefix(message)), acc["spans"]),
            fold_text,
            lambda state: make_state(
                state["at"] - len(SEPARATOR) + len(END), state["spans"]
            ),
        )

    return F.aggregate(
        messages,
        make_state(F.lit(0), F.array()),
        fold_message,
        lambda state: state["spans"],
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation, with its segments concatenated, back into ``(role, text)`` turns."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.substring_index(message, "\n", 1))
        texts = F.split(F.get(F.split(message, "\n", 2), 1), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.regexp_extract_all(
        formatted, F.lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Unescape the texts covered by the loss mask and concatenate them without a separator."""
    texts = F.transform(
        spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(texts, "")


def audit_formatted_conversations(segments_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute per-conversation counts and checksums to reconcile with the source.

    SHA-256 digests of segments can't be combined, so each conversation must fit in a single column value.
    """

    def concat_segments(col_name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", col_name)))[col_name], ""
        )

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        segments_df.withColumn(
            "masked", extract_loss_text(F.col("formatted"), F.col("loss_spans"))
        )
        .groupBy("conv_id")
        .agg(
            concat_segments("formatted").alias("formatted"),
            concat_segments("masked").alias("masked"),
            F.sum("n_messages").alias("n"),
        )
        .withColumn("turns", parse_turns(F.col("formatted")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("masked").cast("long").alias("loss_chars"),
            F.sha2("masked", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            F.col("n").alias("n_messages"),
        )
    )


def format_conversations_job(
    spark: SparkSession, data_dir: str, loss_role: str = "assistant"
) -> DataFrame:
    """Format each conversation as training text with loss mask spans."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), loss_role
    )
