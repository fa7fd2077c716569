"""Format conversations for training, with Spark expressions only.

The turns of a conversation are collected and sorted, adjacent turns of one
role are merged into a block, and blocks are written between control strings:

    <|turn|>role<|text|>first text<|part|>second text<|end|>

All control strings begin with ``<|``. Texts and roles may hold the same
characters: a backslash is doubled there and a backslash goes between ``<`` and
``|``, which reading undoes. Loss applies to what assistants say and to nothing
else; ``segments`` cuts the formatted text where the mask changes.

Null texts and roles are empty. Turns with the same number are ordered by role
and text, and repeated rows are turns of their own. Rows without a conversation
id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _blocks(turns: Column) -> Column:
    """Runs of one role, as structs of the role and all texts of the run."""
    places = F.sequence(F.lit(0), F.size(turns) - 1)
    first = F.filter(places, lambda i: (i == 0) | (turns[i]["role"] != turns[F.greatest(i - 1, F.lit(0))]["role"]))
    return F.transform(
        F.arrays_zip(first.alias("start"), F.concat(F.slice(first, 2, F.size(turns)), F.array(F.size(turns))).alias("end")),
        lambda run: F.struct(
            turns[run["start"]]["role"].alias("role"),
            F.transform(F.slice(turns, run["start"] + 1, run["end"] - run["start"]), lambda t: t["text"]).alias("texts"),
        ),
    )


def _segments(block: Column) -> Column:
    """Pieces of a formatted block, each with or without loss."""

    def plain(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    said = F.transform(
        block["texts"],
        lambda text, i: F.array(
            plain(F.when(i == 0, F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT))).otherwise(F.lit(PART))),
            F.struct(escape(text).alias("text"), (block["role"] == ASSISTANT).alias("loss")),
        ),
    )
    return F.concat(F.flatten(said), F.array(plain(F.lit(END))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (structs of ``text`` and
    ``loss``) and ``formatted``, their texts in a row."""
    text, role = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "role"))
    rows = turns.select("conv_id", F.struct("turn", role, text).alias("said"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    blocks = sorted_turns.select("conv_id", _blocks(F.col("turns")).alias("blocks"))
    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", _segments)).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""

    def cut(text: Column, mark: str) -> Column:
        return F.split(text, mark.replace("|", r"\|"))

    def turns(block: Column) -> Column:
        halves = F.split(F.substring(block, len(TURN) + 1, 2**31 - 1), TEXT.replace("|", r"\|"))
        return F.transform(
            cut(halves[1], PART), lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text"))
        )

    blocks = cut(formatted, END)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of each conversation's turns and of the text
    under its loss mask, both read back from the formatted conversation."""
    read = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
