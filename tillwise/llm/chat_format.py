r"""Conversations as training text, with a mask of what the assistant said.

Turns are collected and sorted, and neighbours of the same role share a block::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Marks inside a text are escaped by a backslash after the ``<``, one more than
the text has there itself, so that every text can be read back exactly. All of
it is done by Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, segments`` for every conversation.

    ``turns`` has ``conv_id, turn, role, text``; the order is that of turn, role
    and text, nulls first. Null texts and roles are empty, a null conv_id is a
    conversation of its own, and repeated rows are turns of their own.
    ``segments`` are structs of ``text`` and ``loss`` that make up ``formatted``;
    loss is true for the assistant's texts and nothing else.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(turn: Column, place: Column) -> Column:
        follows = turn["role"] == F.get("turns", place - 1)["role"]
        goes_on = turn["role"] == F.get("turns", place + 1)["role"]
        return F.array(
            segment(F.when(follows, NEXT).otherwise(
                F.concat(F.lit(START), escape(turn["role"]), F.lit("\n"))), F.lit(False)),
            segment(escape(turn["text"]), turn["role"] == "assistant"),
            segment(F.when(goes_on, "").otherwise(f"{END}\n"), F.lit(False)))

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
            .withColumn("segments", F.flatten(F.transform("turns", parts)))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 2 - len(END))
        return F.transform(F.split(texts, r"<\|im_sep\|>"), lambda text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_report(turns: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation.

    ``turns_sha256`` digests role and text of each turn, each followed by a
    line break; ``loss_chars`` and ``loss_sha256`` describe the text under the
    mask, unescaped and without anything between.
    """
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda part: part["loss"]),
                                    lambda part: unescape(part["text"])), "")
    return (format_chats(turns).withColumns({"turns": read_turns(F.col("formatted")), "loss": loss})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
