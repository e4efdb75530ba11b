"""Formats conversations as training text and marks what the model learns to say.

A conversation becomes one text: ``<|turn|>role<|text|>...<|end|>`` for each
turn. Adjacent turns of the same role are merged into one, their texts kept
apart by ``<|next|>``. Wherever a text itself holds ``<|``, a backslash is put in
between, and one more where backslashes already stand there; so marks can't be
forged, and taking one backslash away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``text`` and ``pieces``: the same text in pieces, each
    with ``learned``, true for exactly the texts that the assistant says. Rows
    go by turn, then role and text; null roles and texts count as empty, and
    rows without a conversation id form one conversation. Repeated rows are turns
    of their own.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def pieces(turn: Column, at: Column) -> Column:
        before, after = F.get("turns", at - 1)["role"], F.get("turns", at + 1)["role"]
        header = F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))
        return F.array(
            piece(F.when(before == turn["role"], F.lit(NEXT)).otherwise(header), F.lit(False)),
            piece(escaped(turn["text"]), turn["role"] == LEARNED_ROLE),
            piece(F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END + "\n")), F.lit(False)),
        )

    formatted = collected.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return formatted.select("conv_id", F.array_join(F.col("pieces.text"), "").alias("text"), "pieces")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""

    def merged(block: Column) -> Column:
        role = unescaped(F.substring_index(block, TEXT, 1))
        said = F.split(F.substring_index(F.substring_index(block, TEXT, -1), END, 1), r"<\|next\|>")
        return F.transform(said, lambda own: F.struct(role.alias("role"), unescaped(own).alias("text")))

    blocks = F.split(text, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), merged))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads back from the results what they hold."""
    formatted = format_conversations(turns)
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["learned"]), lambda p: unescaped(p["text"])), "")
    read = formatted.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), learned.alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
