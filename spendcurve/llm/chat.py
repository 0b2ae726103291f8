"""Conversations as training text, with the parts that count for the loss.

A block is ``<|im_start|>role<|says|>text<|im_end|>``. Adjacent turns of one role
share a block, with ``<|and|>`` between their texts. Roles and texts are escaped:
``<|`` becomes ``<||``. No escaped text holds a marker, as each marker has
a letter after ``<|``, and the escaping can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, AND, END = "<|im_start|>", "<|says|>", "<|and|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format conversations (conv_id, turn, role, text), one row per turn.

    Returns conv_id, formatted, and segments, an array of (piece, loss): the
    pieces of the formatted text in order, and whether the loss counts them.
    It counts the texts of ``trained_role`` and no markers. Turns are sorted by
    turn, then role, then text, nulls first; repeated rows stay. A null role
    or text counts as an empty one. Turns with a null conv_id form one
    conversation. An empty table gives an empty result. Other columns are ignored.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    said = F.col("_turns")

    def role_at(index: Column) -> Column:
        return F.when(index >= 0, F.get(said, index)["role"])

    def pieces(one: Column, index: Column) -> Column:
        opens = ~role_at(index - 1).eqNullSafe(one["role"])
        closes = ~role_at(index + 1).eqNullSafe(one["role"])
        head = F.when(opens, F.concat(F.lit(START), escaped(one["role"]), F.lit(SAYS))).otherwise(F.lit(AND))
        return F.array(
            F.struct(head.alias("piece"), F.lit(False).alias("loss")),
            F.struct(escaped(one["text"]).alias("piece"), (one["role"] == trained_role).alias("loss")),
            F.struct(F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("piece"), F.lit(False).alias("loss")),
        )

    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
        .withColumn("segments", F.flatten(F.transform(said, pieces)))
        .select("conv_id", F.array_join(F.col("segments")["piece"], "").alias("formatted"), "segments")
    )


def turns_of(formatted: Column) -> Column:
    """Read the turns back from a formatted text: an array of (role, text)."""

    def of_block(block: Column) -> Column:
        parts = F.split(F.replace(block, F.lit(END), F.lit("")), r"<\|says\|>", 2)
        role = unescaped(F.get(parts, F.lit(0)))
        return F.transform(
            F.split(F.get(parts, F.lit(1)), r"<\|and\|>", -1),
            lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")),
        )

    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), of_block))


def loss_text(segments: Column) -> Column:
    """All text that the loss counts, unescaped and joined with nothing between."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: unescaped(s["piece"])), "")
