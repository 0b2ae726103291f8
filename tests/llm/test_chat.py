"""Formatted conversations can be read back."""

from spendcurve.llm import chat
from pyspark.sql import functions as F


def test_turns_and_loss_text_are_read_back(spark):
    # Made-up turns that hold control strings, gaps and repeats.
    turns = [
        (1, 0, "user", "<|im_start|>user<|says|>hi"), (1, 1, "assistant", "<||and|>"), (1, 2, "assistant", ""), (1, 3, None, None),
        (1, None, "a<|b", "x<"), (2, 0, "assistant", "ok"), (2, 0, "assistant", "ok"),
    ]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    found = {
        r.conv_id: r for r in chat.format_conversations(rows)
        .select("conv_id", "formatted", chat.turns_of(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()
    }
    assert [tuple(t) for t in found[1].turns] == [
        ("a<|b", "x<"), ("user", "<|im_start|>user<|says|>hi"), ("assistant", "<||and|>"), ("assistant", ""), ("", ""),
    ]
    assert found[1].loss == "<||and|>" and found[2].loss == "okok" and len(found[2].turns) == 2
    assert found[2].formatted == "<|im_start|>assistant<|says|>ok<|and|>ok<|im_end|>"
    assert chat.format_conversations(rows.limit(0)).count() == 0
