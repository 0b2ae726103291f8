"""Frame-level helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ONE = "_attach_key"


def attach_row(df: DataFrame, *rows: DataFrame) -> DataFrame:
    """Append the columns of one-row frames (global aggregates) to every row of ``df``.

    Each one-row side is joined on a constant key and broadcast, so the plan
    is a broadcast hash join, never a nested-loop product.
    """

    def attach(left: DataFrame, row: DataFrame) -> DataFrame:
        return left.join(F.broadcast(row.withColumn(_ONE, F.lit(1))), on=_ONE)

    return reduce(attach, rows, df.withColumn(_ONE, F.lit(1))).drop(_ONE)
