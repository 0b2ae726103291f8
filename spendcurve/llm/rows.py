"""Running totals and neighbouring rows over whole tables, without one task per key or for all rows."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame, key: str, order: list[str], totals: dict[str, Column], cells: int = 1024
) -> DataFrame:
    """Add, for each entry of ``totals``, the sum of its value over the rows of the key that come before.

    Rows of a key come in a fixed pseudo-random order: by a hash of the
    ``order`` columns, then by these columns. The hash deals a key's rows to
    ``cells`` groups, so a key with most of the rows is numbered by many tasks.
    The groups' sums give each group its start. ``key`` must not be null, and
    ``df`` is read twice, so it should be cheap or checkpointed. Rows equal in
    every ``order`` column follow each other in any order.
    """
    values = {f"_value_{i}": value for i, value in enumerate(totals.values())}
    starts = {name: f"_start_{i}" for i, name in enumerate(totals)}
    dealt = df.withColumns({"_cell": F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"), **values})

    before = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = (
        dealt.groupBy(key, "_cell")
        .agg(*(F.sum(v).alias(v) for v in values))
        .select(key, "_cell", *(
            F.coalesce(F.sum(v).over(before), F.lit(0)).alias(s) for v, s in zip(values, starts.values())
        ))
    )
    inside = Window.partitionBy(key, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(cell_starts, [key, "_cell"])
        .withColumns({
            name: F.col(starts[name]) + F.coalesce(F.sum(v).over(inside), F.lit(0))
            for name, v in zip(totals, values)
        })
        .drop("_cell", *values, *starts.values())
    )


def with_next(df: DataFrame, key: str, ties: str, values: list[str], block_rows: int = 512, most_blocks: int = 1 << 16) -> DataFrame:
    """Add ``next``, a struct of the ``values`` of the next row in order of the long column ``key``, then of ``ties``.

    The first row follows the last. Nulls come first. The rows are cut into
    blocks of nearly equal numbers, whose limits are found from the keys alone,
    so that all other columns are shuffled once. The first row of each block
    also goes to the end of the block before. Rows with one key share a block.
    """
    place = F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("double")
    keys = df.select(place.alias("place"))
    blocks = max(1, min(most_blocks, -(-keys.count() // block_rows)))
    starts = keys.repartitionByRange(blocks, "place").groupBy(F.spark_partition_id()).agg(F.min("place")).collect()
    limits = sorted({start for _, start in starts})
    if len(limits) > 1:
        cut = Bucketizer(splits=[-float("inf"), *limits[1:], float("inf")], inputCol="_place", outputCol="_block")
        dealt = cut.transform(df.withColumn("_place", place)).withColumn("_block", F.col("_block").cast("int"))
    else:
        dealt = df.withColumns({"_place": place, "_block": F.lit(0)})

    own = F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("_block") - 1, F.lit(max(1, len(limits)))).alias("block"), F.lit(True).alias("guest"))
    is_first = F.col("_place") == F.get(F.lit(limits).cast("array<double>"), F.col("_block"))
    dealt = dealt.withColumn("_at", F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own)))).drop("_place", "_block")
    in_order = Window.partitionBy("_at.block").orderBy("_at.guest", key, ties)
    return dealt.withColumn("next", F.lead(F.struct(*values)).over(in_order)).where("NOT _at.guest").drop("_at")
