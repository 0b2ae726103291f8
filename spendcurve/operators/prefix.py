"""Ordered running totals without a single-task window.

A running sum over a global order (for example over commitment levels) would
need ``Window.orderBy`` without a partition, which puts every row in one task.
Here the order key is cut into value buckets at approximate quantiles, so each
bucket holds a similar number of distinct keys: bucket totals (one row per
group and bucket) give offsets, and a window inside each bucket finishes the
running sum.  Only the bucket boundaries (at most ``buckets`` numbers) reach
the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def default_buckets(df: DataFrame) -> int:
    """A bucket count matched to the session's shuffle parallelism."""
    try:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    except ValueError:
        partitions = 8
    return max(DEFAULT_BUCKETS, partitions)


def bucket_splits(df: DataFrame, key: str, buckets: int) -> list[float]:
    """Strictly increasing split points for ``Bucketizer`` from approximate quantiles."""
    if buckets <= 1:
        return [float("-inf"), float("inf")]
    probabilities = [i / buckets for i in range(1, buckets)]
    quantiles = df.approxQuantile(key, probabilities, 1.0 / (4 * buckets))
    inner = sorted({q for q in quantiles if q is not None})
    return [float("-inf"), *inner, float("inf")]


def running_totals(
    df: DataFrame,
    groups: list[str],
    key: str,
    values: list[str],
    buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over rows of the same group with key <= this key.

    ``df`` must have one row per (groups, key); equal keys are merged first by
    the callers, so the running sum is well defined without a tie-break.
    """
    buckets = buckets or default_buckets(df)
    splits = bucket_splits(df, key, buckets)
    if len(splits) < 3:
        # No inner split point (one bucket asked for, or no rows): everything is one bucket.
        bucketed = df.withColumn("_bucket", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol=key, outputCol="_bucket", handleInvalid="keep").transform(df)
    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0.0)).alias(f"_o_{v}") for v in values],
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = bucketed.select(
        "*", *[F.sum(v).over(inside).alias(f"_r_{v}") for v in values]
    )
    # ``offsets`` has one row per group and bucket: small next to ``df``.
    joined = running.join(offsets, on=[*groups, "_bucket"], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.col(f"_r_{v}")).alias(f"{prefix}{v}") for v in values],
    )
