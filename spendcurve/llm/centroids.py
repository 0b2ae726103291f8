"""Exact k-means on whole-number vectors, with few distances computed.

The distances of every vector to some fixed pivots are computed once and
stored. By the triangle inequality, the distance between a vector and a centroid
is at least the difference of their distances to any pivot. So in each round a
vector is compared only with centroids whose bound does not rule them out, and
these distances are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.llm.vectors import is_finite, matrix, steps
from spendcurve.session import require_checkpoint_dir

DIMENSIONS, SCALE = 64, 64
# Squared distances of vectors within this limit fit in a long.
LIMIT = 1 << 27
PIVOTS = 8


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows."""
    return ((points - others) ** 2).sum(-1)


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points, each as far as can be from those chosen before."""
    chosen = [0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(np.min([squared(points, points[i]) for i in chosen], axis=0).argmax()))
    return points[chosen]


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest centroid of each point, the squared distance, and how many centroids it was compared with.

    Equal distances go to the centroid with the smaller number. ``to_pivots`` has each point's distances to the pivots.
    """
    from_pivots = np.sqrt(squared(centroids[:, None], pivots))
    gaps = np.max([np.abs(to_pivots[:, [i]] - from_pivots[:, i]) for i in range(len(pivots))], axis=0)
    bounds = gaps * gaps * (1 - 1e-9) - 1  # less what rounding of the roots can add
    order, rows = bounds.argsort(axis=1), np.arange(len(points))
    cluster, best, compared = np.zeros(len(points), "int64"), np.full(len(points), np.iinfo("int64").max), np.zeros(len(points), "int64")
    for number in order.T:  # the most promising centroid of each point first
        left = np.flatnonzero(bounds[rows, number] <= best)
        if not left.size:
            break
        number = number[left]
        distance = squared(points[left], centroids[number])
        closer = (distance < best[left]) | ((distance == best[left]) & (number < cluster[left]))
        cluster[left[closer]], best[left[closer]] = number[closer], distance[closer]
        compared[left] += 1
    return cluster, best, compared


def cluster(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster embeddings (vec_id, embedding) around up to ``clusters`` centroids.

    Takes vectors with DIMENSIONS components, all finite; other rows are left
    out. Components become floor(SCALE * x), held within ±LIMIT. The first
    centroids are the vectors with the least hashes of seed and vec_id. After
    each round, a centroid moves to the mean of its vectors, rounded down; one
    without vectors stays.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia,
    centroid_sha256 (of its components in decimal, joined by commas) and compared
    (how many exact distances the last assignment took). Repeated rows count
    each, fewer vectors than ``clusters`` give fewer centroids, and an empty
    table gives an empty result. Other columns are ignored.
    """
    require_checkpoint_dir(embeddings.sparkSession)
    vectors = embeddings.where(is_finite(F.col("embedding")) & (F.size("embedding") == DIMENSIONS)).select(
        "vec_id", steps(F.col("embedding"), SCALE, LIMIT).alias("x")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256).asc_nulls_last()
    centroids = np.array([row.x for row in vectors.orderBy(order, "x").limit(clusters).collect()], "int64").reshape(-1, DIMENSIONS)
    pivots = spread_out(centroids, PIVOTS) if len(centroids) else centroids

    def pivot_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            points = matrix(lists, DIMENSIONS).astype("int64")
            yield pa.array(list(np.sqrt(np.stack([squared(points, pivot) for pivot in pivots], axis=1))), pa.list_(pa.float64()))

    known = vectors.withColumn("to_pivots", F.arrow_udf(pivot_distances, "array<double>")("x")).checkpoint()

    def assigned(centroids: np.ndarray) -> DataFrame:
        def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for x, to_pivots in batches:
                columns = nearest(matrix(x, DIMENSIONS).astype("int64"), matrix(to_pivots, len(pivots)), centroids, pivots)
                yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["cluster", "distance", "compared"])

        return known.withColumn("found", F.arrow_udf(found, "cluster long, distance long, compared long")("x", "to_pivots"))

    for _ in range(rounds):
        sums = (F.sum(F.get("x", i).cast("long")) for i in range(DIMENSIONS))
        for number, n, *total in assigned(centroids).groupBy("found.cluster").agg(F.count("*"), *sums).collect():
            centroids[number] = [part // n for part in total]

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    result = assigned(centroids).select("vec_id", "found.*").checkpoint()
    inertia = result.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    of_cluster = dict(inertia)
    return result.select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance",
        F.get(F.lit([of_cluster.get(i, 0) for i in range(len(centroids))]).cast("array<long>"), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(of_cluster.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"),
        "compared",
    )
