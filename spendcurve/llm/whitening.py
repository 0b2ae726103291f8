"""PCA whitening of embeddings, computed once for each distinct vector.

Equal vectors are grouped and weigh as often as they occur. Tasks multiply
centred vectors to parts of the covariance matrix, which Spark adds up. Only
this matrix, whose size does not depend on the number of vectors, reaches the
driver to be decomposed. Each distinct vector is then whitened, and the results
are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.llm.vectors import is_finite, matrix, steps
from spendcurve.session import require_checkpoint_dir

SCALE, OFFSET, LIMIT = 64, 1_000_000, 1 << 30
LARGEST = 2.0 ** 63
# The key that vectors are grouped and joined by: 128 bits of hashes of the whole vector.
KEY = ["one", "other"]
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def covariance(rows: DataFrame, width: int, n: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The covariance of vectors (values, weight) whose weights add up to n, after ``centred`` made batches of them matrices."""

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            vectors = centred(batch["values"])
            products += (vectors * batch["weight"].to_numpy()[:, None]).T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype="int32")), pa.array(list(products))], ["line", "products"])

    lines = rows.select("values", "weight").mapInArrow(multiplied, "line int, products array<double>")
    summed = lines.groupBy("line").agg(*(F.sum(F.get("products", i)) for i in range(width))).orderBy("line").collect()
    return np.array([line[1:] for line in summed]).reshape(-1, width) / n


def weighted_sums(rows: DataFrame, width: int, missing: int = 0) -> list:
    """The sum of each component of vectors (values, weight), with ``missing`` for those that short vectors lack."""
    return list(rows.agg(*(
        F.sum(F.coalesce(F.get("values", i), F.lit(missing)) * F.col("weight")) for i in range(width)
    )).first())


def whiten(embeddings: DataFrame, components: int = 32, count_repeats: bool = True) -> DataFrame:
    """Whiten embeddings (vec_id, embedding): a row for each vector and principal component.

    Rows whose vector is null or has a null, infinite or NaN component are left
    out. Components become x = floor(SCALE * c) + OFFSET, with floor(SCALE * c) held
    within ±LIMIT. Vectors shorter than the longest are filled up with zeros.
    The fit weighs each distinct vector by how often it occurs, or by one.

    Returns vec_id, component (1 has the most variance), n (the weights' sum),
    deviation (squared distance from the mean, times n squared; null if a long
    cannot hold it), whitened, explained (share of the variance) and
    identity_error (how far the covariance of all whitened vectors is from the
    identity at most). Components without variance are left out, so equal
    vectors alone, or an empty table, give an empty result. Repeated rows are
    returned each; other columns are ignored.
    """
    spark = embeddings.sparkSession
    require_checkpoint_dir(spark)
    x = F.transform(steps(F.col("embedding"), SCALE, LIMIT), lambda part: part + OFFSET)
    vectors = embeddings.where(is_finite(F.col("embedding"))).select("vec_id", x.alias("values"))
    weight = F.count("*") if count_repeats else F.lit(1).cast("long")
    distinct = vectors.groupBy("values").agg(weight.alias("weight")).checkpoint()
    width, n = distinct.agg(F.coalesce(F.max(F.size("values")), F.lit(0)), F.sum("weight")).first()
    if not width:
        return spark.createDataFrame([], RESULT)
    sums = np.array(weighted_sums(distinct, width, OFFSET), "int64")

    def deviations(lists: pa.Array) -> np.ndarray:
        return matrix(lists, width, OFFSET).astype("int64") * n - sums

    spread = covariance(distinct, width, n, lambda lists: deviations(lists) / n)
    variances, axes = (part[..., ::-1] for part in np.linalg.eigh(spread))
    used = int((variances[:components] > width * np.finfo(float).eps * max(variances[0], 0)).sum())
    axes, deviation = axes[:, :used], np.sqrt(variances[:used])
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(used)])  # the same signs in each run

    def whitened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            apart = deviations(lists)
            squares = (apart.astype("float64") ** 2).sum(1)
            exact = pa.array((apart ** 2).sum(1), mask=squares >= LARGEST)
            values = pa.array(list(apart / n @ axes / deviation), pa.list_(pa.float64()))
            yield pa.StructArray.from_arrays([exact, values], ["deviation", "values"])

    key = [F.xxhash64("values").alias(KEY[0]), F.xxhash64(F.lit(1), "values").alias(KEY[1])]
    found = F.arrow_udf(whitened, "deviation long, values array<double>")("values").alias("found")
    results = distinct.select(*key, "weight", found).select(*KEY, "weight", "found.*").checkpoint()
    if not used:
        return spark.createDataFrame([], RESULT)
    means = np.array(weighted_sums(results, used)) / n
    error = np.abs(covariance(results, used, n, lambda lists: matrix(lists, used) - means) - np.eye(used)).max()

    shares = F.lit((variances[:used] / variances.sum()).tolist())
    return vectors.select("vec_id", *key).join(results, KEY).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", F.posexplode("values").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
