"""Clustering and whitening of embeddings, against plain versions on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from spendcurve.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string, n int"


@pytest.fixture(scope="module")
def made_up():
    """Vectors around a few centres, copies and ties among them, and rows that cannot be used."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(5, 64))
    vectors = [(centres[i % 5] + random.normal(size=64) * 0.2).astype("float32").tolist() for i in range(90)]
    vectors += [vectors[0]] * 40 + [[0.0] * 64, [1.0] * 64, [-1.0] * 64]
    rows = [(i, vector, "x", None) for i, vector in enumerate(vectors)]
    odd = [None, [], [1.0] * 63 + [None], [math.nan] * 64, [math.inf] + [0.0] * 63]
    return rows + [rows[3]], [(1000 + i, vector, None, 1) for i, vector in enumerate(odd)]


def plain_clusters(rows, clusters, rounds):
    points = {vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector, *_ in rows}
    ids = [vec_id for vec_id, *_ in rows]
    order = sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middle = [points[i] for i in order[:clusters]]

    def place(vec_id):
        return min((sum((a - b) ** 2 for a, b in zip(points[vec_id], c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        members = {}
        for vec_id in ids:
            members.setdefault(place(vec_id)[1], []).append(points[vec_id])
        for k, found in members.items():
            middle[k] = [sum(column) // len(found) for column in zip(*found)]
    return sorted((i, place(i)[1], place(i)[0], hashlib.sha256(",".join(map(str, middle[place(i)[1]])).encode()).hexdigest()) for i in ids)


def test_clusters_equal_those_of_plain_k_means(spark, made_up):
    rows, odd = made_up
    short = [(2000, [1.0] * 63, None, None)]
    found = centroids.cluster(spark.createDataFrame(rows + odd + short, SCHEMA)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == plain_clusters(rows, 16, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)
    assert sum(r.compared for r in found) < 16 * len(found)


def test_bounds_never_rule_out_the_nearest_centroid():
    random = np.random.default_rng(1)
    for spread in (2, 50, centroids.LIMIT):
        points, middle = (random.integers(-spread, spread, (n, 3)) for n in (400, 9))
        pivots = centroids.spread_out(middle, 2)
        to_pivots = np.sqrt(np.stack([centroids.squared(points, p) for p in pivots], axis=1))
        cluster, distance, _ = centroids.nearest(points, to_pivots, middle, pivots)
        every = centroids.squared(points[:, None], middle)
        assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_few_huge_or_no_vectors_still_cluster(spark, made_up):
    _, odd = made_up
    assert centroids.cluster(spark.createDataFrame(odd, SCHEMA)).collect() == []
    far = [(1, [3e38] * 64, None, None), (2, [-3e38] * 64, None, None), (None, [0.5] * 64, None, None)]
    found = centroids.cluster(spark.createDataFrame(far, SCHEMA)).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)


def test_whitening_equals_a_plain_decomposition(spark, made_up):
    rows, odd = made_up
    found = whitening.whiten(spark.createDataFrame(rows + odd[:1] + odd[2:], SCHEMA), components=6).collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in vector] for _, vector, *_ in rows])
    n = len(x)
    values, axes = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    sums = x.sum(0)
    assert len(found) == 6 * n and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9
    deviation = {vec_id: sum((n * int(c) - int(s)) ** 2 for c, s in zip(point, sums)) for (vec_id, *_), point in zip(rows, x)}
    assert all(r.deviation == deviation[r.vec_id] for r in found)
    for component in range(1, 7):
        own = {r.vec_id: r for r in found if r.component == component}
        plain = (x - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        mine = np.array([own[vec_id].whitened for vec_id, *_ in rows])
        assert min(np.abs(mine - plain).max(), np.abs(mine + plain).max()) < 1e-8
        assert own[0].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)


def test_each_distinct_vector_can_weigh_one(spark, made_up):
    rows, _ = made_up
    once = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=1, count_repeats=False).collect()
    assert len(once) == len(rows) and {r.n for r in once} == {len({tuple(vector) for _, vector, *_ in rows})}


def test_whitening_of_short_equal_or_no_vectors(spark):
    def whitened(vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], SCHEMA)).collect()

    assert whitened([]) == [] and whitened([None]) == [] and whitened([[]]) == [] and whitened([[1.0, 2.0]] * 3) == []
    assert [r.whitened for r in whitened([[1.0, 2.0], [1.0]])] == pytest.approx([1, -1])
