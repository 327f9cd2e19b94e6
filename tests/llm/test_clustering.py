"""Clusters against a plain search of every centroid for every vector."""

import hashlib
import random

import numpy as np
from vidpulse.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string, vector int, distance double"


def _plain_clusters(rows, k, rounds, dim):
    """Every vector compared with every centroid in every round, in Python's integers."""
    kept = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows
            if v is not None and len(v) == dim and all(x is not None and np.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        found = {i: place(v) for i, v in kept.items()}
        for c in range(len(centroids)):
            own = [kept[i] for i in kept if found[i] == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: place(v) for i, v in kept.items()}
    return {i: (c, apart(kept[i], centroids[c]), centroids[c]) for i, c in found.items()}


def _rows(n, dim, seed=2):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.2) for _ in range(dim)] for _ in range(6)]
    rows = [[rng.gauss(x, 0.08) for x in rng.choice(middles)] for _ in range(n)]
    rows += [rows[0]] * 20 + [[0.0] * dim] * 5 + [[1000.5] * dim, [-70000.25] + [0.0] * (dim - 1)]
    rows += [None, [], [0.1], [0.1] * (dim + 1), [None] + [0.1] * (dim - 1), [float("nan")] * dim, [float("inf")] + [0.0] * (dim - 1)]
    return list(enumerate(rows))


def test_clusters_equal_a_full_search(spark):
    for dim, k, n in ((64, 16, 400), (3, 5, 300), (2, 1, 20)):
        rows = _rows(n, dim)
        expected = _plain_clusters(rows, k, 3, dim)
        vectors = spark.createDataFrame([(i, v, "clash", 1, 0.5) for i, v in rows], SCHEMA).repartition(3)
        got = {r.vec_id: r for r in clustering.cluster(vectors, dim=dim, k=k).collect()}
        assert {i: (r.cluster, r.distance) for i, r in got.items()} == {i: e[:2] for i, e in expected.items()}
        total = sum(e[1] for e in expected.values())
        for i, (c, _, centroid) in expected.items():
            assert got[i].cluster_inertia == sum(e[1] for e in expected.values() if e[0] == c) and got[i].inertia == total
            assert got[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def test_only_expired_vectors_are_compared_again():
    rng = np.random.default_rng(0)
    centroids = np.array([[0, 0], [1000, 0], [0, 1000]])
    vectors = np.concatenate([rng.integers(-300, 300, (500, 2)) + c for c in centroids])
    moved = np.zeros(3)
    cluster, expiry = clustering.nearest(vectors, centroids, moved)
    for shift in (3, 40, 150):
        centroids = centroids + [[shift, 0], [0, shift], [-shift, shift]]
        moved = moved + shift + 1.5 * shift
        cluster, expiry, compared = clustering.reassign(vectors, cluster, expiry, centroids, moved)
        assert (cluster == clustering.squared_distances(vectors, centroids).argmin(1)).all()
        assert compared < len(vectors) / (4 if shift == 3 else 1)


def test_few_vectors_and_empty_tables(spark):
    assert clustering.cluster(spark.createDataFrame([], SCHEMA)).count() == 0
    two = spark.createDataFrame([(7, [0.5, 0.5], "", 0, 0.0), (7, [0.5, 0.5], "", 0, 0.0), (8, [0.0, 0.0], "", 0, 0.0)], SCHEMA)
    got = clustering.cluster(two, dim=2).collect()
    assert sorted((r.vec_id, r.distance) for r in got) == [(7, 0), (7, 0), (8, 0)]
