"""Similar videos against a comparison of every pair."""

import numpy as np
import pytest

from vidpulse.operators import similarity

SCHEMA = "uri string, post_id string, embedding array<double>"


def _index(kind, n=400, dim=12):
    """Made-up embeddings: grouped around a few directions, or without structure."""
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(8, dim))
    rows = []
    for i in range(n):
        v = middles[i % 8] + 0.05 * rng.normal(size=dim) if kind == "grouped" else rng.normal(size=dim)
        rows += [(f"v{i:04}", "p", v.tolist())] * (1 + i % 2)
        if i % 5 == 0:
            rows.append((f"v{i:04}", "p", (v + 0.02 * rng.normal(size=dim)).tolist()))
    rows += [(f"copy{i}", "p", rows[0][2]) for i in range(30)]
    odd = [("huge", [1e200] * dim), ("zero", [0.0] * dim), (None, [1.0] * dim), ("nan", [float("nan")] * dim), ("null", [None] * dim)]
    return rows + [(u, "p", v) for u, v in odd]


def _true_similarities(rows):
    vectors = {}
    for uri, _, v in rows:
        if uri is not None and all(x is not None and np.isfinite(x) for x in v):
            vectors.setdefault(uri, []).append(np.array(v) / max(1.0, np.abs(v).max()) if uri == "huge" else np.array(v))
    means = {u: np.mean(v, 0) for u, v in vectors.items() if np.abs(np.mean(v, 0)).max() > 0}
    names = sorted(means)
    unit = np.array([means[u] / np.linalg.norm(means[u]) for u in names])
    return names, unit @ unit.T


@pytest.mark.parametrize("kind,tile", [("grouped", 40), ("plain", 60), ("plain", 4096)])
def test_every_rank_is_as_good_as_the_true_one(spark, kind, tile):
    rows = _index(kind)
    names, true = _true_similarities(rows)
    place = {u: i for i, u in enumerate(names)}
    found = {}
    for r in similarity.similar_videos(spark.createDataFrame(rows, SCHEMA).repartition(3), tile=tile).collect():
        found.setdefault(r.uri, {})[r["rank"]] = r
    assert set(found) == set(names)
    for uri, ranks in found.items():
        i = place[uri]
        best = np.sort(np.delete(true[i], i))[::-1]
        assert sorted(ranks) == list(range(1, 11))
        others = {r.similar_uri for r in ranks.values()}
        assert len(others) == 10 and uri not in others
        for rank, r in ranks.items():
            assert abs(r.similarity - true[i, place[r.similar_uri]]) < 1e-6
            assert r.similarity >= best[rank - 1] - 0.006


def test_far_tiles_never_meet(spark):
    """Groups apart from each other are compared within themselves only."""
    videos = similarity.video_directions(spark.createDataFrame(_index("grouped")[:-5], SCHEMA))
    pivots = np.array([r.direction for r in videos.where("uri IN ('v0001', 'v0002', 'v0003', 'v0004')").collect()], np.float32)
    tiles = similarity._tiled(videos, pivots, 4096).groupBy("tile", "pivot").agg({"angle": "max"}).toDF("tile", "pivot", "radius")
    tight = tiles.selectExpr("tile", "pivot", "0.1D AS radius", "0.9D AS floor")
    loose = tiles.selectExpr("tile", "pivot", "0.1D AS radius", "-2D AS floor")
    assert similarity._meetings(tight, pivots, 0.005).count() == 0
    assert similarity._meetings(loose, pivots, 0.005).count() == 12


def test_meetings_shuffle_no_vectors(spark):
    """Tiles that meet are read from their files; only the neighbours found move on."""
    vectors = [[1.0, 0.5], [1.0, 1.0], [1.0, 2.0]]
    rows = [(str(i), 0, 1.0, 1, [f"v{i}"], bytearray(np.float32(v).tobytes())) for i, v in enumerate(vectors)]
    meetings = spark.createDataFrame([("0", "1"), ("0", "2"), ("2", "0")], "tile string, other string")
    found = similarity._across(spark.createDataFrame(rows, similarity._PACKED), meetings, 1)
    best = {r.uri: r.similar_uri for r in sorted(found.collect(), key=lambda r: r.similarity)}
    assert best == {"v0": "v2", "v2": "v0"}

    whole = similarity.similar_videos(spark.createDataFrame(_index("plain"), SCHEMA), tile=60)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert "CartesianProduct" in plan and shuffled and all("hashpartitioning(uri#" in s or "hashpartitioning(tile#" in s for s in shuffled)
    assert "CoGroup" not in plan


def test_few_videos(spark):
    assert similarity.similar_videos(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([("a", "p", [1.0, 0.0])], SCHEMA)
    assert similarity.similar_videos(one).count() == 0
    three = spark.createDataFrame([("a", "p", [1.0, 0.0]), ("b", "p", [2.0, 0.0]), ("c", "p", [0.0, 1.0])], SCHEMA)
    got = {(r.uri, r["rank"]): (r.similar_uri, round(r.similarity, 9)) for r in similarity.similar_videos(three).collect()}
    assert len(got) == 6 and got["a", 1] == ("b", 1.0) and got["a", 2] == ("c", 0.0)
