"""The hand-worked two-batch example: builds over batch 1, merges with both."""

import math

import pytest

from events_fixture import BATCH_1, BATCH_2, frame
from vidpulse.operators import metrics as M
from vidpulse.operators import popularity as POP
from vidpulse.operators import quality as Q
from vidpulse.operators import relation as R
from vidpulse.operators.merge import cursor_micros
from vidpulse.session import utc


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.fixture()
def built(spark):
    b1 = frame(spark, BATCH_1)
    rel = R.build_relation(b1)
    users = M.build_user_metrics(rel)
    videos = M.build_video_stats(rel, users)
    glob = M.build_global_stats(videos)
    return b1, rel, users, videos, glob


def test_relation_build(built):
    _, rel, *_ = built
    rows = by_key(rel, "user_id", "video_id")
    assert set(rows) == {("u1", "v1"), ("u1", "v2"), ("u2", "v1")}
    assert rows[("u1", "v1")]["mean_percentage_watched"] == pytest.approx(0.6)
    assert rows[("u1", "v1")]["liked"] and not rows[("u1", "v1")]["shared"]
    assert rows[("u1", "v2")]["mean_percentage_watched"] == pytest.approx(0.2)
    assert rows[("u2", "v1")]["mean_percentage_watched"] == pytest.approx(1.0)
    assert rows[("u2", "v1")]["shared"] and not rows[("u2", "v1")]["liked"]


def test_user_metrics(built):
    _, _, users, *_ = built
    u = by_key(users, "user_id")
    assert u[("u1",)]["user_like_avg"] == pytest.approx(0.5)
    assert u[("u1",)]["user_like_stddev"] == pytest.approx(0.707107, abs=1e-6)
    assert u[("u1",)]["user_watch_percentage_avg"] == pytest.approx(0.4)
    assert u[("u1",)]["user_watch_percentage_stddev"] == pytest.approx(0.282843, abs=1e-6)
    assert u[("u1",)]["total_watches"] == 2
    assert u[("u2",)]["user_share_avg"] == pytest.approx(1.0)
    assert u[("u2",)]["user_like_stddev"] is None


def test_video_and_global_stats(built):
    _, _, _, videos, glob = built
    v = by_key(videos, "video_id")
    assert (v[("v1",)]["user_normalized_like_perc"], v[("v1",)]["user_normalized_share_perc"]) == pytest.approx((0.25, 0.0))
    assert v[("v1",)]["user_normalized_watch_percentage_perc"] == pytest.approx(0.18)
    assert v[("v1",)]["total_impressions"] == 2
    assert v[("v2",)]["user_normalized_watch_percentage_perc"] == pytest.approx(0.12)
    g = glob.collect()[0]
    assert g["global_avg_user_normalized_likes"] == pytest.approx(0.125)
    assert g["global_stddev_user_normalized_likes"] == pytest.approx(0.176777, abs=1e-6)
    assert g["global_stddev_user_normalized_watch_percentage"] == pytest.approx(0.042426, abs=1e-6)
    assert g["total_impressions"] == 3


def test_quality_scores(built):
    _, _, _, videos, glob = built
    q = by_key(Q.build_quality(videos, glob), "video_id")
    assert q[("v1",)]["normalized_like_perc"] == pytest.approx(0.707107, abs=1e-6)
    assert q[("v1",)]["normalized_share_perc"] == pytest.approx(0.0)
    assert q[("v1",)]["ds_quality_score"] == pytest.approx(14513.1924, abs=1e-3)
    assert q[("v2",)]["ds_quality_score"] == pytest.approx(14286.9187, abs=1e-3)


def test_popularity_ranks_disagreement(built):
    _, rel, *_ = built
    rows = POP.global_popularity(rel, utc(2024, 1, 2), 7, shifted=True).collect()
    assert len(rows) == 2
    for r in rows:
        assert r["global_popularity_score"] == pytest.approx(1.000000001, abs=1e-12)


def test_relation_merge_and_user_metrics_merge(spark, built):
    b1, rel, users, *_ = built
    both = frame(spark, BATCH_1 + BATCH_2)
    merged = R.merge_relation(rel, both, cursor_micros(rel, "last_watched_timestamp"))
    rows = by_key(merged, "user_id", "video_id")
    assert ("u3", "v1") not in rows
    assert rows[("u1", "v1")]["mean_percentage_watched"] == pytest.approx(0.1)
    assert rows[("u1", "v1")]["liked"] and rows[("u1", "v1")]["last_liked_timestamp"] is None
    assert not rows[("u1", "v2")]["liked"]
    assert rows[("u2", "v2")]["liked"] and rows[("u2", "v2")]["mean_percentage_watched"] == pytest.approx(0.5)

    cursor = cursor_micros(users, "last_update_timestamp")
    from vidpulse.operators.merge import newer_than

    source = M.build_user_metrics(newer_than(merged, "last_watched_timestamp", cursor))
    u = by_key(M.merge_user_metrics(users, source), "user_id")
    assert u[("u1",)]["total_watches"] == 3
    assert u[("u1",)]["total_likes"] == 2
    assert u[("u1",)]["user_like_avg"] == pytest.approx(2 / 3)
    assert u[("u1",)]["user_watch_percentage_avg"] == pytest.approx(0.3)
    assert u[("u1",)]["user_like_stddev"] is None
    assert u[("u1",)]["user_normalized_like_avg"] == pytest.approx(0.25)


def test_pooled_statistics_equal_direct_ones(spark):
    """A weighted mean and a pooled deviation of two parts equal the direct
    statistics of the whole."""
    from pyspark.sql import functions as F

    from vidpulse.functions import stats as S

    a, b = [0.1, 0.5, 0.9, 0.3], [0.2, 0.8, 0.4]
    df = spark.createDataFrame([(x, 0) for x in a] + [(x, 1) for x in b], "x double, part int")
    parts = {r["part"]: r for r in df.groupBy("part").agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s"), F.count("x").alias("n")).collect()}
    p, q = parts[0], parts[1]
    row = spark.range(1).select(
        S.weighted_mean(F.lit(p["m"]), F.lit(p["n"]), F.lit(q["m"]), F.lit(q["n"])).alias("m"),
        S.pooled_stddev(F.lit(p["m"]), F.lit(p["s"]), F.lit(p["n"]), F.lit(q["m"]), F.lit(q["s"]), F.lit(q["n"])).alias("s"),
    ).collect()[0]
    allx = a + b
    mean = sum(allx) / len(allx)
    sd = math.sqrt(sum((x - mean) ** 2 for x in allx) / (len(allx) - 1))
    assert row["m"] == pytest.approx(mean)
    assert row["s"] == pytest.approx(sd)
