"""Sessions, drift, published scores and feed candidates, against plain
calculations over the small input tables and made-up rows."""

from collections import defaultdict

import pytest
from events_fixture import frame, watch
from vidpulse.operators import audience as A
from vidpulse.operators.events import parse_event_log


def test_sessions_split_after_thirty_minutes(spark):
    rows = [watch("u", "v", 50, m) for m in (0, 30, 60.01, 90.02, 200)] + [watch("u", None, 10, 0), watch("U", "v", 10, 5), watch(None, "v", 10, 5), watch("u", "v", 101, 100)]
    got = sorted((r.user_id, r.session_seconds, r.watches, r.videos_watched, r.mean_percentage_watched) for r in A.viewing_sessions(frame(spark, rows)).collect())
    assert got == [("U", 0, 1, 1, 0.1), ("u", 0, 1, 1, 0.5), ("u", 0, 1, 1, 0.5), ("u", 0, 1, 1, 0.5), ("u", 1800, 3, 1, pytest.approx(11 / 30))]


def test_a_busy_account_meets_only_as_parts_of_days(spark):
    # Made-up watches: one every ten minutes for three days, and one later.
    rows = [watch("u", f"v{m % 7}", 50, m) for m in range(0, 3 * 1440, 10)] + [watch("u", "v", 10, 3 * 1440 + 21)]
    sessions = A.viewing_sessions(frame(spark, rows))
    assert [(r.session_seconds, r.watches, r.videos_watched) for r in sessions.where("watches > 1").collect()] == [(4310 * 60, 432, 7)]
    assert sessions.count() == 2
    assert spark.read.parquet(*sessions.inputFiles()).count() <= 6


def test_feed_holds_the_best_unwatched_videos(spark):
    # Made-up scores, with ties, and users who watched much, little and nothing.
    scores = [(f"v{i:02d}", [0.9, 0.50001, 0.50002, None][i % 4] if i % 5 else i / 40) for i in range(40)] + [(None, 2.0)]
    watched = [("a", f"v{i:02d}") for i in range(40)] + [("b", "v04"), ("b", "v04"), ("c", None), (None, "v04"), ("d", "v39")]
    users = [("a",), ("b",), ("b",), ("c",), ("n",), (None,)]
    got = defaultdict(list)
    for r in A.feed_candidates(
        spark.createDataFrame(scores, "video_id string, ds_quality_score double"),
        spark.createDataFrame(watched, "user_id string, video_id string"),
        spark.createDataFrame(users, "user_id string"),
        k=5,
    ).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r.rank, r.video_id, r.quality_score))
    order = sorted((-round(s, 4), v) for v, s in scores if v and s is not None)
    for user in ("a", "b", "c", "n"):
        free = [(v, -s) for s, v in order if (user, v) not in watched][:5]
        assert got[user] == [(i + 1, v, s) for i, (v, s) in enumerate(free)]
    assert set(got) == {"a", "b", "c", "n"} and not got["a"]


def test_drift_is_stored_minus_rebuilt(spark):
    schema = "video_id string, like_percentage_un double, share_percentage_un double, watch_percentage_un double, total_impressions long, ds_quality_score double"
    stored = spark.createDataFrame([("v", 0.5, 0.1, None, 9, 1.5), (None, 0.0, 0.0, 0.0, 1, 0.0)], schema)
    rebuilt = spark.createDataFrame([("v", 0.25, 0.1, 0.3, 6, 1.0), ("w", 0.1, 0.1, 0.1, 2, 0.1), (None, 0.0, 0.0, 0.0, 1, 0.0)], schema)
    rows = {r.video_id: tuple(r)[1:] for r in A.quality_drift(stored, rebuilt).collect()}
    assert rows == {"v": (9, 6, 3, 1.5, 1.0, 0.5, 0.25, 0.0, None), "w": (None, 2, None, None, 0.1, None, None, None, None)}
