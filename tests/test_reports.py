"""Reports against reference SQL, and sketched figures against exact ones."""

import math
from collections import Counter

import pytest

from compare import diff
from events_fixture import frame, like, minute, share, watch
from vidpulse.operators import attribution, regions, retention, summaries
from vidpulse.session import utc


def test_large_sketches_stay_within_their_error(spark):
    """Made-up watches of one video: more viewers and values than a sketch keeps."""
    rows = [watch(f"u{i % 30_000}", "v", (i * 7919) % 10_007 / 101, i % 20_000) for i in range(60_000)]
    events = frame(spark, rows)
    as_of = utc(2024, 1, 20)
    r = summaries.reach(summaries.daily_viewers(events), as_of).first()
    assert abs(r.reach_total - 30_000) < 1_500 and r.reach_total == r.reach_90d
    d = summaries.depth_profile(summaries.daily_depths(events), as_of, periods=(90,)).first()
    values = [(i * 7919) % 10_007 / 101 for i in range(60_000)]
    for p in summaries.PERCENTILES:
        below = sum(v < d[f"p{p}"] for v in values if v <= 100) / d.watches
        assert abs(below - p / 100) < 0.01


def test_attribution_at_the_edges(spark):
    """Half an hour counts whole, across slots, and NULL ids never match."""
    rows = [watch("u", "v", 10, 0), watch("u", "v", 20, 0), like("u", "v", 30), share("u", "v", 30.001), like("u", "v", 0),
            watch(None, "v", 50, 59), like(None, "v", 59), like("u", "w", 1), share("u", "v", 0), share("u", "v", 0)]
    got = attribution.attributed_engagements(frame(spark, rows)).collect()
    found = Counter((r.timestamp.timestamp(), r.event, r.user_id, r.video_id, r.percentage_watched, r.seconds_after_watch) for r in got)
    at = lambda m: minute(m).timestamp()
    assert found == Counter([
        (at(30), "like_video", "u", "v", 20.0, 1800), (at(30.001), "share_video", "u", "v", None, None),
        (at(0), "like_video", "u", "v", 20.0, 0), (at(59), "like_video", None, "v", None, None),
        (at(1), "like_video", "u", "w", None, None), *[(at(0), "share_video", "u", "v", 20.0, 0)] * 2,
    ])


def test_regions_follow_a_move(spark):
    snapshots = spark.createDataFrame(
        [("u", ("A",), "20240105"), ("u", ("B",), "20240110"), ("u", ("C",), "20240110"), ("u", (None,), "20240120"), ("u", ("Z",), "bad")],
        "user_id string, geo struct<region: string>, last_updated_date string",
    )
    days = spark.sql("SELECT 'u' AS user_id, explode(array(DATE'2024-01-01', DATE'2024-01-05', DATE'2024-01-09', DATE'2024-01-10', "
                     "DATE'2024-01-19', DATE'2024-01-25')) AS day UNION ALL SELECT 'x', DATE'2024-01-01'")
    got = {(r.user_id, r.day.day): r.region for r in regions.regions_on(days, snapshots).collect()}
    assert got == {("u", 1): "A", ("u", 5): "A", ("u", 9): "A", ("u", 10): "C", ("u", 19): "C", ("u", 25): None, ("x", 1): None}


def test_reports_of_an_empty_log(spark):
    events = frame(spark, [])
    assert retention.viewer_retention(events).count() == 0
    assert attribution.attributed_engagements(events).count() == 0
    assert summaries.reach(summaries.daily_viewers(events), utc(2024, 1, 1)).count() == 0
