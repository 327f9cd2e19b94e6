"""Regional popularity, the daily popularity tables and merged user profiles,
each against a plain calculation over made-up rows."""

import json
import math
from datetime import datetime, timezone
from statistics import mean, stdev

import pytest
from vidpulse.sources import schemas
from vidpulse.sources import tables as TB

# user, video, percentage watched, liked, December day of the watch
WATCHES = [
    ("a", "v1", 80, True, 14), ("b", "v1", 40, False, 13), ("c", "v1", 20, False, 12), ("a", "v2", 10, False, 14), ("b", "v2", 90, True, 10),
    ("c", "v3", 60, True, 9), ("d", "v3", 70, False, 14), ("e", "v1", 30, True, 14), ("x", "v2", 55, False, 14), ("a", "v3", 50, False, 1),
    ("d", "v1", 15, True, 11), (None, "v3", 45, False, 13), ("c", "v4", 35, False, 14),
]
# user, region, date updated
PROFILES = [
    ("a", "Old", "20241101"), ("a", "North", "20241210"), ("b", "North", "20241001"), ("c", "South", "20241214"), ("d", "South", "20241205"),
    ("e", None, "20241213"), ("a", "Older", "20240901"), ("b", "Bad date", "2024-12-14"), ("f", "South", "20241203"), ("c", "South", "20241120"),
]


@pytest.fixture()
def source(spark, folder):
    at = lambda day: datetime(2024, 12, day, 12, tzinfo=timezone.utc)
    events = []
    for user, video, pct, liked, day in WATCHES:
        ids = {"user_id": user, "video_id": video}
        events.append(("video_duration_watched", at(day), json.dumps(ids | {"percentage_watched": pct}), at(day)))
        if liked:
            events.append(("like_video", at(day), json.dumps(ids), at(day)))
    spark.createDataFrame(events, schemas.APP_EVENTS).write.parquet(f"{folder}/app_events.parquet")
    rows = [
        {"user_id": u, "geo": {"region": region}, "occurrence_date": day, "last_updated_date": day} for u, region, day in PROFILES
    ]
    # One shard for each day, as the profiles are delivered.
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schemas.USER_SNAPSHOTS).coalesce(1).write.mode("append").parquet(f"{folder}/user_snapshots.parquet")
        spark.createDataFrame([r], schemas.USER_SNAPSHOTS).coalesce(1).write.parquet(f"{folder}/shards/day_{i:02d}")
    return folder


def _regional(days):
    """(region, video) -> z-scores and score, by the definition."""
    region_of = {"a": "North", "b": "North", "c": "South", "d": "South", "e": None}
    groups = {}
    for user, video, pct, liked, day in WATCHES:
        if day + 0.5 >= 15 - days:
            groups.setdefault((region_of.get(user), video), []).append((float(liked), pct / 100))
    values = {k: [mean(x) for x in zip(*v)] for k, v in groups.items()}
    out = {}
    for (region, video), own in values.items():
        z = []
        for i in (0, 1):
            column = [v[i] for (r, _), v in values.items() if r == region]
            spread = stdev(column) if len(column) > 1 else 0
            z.append((own[i] - mean(column)) / (spread or 100))
        low = min(z)
        out[region, video] = (*z, 2 / sum(1 / (x - low + 1 + 1e-9) for x in z))
    return out


def test_snapshot_shards_read_as_one_table(spark, source):
    rows = TB.read_user_snapshots(spark, f"{source}/shards/day_0[0-4]", f"{source}/shards/day_09")
    assert sorted((r.user_id, r.geo.region) for r in rows.collect()) == sorted((u, x) for u, x, _ in PROFILES[:5] + PROFILES[9:])
