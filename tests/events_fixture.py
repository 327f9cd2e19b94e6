"""Small made-up event logs for hand-checked cases."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from vidpulse.sources import schemas

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def minute(m: float) -> datetime:
    return BASE + timedelta(minutes=m)


def watch(user, video, pct, m, arrived=None):
    return ("video_duration_watched", minute(m), json.dumps({"user_id": user, "video_id": video, "percentage_watched": pct}), minute(arrived if arrived is not None else m))


def like(user, video, m, arrived=None):
    return ("like_video", minute(m), json.dumps({"user_id": user, "video_id": video}), minute(arrived if arrived is not None else m))


def share(user, video, m, arrived=None):
    return ("share_video", minute(m), json.dumps({"user_id": user, "video_id": video}), minute(arrived if arrived is not None else m))


# The worked example: two batches of made-up events (times in minutes).
BATCH_1 = [
    watch("u1", "v1", 80, 1),
    watch("u1", "v1", 40, 2),
    like("u1", "v1", 3),
    watch("u1", "v2", 20, 4),
    watch("u2", "v1", 100, 5),
    share("u2", "v1", 6),
    watch("u2", "v2", 150, 7),
    like("u2", "v2", 8),
]
BATCH_2 = [
    watch("u3", "v1", 50, 4, arrived=20),
    watch("u1", "v1", 10, 10),
    like("u1", "v2", 11),
    watch("u2", "v2", 50, 12),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.APP_EVENTS)
