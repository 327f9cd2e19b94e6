"""Churn scores against what viewers did in the week that followed."""

import json
from datetime import date, datetime, timedelta
from vidpulse.operators.churn import churn_scores
from vidpulse.operators.events import watches

DAY = date(2024, 12, 8)
SCHEMA = "event string, timestamp timestamp, params string, arrived_at timestamp"


def _watch(user, when, arrived=None):
    params = json.dumps({"user_id": user, "video_id": "v", "percentage_watched": 50})
    return ("video_duration_watched", when, params, arrived or when)


def test_only_what_had_arrived_counts(spark):
    # Made-up viewers: "often" watches daily, "once" long ago, "untimed" at no known time.
    start = datetime(2024, 10, 1, 12)
    rows = [_watch("often", start + timedelta(days=d)) for d in range(68)]
    rows += [_watch(f"once{i}", start + timedelta(days=i)) for i in range(20)]
    rows += [_watch("untimed", None, start), _watch(None, start), (None, start, None, start)]
    late = [_watch("once1", datetime(2024, 12, 7), datetime(2024, 12, 8)), _watch("new", datetime(2024, 12, 9))]
    found = {r.user_id: r.churn_probability for r in churn_scores(spark.createDataFrame(rows, SCHEMA), DAY).collect()}
    assert set(found) == {"often", "untimed", *[f"once{i}" for i in range(20)]}
    assert all(0 <= p <= 1 for p in found.values()) and found["often"] < min(found[f"once{i}"] for i in range(20))
    again = {r.user_id: r.churn_probability for r in churn_scores(spark.createDataFrame(rows + late, SCHEMA), DAY).collect()}
    assert again.keys() == found.keys() and all(abs(again[u] - found[u]) < 1e-9 for u in found)


def test_short_logs(spark):
    assert churn_scores(spark.createDataFrame([], SCHEMA), DAY).count() == 0
    rows = [_watch("a", datetime(2024, 12, 7, 5))]
    assert [tuple(r) for r in churn_scores(spark.createDataFrame(rows, SCHEMA), DAY).collect()] == [("a", 0.5)]
