"""Payload parsing: strict JSON, ids as written, and one parse per row."""

import pytest
from vidpulse.operators.events import parse_event_log, quarantine_events
from vidpulse.operators.relation import build_relation
from vidpulse.sources import schemas

# Made-up payloads: text, user id as read, percentage as read.
PAYLOADS = [
    ('{"user_id":"u","video_id":"v","percentage_watched":85.5}', "u", 85.5),
    (' {"user_id":"é \\"q\\"","percentage_watched":"85"} ', 'é "q"', 85.0),
    ('{"user_id":1.50,"percentage_watched":1e1}', "1.50", 10.0),
    ('{"x":{"user_id":7},"user_id":100.0}', "100.0", None),
    ('{"user_id":1e3}', "1e3", None),
    ('{"user_id":12345678901234567890123}', "12345678901234567890123", None),
    ('{"user_id":true,"percentage_watched":"1e1"}', "true", None),
    ('{"user_id":"{}","percentage_watched":"85\\n"}', "{}", None),
    ('{"user_id":{"id":"u"},"percentage_watched":"n/a"}', None, None),
    ('{"user_id":[1],"percentage_watched":null}', None, None),
    ("{'user_id':'u'}", None, None),
    ('{"user_id":"u"} x', None, None),
    ('{"user_id":"u"}}', None, None),
    ('{"user_id":"u"} {"user_id":"u"}', None, None),
    ('{"user_id":"u"},{"user_id":"u"}', None, None),
    ('{"user_id":"u"}]', None, None),
    ('{"user_id":"u","percentage_watched":NaN}', None, None),
    ('{"user_id":"u"', None, None),
    ('[{"user_id":"u"}]', None, None),
    ('"u"', None, None),
    ("null", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture()
def events(spark):
    rows = [("video_duration_watched", None, p, None) for p, _, _ in PAYLOADS]
    return spark.createDataFrame(rows, schemas.APP_EVENTS)


def test_fields_follow_strict_json(events):
    got = [(r.user_id, r.percentage_watched) for r in parse_event_log(events).collect()]
    assert got == [(u, p) for _, u, p in PAYLOADS]


def test_malformed_payloads_are_set_aside_as_such(events):
    reasons = {r.params: r.reason for r in quarantine_events(events).collect()}
    assert {p for p, r in reasons.items() if r == "payload"} == {p for p, _, _ in PAYLOADS[10:]}


def test_json_is_parsed_once_per_row(spark, events, folder):
    events.write.parquet(f"{folder}/e")
    stored = spark.read.schema(schemas.APP_EVENTS).parquet(f"{folder}/e")
    for df in (build_relation(stored), quarantine_events(stored)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
