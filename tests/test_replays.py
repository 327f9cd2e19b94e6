"""One-pass replays equal running the real merge once per day."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from conftest import data_dir
from events_fixture import frame, like, share, watch
from vidpulse.functions.dates import ts_lit, utc_date
from vidpulse.operators import events as EV
from vidpulse.operators import relation as R
from vidpulse.operators.merge import cursor_micros
from vidpulse.sources import tables as TB

DAY = 24 * 60


def made_up_log(spark):
    """Made-up events over four arrival days, with late rows, NULL ids,
    rewatches and a like arriving a day before its watch."""
    rows = [
        watch("a", "v1", 50, 10),
        watch("a", "v1", 70, 20),
        like("a", "v1", 30),
        watch("b", "v1", 90, 40),
        like("b", "v2", DAY + 5),
        watch("b", "v2", 60, DAY + 10),
        watch("a", "v1", 20, DAY + 20),
        share("a", "v1", DAY + 25),
        watch("c", "v3", 40, 50, arrived=DAY + 30),
        watch(None, "v1", 30, DAY + 40),
        watch(None, "v1", 35, 2 * DAY + 40),
        like("a", "v1", 2 * DAY + 10),
        watch("b", "v2", 10, 2 * DAY + 50),
        watch("c", "v3", 80, 3 * DAY + 5),
        like("c", "v3", 3 * DAY + 6),
        watch("d", None, 20, 3 * DAY + 7),
        watch("d", None, 25, 3 * DAY + 8),
    ]
    return frame(spark, rows)


def loop_relation(events):
    days = sorted(r["d"] for r in events.select(utc_date(F.col("arrived_at")).alias("d")).distinct().collect())
    rel = None
    for d in days:
        start = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
        batch = events.where((F.col("arrived_at") >= ts_lit(start)) & (F.col("arrived_at") < ts_lit(start + timedelta(days=1))))
        if rel is None:
            rel = R.build_relation(batch)
        else:
            rel = R.merge_relation(rel, batch, cursor_micros(rel, "last_watched_timestamp"))
        rel = rel.checkpoint(eager=True)
    return rel


def test_relation_replay_equals_daily_merges(spark):
    events = made_up_log(spark)
    expected = spark_rows(loop_relation(events))
    got = spark_rows(R.replay_relation_by_arrival_day(events))
    assert diff(got, expected) is None


def test_relation_replay_on_real_log_sample(spark):
    events = TB.read_app_events(spark, f"{data_dir()}/sf0.001/app_events.parquet")
    events = events.where(F.col("arrived_at") >= ts_lit(datetime(2024, 11, 25, tzinfo=timezone.utc)))
    expected = spark_rows(loop_relation(events))
    got = spark_rows(R.replay_relation_by_arrival_day(events))
    problem = diff(got, expected)
    assert problem is None, problem


def test_counts_replay_equals_nightly_merges(spark):
    events = TB.read_app_events(spark, f"{data_dir()}/sf0.001/app_events.parquet")
    first, last = date(2024, 11, 20), date(2024, 12, 14)
    table = spark.createDataFrame([], "event_date date, event_name string, event_count bigint")
    d = first
    while d <= last:
        run = datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + timedelta(days=1)
        arrived = events.where(F.col("arrived_at") < ts_lit(run))
        table = EV.merge_day_counts(table, arrived, run).checkpoint(eager=True)
        d += timedelta(days=1)
    got = spark_rows(EV.replay_day_counts(events, first, last))
    problem = diff(got, spark_rows(table))
    assert problem is None, problem


def loop_quality(spark, events, folder):
    from vidpulse.plans import engagement as ENG
    from vidpulse.plans import replay as RP
    from vidpulse.sources import store

    RP.replay_engagement_by_arrival_day(spark, events, folder)
    return store.read_table(spark, ENG.table_in(folder, ENG.QUALITY))


@pytest.mark.parametrize("source", ["made_up", "no_watch_first", "sample"])
def test_engagement_replay_equals_daily_cycles(spark, folder, source):
    from vidpulse.operators.replay import replay_engagement_quality

    if source == "made_up":
        events = made_up_log(spark)
    elif source == "no_watch_first":  # a day with a like alone before the rest
        events = made_up_log(spark).union(frame(spark, [like("a", "v1", -DAY)]))
    else:
        events = TB.read_app_events(spark, f"{data_dir()}/odd/app_events.parquet")
        events = events.where(F.col("arrived_at") >= ts_lit(datetime(2024, 12, 9, tzinfo=timezone.utc)))
    expected = spark_rows(loop_quality(spark, events, folder))
    got = spark_rows(replay_engagement_quality(events))
    problem = diff(got, expected)
    assert problem is None, problem
