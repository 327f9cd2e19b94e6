"""Replays of the incremental engagement jobs over the log's arrival days.

A replay shows what the scheduled tables would hold had the jobs run once
per day over what had arrived that day, drift included. The one-pass forms
(``operators.relation.replay_relation_by_arrival_day`` and
``operators.replay.replay_engagement_quality``) are what jobs use; the loop
here runs the real refresh jobs once per arrival day, one full cycle per
day, and is the definition those forms are checked against.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.dates import ts_lit, utc_date
from vidpulse.plans import engagement as ENG


def arrival_days(events: DataFrame) -> list[date]:
    """The distinct UTC arrival days, in order: one value per calendar day."""
    rows = events.select(utc_date(F.col("arrived_at")).alias("d")).where(F.col("d").isNotNull()).distinct()
    return sorted(r["d"] for r in rows.collect())


def arrived_on(events: DataFrame, day: date) -> DataFrame:
    """Rows that arrived on ``day`` (UTC), as a range the scan can skip by."""
    start = datetime(day.year, day.month, day.day)
    end = start + timedelta(days=1)
    return events.where((F.col("arrived_at") >= ts_lit(start)) & (F.col("arrived_at") < ts_lit(end)))


def replay_engagement_by_arrival_day(spark: SparkSession, events: DataFrame, folder: str) -> None:
    """Builds the five tables from the first arrival day, then runs one
    incremental cycle per later day over that day's arrivals."""
    for i, day in enumerate(arrival_days(events)):
        batch = arrived_on(events, day)
        if i == 0:
            ENG.rebuild_chain(spark, batch, folder)
        else:
            ENG.refresh_chain(spark, batch, folder)
