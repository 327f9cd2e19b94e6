"""The raw event log: typed parsing, quarantine and daily event counts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import payload as P
from vidpulse.functions.dates import ts_lit, utc_date
from vidpulse.operators.merge import replace_rows
from vidpulse.session import as_utc
from vidpulse.sources import schemas

PARSED_COLUMNS = [
    "event",
    "timestamp",
    "arrived_at",
    "user_id",
    "video_id",
    "percentage_watched",
    "valid_watch",
]
COUNT_COLUMNS = ["event_date", "event_name", "event_count"]
# Number of most recent dates with events that the backfill keeps.
BACKFILL_DAYS = 100


def with_payload(events: DataFrame, feed: bool = False) -> DataFrame:
    """Adds the typed payload fields and the payload checks to each event row.

    Adds ``user_id``, ``video_id``, ``percentage_watched``, ``valid_watch``
    and helper flags ``_object_ok``, ``_user_is_text`` and ``_video_is_text``;
    with ``feed`` also ``feed_type``.
    The JSON text is parsed once per row: the parsed payload comes out of a
    generator, so later filters on its fields can't repeat the parse."""
    items = schemas.FEED_PAYLOAD_ITEMS if feed else schemas.PAYLOAD_ITEMS
    df = events.select("*", F.explode(F.array(P.parse_payload("params", items))).alias("_parsed"))
    payload = P.payload_of(F.col("_parsed"))
    params, uid, vid = F.col("params"), payload["user_id"], payload["video_id"]
    df = df.select(
        *events.columns,
        payload.isNotNull().alias("_object_ok"),
        P.scalar_text(uid, params, "user_id").alias("user_id"),
        P.scalar_text(vid, params, "video_id").alias("video_id"),
        P.percentage_value(payload["percentage_watched"]).alias("percentage_watched"),
        P.is_json_string(uid).alias("_user_is_text"),
        P.is_json_string(vid).alias("_video_is_text"),
        *([P.scalar_text(payload["feed_type"], params, "feed_type").alias("feed_type")] if feed else []),
    )
    return df.withColumn("valid_watch", P.valid_watch(F.col("event"), F.col("percentage_watched")))


def parse_event_log(events: DataFrame) -> DataFrame:
    """One row per event row (repeats kept) with its typed payload fields and
    whether it is a valid watch."""
    return with_payload(events).select(*PARSED_COLUMNS)


def engagement_rows(events: DataFrame, feed: bool = False) -> DataFrame:
    """Parsed rows of the three engagement events only.

    The event-name filter runs before the JSON parse and reaches the Parquet
    scan, so other events are never parsed."""
    return with_payload(events.where(F.col("event").isin(*P.ENGAGEMENT_EVENTS)), feed)


def watches(events: DataFrame, *known: str) -> DataFrame:
    """Valid watches whose ``timestamp`` and ``known`` columns aren't NULL, with
    their UTC date as ``day``. Only watch events are parsed."""
    rows = with_payload(events.where(F.col("event") == F.lit(P.WATCH_EVENT))).where("valid_watch")
    return rows.dropna(subset=["timestamp", *known]).select(
        "user_id", "video_id", "timestamp", "percentage_watched", utc_date(F.col("timestamp")).alias("day")
    )


def quarantine_reason(df: DataFrame) -> F.Column:
    """The first fault that makes an event row unusable, or NULL.

    'payload' when params is NULL or not a JSON object; 'user_id' when the
    user id is not a JSON string; 'video_id' for an engagement event whose
    video id is not a JSON string; 'percentage' for a watch whose percentage
    is missing, non-numeric or above 100. Odd case or white space in ids is
    not a fault."""
    event = F.col("event")
    pct = F.col("percentage_watched")
    return (
        F.when(~F.col("_object_ok"), F.lit("payload"))
        .when(~F.col("_user_is_text"), F.lit("user_id"))
        .when(event.isin(*P.ENGAGEMENT_EVENTS) & ~F.col("_video_is_text"), F.lit("video_id"))
        .when(
            (event == F.lit(P.WATCH_EVENT)) & (pct.isNull() | (pct > F.lit(P.MAX_VALID_PERCENTAGE))),
            F.lit("percentage"),
        )
    )


def quarantine_events(events: DataFrame) -> DataFrame:
    """Event rows the engagement jobs cannot use, with one reason each."""
    df = with_payload(events)
    return (
        df.withColumn("reason", quarantine_reason(df))
        .where(F.col("reason").isNotNull())
        .select("event", "timestamp", "params", "arrived_at", "reason")
    )


def count_events(events: DataFrame) -> DataFrame:
    """Rows per UTC date of the timestamp and exact event name; NULL dates and
    NULL names form their own groups, and repeated rows count again."""
    return (
        events.select(utc_date(F.col("timestamp")).alias("event_date"), F.col("event").alias("event_name"))
        .groupBy("event_date", "event_name")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def backfill_counts(events: DataFrame, n_days: int = BACKFILL_DAYS) -> DataFrame:
    """Counts per day and name over the ``n_days`` latest dates that have
    events, ordered by date descending, then name.

    Counting happens first, so the date selection works on the small counted
    table; the kept dates are at most ``n_days`` rows, which bounds the
    broadcast."""
    counts = count_events(events.where(F.col("timestamp").isNotNull()))
    latest = (
        counts.select("event_date").distinct().orderBy(F.col("event_date").desc()).limit(n_days)
    )
    return (
        counts.join(F.broadcast(latest), "event_date", "left_semi")
        .orderBy(F.col("event_date").desc(), F.col("event_name").asc())
        .select(*COUNT_COLUMNS)
    )


def day_counts(events: DataFrame, day: date) -> DataFrame:
    """Counts of the rows whose timestamp falls on ``day`` (UTC). The day is
    a timestamp range, so the filter reaches the Parquet scan."""
    start = datetime(day.year, day.month, day.day)
    end = start + timedelta(days=1)
    one_day = events.where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))
    return count_events(one_day)


def merge_day_counts(target: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Recounts the day before ``as_of`` and upserts it: a matched count is
    replaced, not added, and every other stored row stays, so late rows for
    earlier days are not recounted. A NULL name never matches, so the day's
    NULL-name count can appear twice."""
    a = as_utc(as_of)
    yesterday = (a - timedelta(days=1)).date()
    source = day_counts(events, yesterday)
    return replace_rows(target.select(*COUNT_COLUMNS), source.select(*COUNT_COLUMNS), ["event_date", "event_name"])


def replay_day_counts(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """The counts table that the nightly merge would hold after running at
    midnight after each day from ``first_day`` to ``last_day``, starting empty.

    Each nightly run counts its day's rows that have arrived by then and
    inserts them; no later run touches that day again. So the replay is one
    aggregate: a row counts when its date lies in the range and it arrived
    before the midnight that follows its date."""
    start = datetime(first_day.year, first_day.month, first_day.day)
    end = datetime(last_day.year, last_day.month, last_day.day) + timedelta(days=1)
    kept = events.where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))
    return count_events(kept.where(_arrived_before_next_utc_midnight()))


def _arrived_before_next_utc_midnight() -> F.Column:
    micros_per_day = 86_400_000_000
    day_index = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(micros_per_day))
    next_midnight = F.timestamp_micros(((day_index + 1) * F.lit(micros_per_day)).cast("long"))
    return F.col("arrived_at") < next_midnight
