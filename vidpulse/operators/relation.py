"""The user-video relation: one row per validly watched (user, video) pair.

Columns: user_id, video_id, last_watched_timestamp, mean_percentage_watched
(mean of the valid percentages / 100), last_liked_timestamp, liked,
last_shared_timestamp, shared.

The build reads the event log once. Watches, likes and shares of a pair are
folded into one conditional aggregate, grouped by (user_id, video_id), so
partial aggregation runs before the shuffle and a hot pair, video or user
never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import payload as P
from vidpulse.functions.dates import ts_lit, utc_date
from vidpulse.operators.events import engagement_rows
from vidpulse.operators.merge import upsert

KEYS = ["user_id", "video_id"]
COLUMNS = [
    "user_id",
    "video_id",
    "last_watched_timestamp",
    "mean_percentage_watched",
    "last_liked_timestamp",
    "liked",
    "last_shared_timestamp",
    "shared",
]


def _engagement_flags(df: DataFrame) -> DataFrame:
    ids = F.col("user_id").isNotNull() & F.col("video_id").isNotNull()
    return df.select(
        "user_id",
        "video_id",
        "timestamp",
        "percentage_watched",
        F.col("valid_watch").alias("_watch"),
        (ids & (F.col("event") == F.lit(P.LIKE_EVENT))).alias("_like"),
        (ids & (F.col("event") == F.lit(P.SHARE_EVENT))).alias("_share"),
    ).where(F.col("_watch") | F.col("_like") | F.col("_share"))


def _pair_aggregates() -> list[Column]:
    ts = F.col("timestamp")
    return [
        F.max(F.when(F.col("_watch"), ts)).alias("last_watched_timestamp"),
        (F.avg(F.when(F.col("_watch"), F.col("percentage_watched"))) / F.lit(100.0)).alias(
            "mean_percentage_watched"
        ),
        F.max(F.when(F.col("_like"), ts)).alias("last_liked_timestamp"),
        F.bool_or(F.col("_like")).alias("liked"),
        F.max(F.when(F.col("_share"), ts)).alias("last_shared_timestamp"),
        F.bool_or(F.col("_share")).alias("shared"),
        F.bool_or(F.col("_watch")).alias("_watched"),
    ]


def relation_from_parsed(parsed: DataFrame) -> DataFrame:
    """The relation from parsed engagement rows (see ``engagement_rows``)."""
    agg = _engagement_flags(parsed).groupBy(*KEYS).agg(*_pair_aggregates()).where(F.col("_watched"))
    return agg.select(*COLUMNS)


def build_relation(events: DataFrame) -> DataFrame:
    """The relation from raw event rows (no time filter).

    A watch is a ``video_duration_watched`` event with a percentage of at
    most 100. Only pairs with a valid watch appear. A like or share counts
    only when both ids are present; ids are exact text and NULL ids form
    their own groups, which are never liked or shared."""
    return relation_from_parsed(engagement_rows(events))


def merge_relation(target: DataFrame, events: DataFrame, cursor: datetime | int | None) -> DataFrame:
    """Folds events newer than ``cursor`` (the target's latest watch) into the
    stored relation.

    The source is the relation of events with timestamp > cursor, so a like
    or share counts only for a pair with a valid watch after the cursor, and
    rows dated at or before it, late arrivals included, are never read. A
    matched pair ORs its flags, while the mean and the three timestamps take
    the source's values, even NULL. Unmatched pairs are inserted; NULL ids
    never match, so such a pair can appear twice."""
    source = build_relation(_after(events, cursor))
    return merge_relation_source(target, source)


def merge_relation_source(target: DataFrame, source: DataFrame, changed_only: bool = False) -> DataFrame:
    """The relation merge for an already built source relation."""
    def overwrite(column):
        return lambda t, s: s(column)

    return upsert(
        target.select(*COLUMNS),
        source.select(*COLUMNS),
        KEYS,
        {
            "mean_percentage_watched": overwrite("mean_percentage_watched"),
            "last_watched_timestamp": overwrite("last_watched_timestamp"),
            "last_liked_timestamp": overwrite("last_liked_timestamp"),
            "last_shared_timestamp": overwrite("last_shared_timestamp"),
            "liked": lambda t, s: t("liked") | s("liked"),
            "shared": lambda t, s: t("shared") | s("shared"),
        },
        changed_only=changed_only,
    )


def _after(events: DataFrame, cursor: datetime | int | None) -> DataFrame:
    if cursor is None:
        return events
    if isinstance(cursor, int):
        bound = F.timestamp_micros(F.lit(cursor))
    else:
        bound = ts_lit(cursor)
    return events.where(F.col("timestamp") > bound)


def replay_relation_by_arrival_day(events: DataFrame) -> DataFrame:
    """The relation the quarter-hourly job would hold after running once per
    UTC arrival day: the first day builds it, every later day merges that
    day's arrivals newer than the relation's latest watch.

    Computed in one pass instead of one job per day:

    1. The cursor before each day is the running maximum of valid-watch
       timestamps over earlier arrival days (one row per day, so the ordered
       window is over a handful of rows).
    2. Each arrival day reads its rows newer than that cursor (all rows on the
       first day) and builds its batch relation, grouped by (pair, day).
    3. A pair with both ids keeps the batch row of its last day for the mean
       and timestamps and ORs the flags over its batches; a pair with a NULL
       id never matches, so each of its batch rows stays.

    Rows dated at or before the cursor when they arrive are lost, and a like
    whose watch arrived on an earlier day is lost; both are the job's
    behaviour."""
    batches = relation_batches_by_arrival_day(events)

    has_ids = F.col("user_id").isNotNull() & F.col("video_id").isNotNull()
    keyed = batches.where(has_ids)
    latest = F.max_by(
        F.struct(
            "last_watched_timestamp",
            "mean_percentage_watched",
            "last_liked_timestamp",
            "last_shared_timestamp",
        ),
        F.col("_arrival_day"),
    )
    folded = keyed.groupBy(*KEYS).agg(
        latest.alias("_last"), F.bool_or("liked").alias("liked"), F.bool_or("shared").alias("shared")
    )
    folded = folded.select(
        *KEYS,
        F.col("_last.last_watched_timestamp").alias("last_watched_timestamp"),
        F.col("_last.mean_percentage_watched").alias("mean_percentage_watched"),
        F.col("_last.last_liked_timestamp").alias("last_liked_timestamp"),
        "liked",
        F.col("_last.last_shared_timestamp").alias("last_shared_timestamp"),
        "shared",
    )
    return folded.unionByName(batches.where(~has_ids).select(*COLUMNS))


def relation_batches_by_arrival_day(events: DataFrame) -> DataFrame:
    """Per UTC arrival day, the relation the incremental job builds from that
    day's rows newer than the relation's cursor at the time (all rows on the
    first day): the relation columns plus ``_arrival_day``.

    The cursor before a day is the running maximum of valid-watch timestamps
    over earlier arrival days, a window over one row per day."""
    parsed = engagement_rows(events).withColumn("_arrival_day", utc_date(F.col("arrived_at")))
    days = parsed.groupBy("_arrival_day").agg(F.max(F.when(F.col("valid_watch"), F.col("timestamp"))).alias("_day_max"))
    ordered = Window.orderBy("_arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    cursors = days.select(
        "_arrival_day",
        F.max("_day_max").over(ordered).alias("_cursor"),
        (F.row_number().over(Window.orderBy("_arrival_day")) == 1).alias("_first"),
    )
    # One row per calendar day, so the log is not shuffled by day.
    read = parsed.join(F.broadcast(cursors), "_arrival_day").where(
        F.col("_first") | F.col("_cursor").isNull() | (F.col("timestamp") > F.col("_cursor"))
    )
    flagged = _engagement_flags_with_day(read)
    return (
        flagged.groupBy(*KEYS, "_arrival_day")
        .agg(*_pair_aggregates())
        .where(F.col("_watched"))
        .select(*COLUMNS, "_arrival_day")
    )


def _engagement_flags_with_day(df: DataFrame) -> DataFrame:
    ids = F.col("user_id").isNotNull() & F.col("video_id").isNotNull()
    return df.select(
        "user_id",
        "video_id",
        "_arrival_day",
        "timestamp",
        "percentage_watched",
        F.col("valid_watch").alias("_watch"),
        (ids & (F.col("event") == F.lit(P.LIKE_EVENT))).alias("_like"),
        (ids & (F.col("event") == F.lit(P.SHARE_EVENT))).alias("_share"),
    ).where(F.col("_watch") | F.col("_like") | F.col("_share"))


def orphan_engagements(events: DataFrame) -> DataFrame:
    """Like and share rows whose (user, video) pair never has a valid watch,
    so the relation ignores them; rows with a NULL id always qualify.

    The watched pairs are deduplicated before the anti join, so the join's
    right side is one row per pair. They grow with the log, but Spark estimates
    parsed rows far too small and would broadcast them, so the join is a merge."""
    watches = events.where(F.col("event") == P.WATCH_EVENT)
    watched = engagement_rows(watches).where(F.col("valid_watch")).select(*KEYS).distinct()
    engaged = engagement_rows(events.where(F.col("event").isin(P.LIKE_EVENT, P.SHARE_EVENT)))
    return engaged.join(watched.hint("merge"), KEYS, "left_anti").select(
        "event", "timestamp", "arrived_at", "user_id", "video_id"
    )


def late_events(events: DataFrame, cursor: int | None, run_time: datetime) -> DataFrame:
    """Rows the incremental merge never reads: arrived at or after
    ``run_time`` but dated at or before the cursor, with lateness = cursor −
    timestamp in whole seconds, rounded down. All event names count."""
    if cursor is None:
        return events.limit(0).select(
            "event", "timestamp", "params", "arrived_at", F.lit(None).cast("bigint").alias("lateness_seconds")
        )
    c = F.timestamp_micros(F.lit(cursor))
    late = events.where((F.col("arrived_at") >= ts_lit(run_time)) & (F.col("timestamp") <= c))
    lateness = F.floor((F.lit(cursor) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000)).cast("bigint")
    return late.select("event", "timestamp", "params", "arrived_at", lateness.alias("lateness_seconds"))
