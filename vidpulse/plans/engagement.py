"""The engagement chain as jobs over a table folder.

Five tables live under one folder and depend on each other in this order:

    relation -> user metrics -> video statistics -> global statistics -> quality

Each table has a refresh job: build it when the folder has no version of it,
otherwise merge into it what is newer than its own cursor. A merge writes only the
rows that it changes, so a small delta makes a small write. Every write
replaces the table atomically (see ``sources.store``), so a job stopped
midway leaves each table either fully updated or as it was, and rerunning
the stopped steps completes the cycle with the same result.

Merge deltas are written to the shared working folder first. They are read more
than once, and only a written table has a size that the planner knows: a small
delta is then broadcast from the start, and the stored table is scanned without
a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import metrics as M
from vidpulse.operators import quality as Q
from vidpulse.operators import relation as R
from vidpulse.operators.merge import cursor_micros, newer_than
from vidpulse.sources.store import merge_rows, read_table, replace_table, table_exists, written

RELATION = "user_video_relation"
USER_METRICS = "user_video_metrics"
VIDEO_STATS = "video_statistics"
GLOBAL_STATS = "global_video_stats"
QUALITY = "video_statistics_normalized"
CHAIN = (RELATION, USER_METRICS, VIDEO_STATS, GLOBAL_STATS, QUALITY)


def table_in(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


# ----------------------------------------------------------------- refresh steps


def refresh_relation(spark: SparkSession, events: DataFrame, folder: str) -> bool:
    """Builds or merges the relation; returns True when it merged."""
    path = table_in(folder, RELATION)
    if not table_exists(spark, path):
        replace_table(R.build_relation(events), path)
        return False
    target = read_table(spark, path)
    cursor = cursor_micros(target, "last_watched_timestamp")
    source = written(R.build_relation(newer_than(events, "timestamp", cursor)), "relation-delta")
    merge_rows(R.merge_relation_source(target, source, changed_only=True), path, R.KEYS)
    return True


def refresh_user_metrics(spark: SparkSession, folder: str) -> bool:
    path = table_in(folder, USER_METRICS)
    relation = read_table(spark, table_in(folder, RELATION))
    if not table_exists(spark, path):
        replace_table(M.build_user_metrics(relation), path)
        return False
    target = read_table(spark, path)
    cursor = cursor_micros(target, "last_update_timestamp")
    source = written(M.build_user_metrics(newer_than(relation, "last_watched_timestamp", cursor)), "metrics-delta")
    merge_rows(M.merge_user_metrics(target, source, changed_only=True), path, ["user_id"])
    return True


def refresh_video_stats(spark: SparkSession, folder: str) -> bool:
    path = table_in(folder, VIDEO_STATS)
    relation = read_table(spark, table_in(folder, RELATION))
    users = read_table(spark, table_in(folder, USER_METRICS))
    if not table_exists(spark, path):
        replace_table(M.build_video_stats(relation, users), path)
        return False
    target = read_table(spark, path)
    cursor = cursor_micros(target, "last_update_timestamp")
    newer = written(newer_than(relation, "last_watched_timestamp", cursor), "watched-delta")
    viewers = written(newer.select("user_id").distinct(), "viewers-delta")
    source = written(M.build_video_stats(newer, users.join(viewers, "user_id", "left_semi")), "videos-delta")
    merge_rows(M.merge_video_stats(target, source, changed_only=True), path, ["video_id"])
    return True


def refresh_global_stats(spark: SparkSession, folder: str) -> bool:
    path = table_in(folder, GLOBAL_STATS)
    videos = read_table(spark, table_in(folder, VIDEO_STATS))
    if not table_exists(spark, path):
        replace_table(M.build_global_stats(videos), path)
        return False
    target = read_table(spark, path)
    cursor = cursor_micros(target, "last_update_timestamp")
    replace_table(M.merge_global_stats(target, newer_than(videos, "last_update_timestamp", cursor)), path)
    return True


def refresh_quality(spark: SparkSession, folder: str) -> bool:
    path = table_in(folder, QUALITY)
    videos = read_table(spark, table_in(folder, VIDEO_STATS))
    global_stats = read_table(spark, table_in(folder, GLOBAL_STATS))
    if not table_exists(spark, path):
        replace_table(Q.build_quality(videos, global_stats), path)
        return False
    target = read_table(spark, path)
    cursor = cursor_micros(target, "last_update_timestamp")
    changed = written(newer_than(videos, "last_update_timestamp", cursor), "changed-videos")
    merge_rows(Q.merge_quality(target, changed, global_stats, changed_only=True), path, ["video_id"])
    return True


def refresh_chain(
    spark: SparkSession,
    events: DataFrame,
    folder: str,
    through: str = QUALITY,
    start_from: str = RELATION,
) -> None:
    """One incremental cycle: refreshes the tables in dependency order, from
    ``start_from`` through ``through``, each reading the tables just written.
    Rerunning with ``start_from`` set to a failed step completes a stopped
    cycle."""
    steps = {
        RELATION: lambda: refresh_relation(spark, events, folder),
        USER_METRICS: lambda: refresh_user_metrics(spark, folder),
        VIDEO_STATS: lambda: refresh_video_stats(spark, folder),
        GLOBAL_STATS: lambda: refresh_global_stats(spark, folder),
        QUALITY: lambda: refresh_quality(spark, folder),
    }
    for name in _span(start_from, through):
        steps[name]()


def rebuild_chain(
    spark: SparkSession,
    events: DataFrame,
    folder: str,
    through: str = QUALITY,
    start_from: str = RELATION,
) -> None:
    """Full rebuild of the tables from the raw log in dependency order, each
    step reading the table the step before it wrote. A failed step leaves
    the later tables as they were; rerun with ``start_from`` set to it."""
    for name in _span(start_from, through):
        path = table_in(folder, name)
        if name == RELATION:
            df = R.build_relation(events)
        elif name == USER_METRICS:
            df = M.build_user_metrics(read_table(spark, table_in(folder, RELATION)))
        elif name == VIDEO_STATS:
            df = M.build_video_stats(
                read_table(spark, table_in(folder, RELATION)), read_table(spark, table_in(folder, USER_METRICS))
            )
        elif name == GLOBAL_STATS:
            df = M.build_global_stats(read_table(spark, table_in(folder, VIDEO_STATS)))
        else:
            df = Q.build_quality(
                read_table(spark, table_in(folder, VIDEO_STATS)), read_table(spark, table_in(folder, GLOBAL_STATS))
            )
        replace_table(df, path)


def _span(start_from: str, through: str) -> Sequence[str]:
    i, j = CHAIN.index(start_from), CHAIN.index(through)
    if i > j:
        raise ValueError(f"{start_from} comes after {through}")
    return CHAIN[i : j + 1]
