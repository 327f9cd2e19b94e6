"""Streams over a made-up log split into arrival-ordered files."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from events_fixture import BATCH_1, BATCH_2, frame, minute, watch
from vidpulse.operators import embeddings as E
from vidpulse.operators import events as EV
from vidpulse.sources import store
from vidpulse.sources import tables as TB
from vidpulse.streaming import counts, ingest, relation, trending, video_index

DAY = 24 * 60


def write_files(spark, rows_per_file, path):
    os.makedirs(path, exist_ok=True)
    for i, rows in enumerate(rows_per_file):
        frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{path}/part{i:03d}")
        for name in os.listdir(f"{path}/part{i:03d}"):
            if name.endswith(".parquet"):
                os.replace(f"{path}/part{i:03d}/{name}", f"{path}/f{i:03d}.parquet")
        os.utime(f"{path}/f{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_relation_builds_then_merges(spark, folder):
    src = f"{folder}/src"
    write_files(spark, [BATCH_1, BATCH_2], src)
    relation.run_relation_stream(spark, src, folder, max_files_per_trigger=1)
    got = {(r.user_id, r.video_id): r for r in store.read_table(spark, f"{folder}/user_video_relation").collect()}
    # As the batch merge, except that the like from batch 1 is not reread.
    assert got[("u1", "v1")].mean_percentage_watched == pytest.approx(0.1)
    assert got[("u2", "v2")].mean_percentage_watched == pytest.approx(0.5)
    assert not got[("u2", "v2")].liked
    assert ("u3", "v1") not in got
    # Rerunning from the checkpoint changes nothing.
    before = spark_rows(store.read_table(spark, f"{folder}/user_video_relation"))
    relation.run_relation_stream(spark, src, folder, max_files_per_trigger=1)
    assert diff(spark_rows(store.read_table(spark, f"{folder}/user_video_relation")), before) is None


def test_stream_counts_within_lateness_bounds(spark, folder):
    src = f"{folder}/src"
    on_time = [watch("u", "v", 10, m) for m in (10, 20, 2 * DAY, 3 * DAY)]
    late = [watch("u", "v", 10, 30, arrived=3 * DAY + 1)]  # two days behind the latest event
    slightly_late = [watch("u", "v", 10, 2 * DAY - 60, arrived=2 * DAY + 5)]
    write_files(spark, [on_time[:2], on_time[2:3], slightly_late, on_time[3:], late], src)
    counts.run_event_counts(spark, src, folder, max_files_per_trigger=1)
    got = {(str(r.event_date), r.event_name): r.event_count for r in store.read_table(spark, f"{folder}/daily_event_counts").collect()}
    assert got[("2024-01-01", "video_duration_watched")] == 2  # the two-day-late row is dropped
    assert got[("2024-01-02", "video_duration_watched")] == 1  # one hour late is kept
    assert got[("2024-01-03", "video_duration_watched")] == 1
    # Restart: nothing is counted twice.
    counts.run_event_counts(spark, src, folder, max_files_per_trigger=1)
    again = {(str(r.event_date), r.event_name): r.event_count for r in store.read_table(spark, f"{folder}/daily_event_counts").collect()}
    assert again == got


def test_stream_ingest_equals_batch_parse(spark, folder):
    src = f"{folder}/src"
    # The last two rows are made up for the test: a NULL payload and a cut-off one.
    rows = BATCH_1 + BATCH_2 + [("app_open", None, None, minute(99)), ("like_video", minute(98), "{truncated", minute(99))]
    write_files(spark, [rows[:5], rows[5:]], src)
    ingest.run_event_ingest(spark, src, folder, max_files_per_trigger=1)
    ingest.run_event_ingest(spark, src, folder, max_files_per_trigger=1)
    expected = spark_rows(EV.parse_event_log(frame(spark, rows)))
    assert diff(spark_rows(ingest.read_typed_events(spark, folder)), expected) is None
    quarantined = spark_rows(ingest.read_quarantine(spark, folder))
    assert diff(quarantined, spark_rows(EV.quarantine_events(frame(spark, rows)))) is None


def test_stream_video_index_inserts_each_uri_once(spark, folder):
    from conftest import data_dir

    emb = TB.read_video_embeddings(spark, f"{data_dir()}/sf0.001/video_embeddings.parquet")
    src = f"{folder}/emb"
    parts = emb.randomSplit([0.5, 0.5], seed=7)
    for i, p in enumerate(parts):
        p.coalesce(1).write.mode("overwrite").parquet(f"{src}/p{i}")
    video_index.run_video_index_stream(spark, f"{src}/*", folder, max_files_per_trigger=1)
    video_index.run_video_index_stream(spark, f"{src}/*", folder, max_files_per_trigger=1)
    idx = store.read_table(spark, f"{folder}/video_index")
    qualifying = E.index_rows(emb)
    assert idx.where(F.col("uri").isNotNull()).select("uri").distinct().count() == qualifying.where(
        F.col("uri").isNotNull()
    ).select("uri").distinct().count()
    assert idx.where(F.col("uri").isNull()).count() == qualifying.where(F.col("uri").isNull()).count()
    assert idx.subtract(qualifying).count() == 0


def test_trending_videos_survive_a_restart(spark, folder):
    """Made-up watches without late rows, read in three runs of one checkpoint."""
    src = f"{folder}/src"
    rows = [watch(f"u{i % 7}", f"v{i * i % 31}", i % 100, 17 * i) for i in range(600)]
    for last in (200, 400, 600):
        write_files(spark, [rows[i : i + 100] for i in range(0, last, 100)], src)
        trending.run_trending(spark, src, folder, max_files_per_trigger=1)
    table = f"{folder}/{trending.TRENDING}"
    hourly = EV.watches(frame(spark, rows)).groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "video_id").agg(F.count("*").alias("watches"))
    expected = spark_rows(trending.trending(hourly))
    assert diff(spark_rows(store.read_table(spark, table)), expected) is None
    # A batch that was stopped after its first table was written is finished, not counted again.
    again = hourly.where("hour < '2024-01-02'")
    trending.apply_batch(spark, again, folder, "stopped")
    trending.apply_batch(spark, again, folder, "stopped")
    assert diff(spark_rows(store.read_table(spark, table)), expected) is None
