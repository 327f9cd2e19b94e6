"""The most watched videos of the last 24 hours, for every full hour, kept from the
event log read as a stream.

The state store counts watches by hour and video, not by window, so a watch is
held once although it lies in 24 windows. An hour leaves the state when it is more
than ``lateness`` behind the latest watch. Each micro-batch writes the counts that it
changed, and then the windows that contain a changed hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidpulse.operators.events import watches
from vidpulse.sources import store
from vidpulse.streaming import read_event_stream, run_until_caught_up

HOURLY = "hourly_video_watches"
TRENDING = "trending_videos"
WINDOW_HOURS = 24
LISTED = 20


def trending(hourly: DataFrame, k: int = LISTED, hours: int = WINDOW_HOURS) -> DataFrame:
    """The ``k`` videos with most watches in the ``hours`` before each full hour:
    window_end, rank, video_id, watches. Ties go by video id."""
    after = lambda n: F.col("hour") + F.expr(f"INTERVAL {n} HOURS")
    ends = F.explode(F.sequence(after(1), after(hours), F.expr("INTERVAL 1 HOUR"))).alias("window_end")
    counted = hourly.select(ends, "video_id", "watches").groupBy("window_end", "video_id").agg(F.sum("watches").alias("watches"))
    order = Window.partitionBy("window_end").orderBy(F.desc("watches"), "video_id")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("window_end", "rank", "video_id", "watches")


def apply_batch(spark: SparkSession, changed: DataFrame, folder: str, tag: str) -> None:
    """Stores the changed hourly counts and the windows that they lie in. Either
    step is skipped if a stopped run has already finished it."""
    hourly, table = f"{folder}/{HOURLY}", f"{folder}/{TRENDING}"
    if store.has_tag(spark, table, tag):
        return
    changed = store.written(changed, "changed-hours")  # the batch's state must be updated once
    for path, schema in ((hourly, changed.schema), (table, "window_end timestamp, rank int, video_id string, watches long")):
        if not store.table_exists(spark, path):
            store.replace_table(spark.createDataFrame([], schema), path)
    if not store.has_tag(spark, hourly, tag):
        store.merge_rows(changed, hourly, ["hour", "video_id"], tag=tag)
    span = changed.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    around = F.expr(f"hour > first - INTERVAL {WINDOW_HOURS} HOURS AND hour < last + INTERVAL {WINDOW_HOURS} HOURS")
    near = store.read_table(spark, hourly).join(F.broadcast(span), around)  # span is one row
    bounds = F.expr(f"window_end > first AND window_end <= last + INTERVAL {WINDOW_HOURS} HOURS")
    # Counts only grow, so a window never lists fewer videos than before.
    store.merge_rows(
        trending(near.select("hour", "video_id", "watches")).join(F.broadcast(span), bounds).drop("first", "last"),
        table, ["window_end", "rank"], tag=tag,
    )


def run_trending(
    spark: SparkSession, source_path: str, folder: str, lateness: str = "1 day", max_files_per_trigger: int | None = None
) -> None:
    """Processes everything available in the source, then stops. Restarting resumes
    from the checkpoint."""
    root = folder.rstrip("/")
    counts = (
        watches(read_event_stream(spark, source_path, max_files_per_trigger), "video_id")
        .withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour"), "video_id").agg(F.count(F.lit(1)).alias("watches"))
        .select(F.col("window.start").alias("hour"), "video_id", "watches")
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, root, f"batch{batch_id}"))
        .option("checkpointLocation", f"{root}/_checkpoints/{TRENDING}")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
