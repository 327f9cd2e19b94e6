"""One-day event counts per event name, maintained from the event log read
as a stream.

A one-day tumbling window on the event time, with a watermark that allows
rows up to ``lateness`` behind the latest event time seen, keeps running
counts in the state store. Each micro-batch emits the groups it changed
(update mode), and ``foreachBatch`` upserts them into the daily counts
table, replacing each emitted count. Rows later than the watermark are
dropped by the state store, which is the tolerance the job is allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.dates import utc_date
from vidpulse.sources import store
from vidpulse.streaming import read_event_stream, run_until_caught_up

COUNTS = "daily_event_counts"
KEYS = ["event_date", "event_name"]


def upsert_counts(existing: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Replaces the stored count of every changed (date, name); a NULL name is
    a real group here and matches itself."""
    if existing is None:
        return changed
    cond = None
    for k in KEYS:
        c = existing[k].eqNullSafe(changed[k])
        cond = c if cond is None else cond & c
    kept = existing.join(changed, cond, "left_anti")
    return kept.unionByName(changed)


def run_event_counts(
    spark: SparkSession,
    source_path: str,
    folder: str,
    lateness: str = "1 day",
    max_files_per_trigger: int | None = None,
) -> None:
    """Processes everything available in the source, then stops. Restarting
    resumes from the checkpoint; a replayed batch is skipped by its tag."""
    root = folder.rstrip("/")
    table = f"{root}/{COUNTS}"
    events = read_event_stream(spark, source_path, max_files_per_trigger).where(F.col("timestamp").isNotNull())
    windowed = (
        events.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 day"), F.col("event"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if store.has_tag(spark, table, tag):
            return
        changed = batch.select(
            utc_date(F.col("window.start")).alias("event_date"),
            F.col("event").alias("event_name"),
            F.col("event_count"),
        )
        # The merge reads the changes twice; the batch's state must be updated once.
        changed = store.written(changed, "changed-counts")
        existing = store.read_table_or_none(spark, table)
        store.replace_table(upsert_counts(existing, changed), table, tag=tag)

    query = (
        windowed.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/_checkpoints/{COUNTS}")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
