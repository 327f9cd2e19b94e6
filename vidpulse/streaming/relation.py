"""The user-video relation maintained from the event log read as a stream.

The first micro-batch builds the relation; every later one is merged with
the relation job's rules, reading only its rows newer than the relation's
latest watch. Each batch writes a new relation version tagged with its id,
so a replayed batch is skipped. Because a batch only sees its own rows, a
like whose watch came in an earlier batch is not picked up, unlike a merge
over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import relation as R
from vidpulse.operators.merge import cursor_micros, newer_than
from vidpulse.sources import store
from vidpulse.streaming import read_event_stream, run_until_caught_up

RELATION = "user_video_relation"


def apply_batch(spark: SparkSession, batch: DataFrame, table: str, tag: str) -> None:
    if store.has_tag(spark, table, tag):
        return
    if not store.table_exists(spark, table):
        store.replace_table(R.build_relation(batch), table, tag=tag)
        return
    target = store.read_table(spark, table)
    cursor = cursor_micros(target, "last_watched_timestamp")
    source = store.written(R.build_relation(newer_than(batch, "timestamp", cursor)), "relation-delta")
    store.merge_rows(R.merge_relation_source(target, source, changed_only=True), table, R.KEYS, tag=tag)


def run_relation_stream(
    spark: SparkSession, source_path: str, folder: str, max_files_per_trigger: int | None = None
) -> None:
    root = folder.rstrip("/")
    table = f"{root}/{RELATION}"
    stream = read_event_stream(spark, source_path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, table, f"batch{batch_id}"))
        .option("checkpointLocation", f"{root}/_checkpoints/{RELATION}")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
