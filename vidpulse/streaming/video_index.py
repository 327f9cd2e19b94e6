"""The video index kept current from the embeddings table read as a stream.

Each micro-batch validates its rows and appends those whose uri is NULL or
not yet in the index; all rows of a uri enter in the first batch that holds
it, and later rows of that uri are skipped. Appends are tagged with the
batch id, so a replayed batch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import embeddings as E
from vidpulse.sources import schemas, store
from vidpulse.streaming import read_parquet_stream, run_until_caught_up

INDEX = "video_index"


def apply_batch(spark: SparkSession, batch: DataFrame, table: str, tag: str) -> None:
    if store.has_tag(spark, table, tag):
        return
    rows = E.index_rows(batch)
    index = store.read_table_or_none(spark, table)
    if index is not None:
        seen = index.select("uri").where(F.col("uri").isNotNull()).distinct()
        rows = rows.join(seen, "uri", "left_anti")
    store.append_table(rows.select(*E.INDEX_COLUMNS), table, tag=tag)


def run_video_index_stream(
    spark: SparkSession, embeddings_path: str, folder: str, max_files_per_trigger: int | None = None
) -> None:
    root = folder.rstrip("/")
    table = f"{root}/{INDEX}"
    stream = read_parquet_stream(spark, embeddings_path, schemas.VIDEO_EMBEDDINGS, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, table, f"batch{batch_id}"))
        .option("checkpointLocation", f"{root}/_checkpoints/{INDEX}")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
