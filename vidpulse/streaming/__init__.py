"""Structured Streaming jobs over the event log and the embeddings table.

Every job reads its source as a file stream with a declared schema, keeps
its progress in a checkpoint folder and writes each micro-batch so that a
replayed batch changes nothing: file sinks commit through their own log, and
``foreachBatch`` writers tag each table version with the batch id and skip a
batch whose version is already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.sources import schemas


def read_parquet_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table as a stream of its files, oldest first.

    ``path`` is a folder of files, or one file, which is then streamed from
    its folder with a file-name filter."""
    from vidpulse.sources.store import _hadoop_path

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = _hadoop_path(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log as a stream of its Parquet files, in file order."""
    return read_parquet_stream(spark, path, schemas.APP_EVENTS, max_files_per_trigger)


def run_until_caught_up(query) -> None:
    """Waits for an available-now query and re-raises its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
