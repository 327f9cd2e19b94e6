"""Readers for the raw inputs.

A source folder holds one Parquet dataset per input, named ``<table>.parquet``
(a file or a folder of files). User snapshots may instead be many daily
shards read through one glob, as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.sources import schemas

APP_EVENTS = "app_events"
USER_SNAPSHOTS = "user_snapshots"
VIDEO_OBJECTS = "video_objects"
VIDEO_EMBEDDINGS = "video_embeddings"
VIDEO_UPLOADS = "video_uploads"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_app_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw event log: event, timestamp, params (JSON text), arrived_at."""
    return spark.read.schema(schemas.APP_EVENTS).parquet(path)


def read_user_snapshots(spark: SparkSession, *paths: str) -> DataFrame:
    """All daily user snapshot shards as one table; paths may be globs."""
    return spark.read.schema(schemas.USER_SNAPSHOTS).parquet(*paths)


def read_video_objects(spark: SparkSession, path: str, with_content: bool = False) -> DataFrame:
    """The stored video objects. Bytes are left out unless asked for, so
    listings and anti joins never read them."""
    df = spark.read.schema(schemas.VIDEO_OBJECTS).parquet(path)
    return df if with_content else df.drop("content")


def read_video_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Per-segment video embeddings as an encoder appended them."""
    return spark.read.schema(schemas.VIDEO_EMBEDDINGS).parquet(path)


def read_video_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Who uploaded each video: video_id, uploader_id."""
    return spark.read.schema("video_id string, uploader_id string").parquet(path)


def read_object_files(spark: SparkSession, pattern: str, metadata: DataFrame | None = None) -> DataFrame:
    """Video objects stored as plain files, with their bytes.

    ``pattern`` is a path glob readable by the cluster; each file becomes a row
    with ``uri``, ``size``, ``updated`` and ``content``. When a metadata table
    keyed by ``uri`` is given, its ``metadata`` column is attached with a left
    join, so objects without metadata are kept.
    """
    files = (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(
            F.col("path").alias("uri"),
            F.col("length").alias("size"),
            F.col("modificationTime").alias("updated"),
            "content",
        )
    )
    if metadata is None:
        return files.withColumn("metadata", F.lit(None).cast(schemas.METADATA))
    return files.join(metadata.select("uri", "metadata"), "uri", "left")


def read_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Lazy readers for every input of a source folder."""
    return {
        APP_EVENTS: read_app_events(spark, table_path(folder, APP_EVENTS)),
        USER_SNAPSHOTS: read_user_snapshots(spark, table_path(folder, USER_SNAPSHOTS)),
        VIDEO_OBJECTS: read_video_objects(spark, table_path(folder, VIDEO_OBJECTS)),
        VIDEO_EMBEDDINGS: read_video_embeddings(spark, table_path(folder, VIDEO_EMBEDDINGS)),
    }
