"""Video embeddings: batch inference, validation, the video index, the
embedding backlog and the object inventory."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.encoders import EMBEDDING_DIM, SEGMENT_SECONDS, VideoEncoder
from vidpulse.functions.metadata import INDEX_METADATA_NAMES, has_names, metadata_value
from vidpulse.operators.merge import new_rows
from vidpulse.sources import schemas

EMBEDDING_COLUMNS = [f.name for f in schemas.VIDEO_EMBEDDINGS.fields]
INDEX_COLUMNS = ["uri", "post_id", "timestamp", "canister_id", "embedding"]
# Settings under which a worker holds a few objects' bytes at a time.
FEW_AT_A_TIME = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
# Objects embedded per hourly run.
BATCH_LIMIT = 10_000


def generate_embeddings(objects: DataFrame, encoder: VideoEncoder, interval_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Runs ``encoder`` over objects (uri, metadata, content) in Spark tasks,
    one output row per segment, with the object's uri and metadata unchanged.

    Objects are encoded where they are read, without moving their bytes, and
    each one's rows leave the worker before the next is encoded. A worker holds
    one Arrow batch of objects, which Spark bounds by bytes; jobs that store the
    result write it under ``FEW_AT_A_TIME``."""
    src = objects.select("uri", "metadata", "content")
    # Ship the encoder's code with the job, so tasks need not import its module.
    cloudpickle.register_pickle_by_value(sys.modules[type(encoder).__module__])

    def encode_batches(batches):
        import pandas as pd

        for pdf in batches:
            for uri, metadata, content in zip(pdf["uri"], pdf["metadata"], pdf["content"]):
                entries = None if metadata is None else [dict(e) if e is not None else None for e in metadata]
                rows = [
                    (uri, entries, seg.vector, seg.status, int(seg.start_sec), int(seg.end_sec))
                    for seg in encoder.encode(uri, entries, content, interval_seconds)
                ]
                yield pd.DataFrame(rows, columns=EMBEDDING_COLUMNS)

    return src.mapInPandas(encode_batches, schema=schemas.VIDEO_EMBEDDINGS)


def next_batch(objects: DataFrame, embedded: DataFrame, limit: int | None = BATCH_LIMIT) -> DataFrame:
    """Uris of stored objects that have no embedding row yet, at most ``limit``
    of them (the first by uri). NULL uris in the embeddings are ignored."""
    seen = embedded.select("uri").where(F.col("uri").isNotNull()).distinct()
    todo = objects.select("uri").where(F.col("uri").isNotNull()).join(seen, "uri", "left_anti")
    if limit is None:
        return todo
    return todo.orderBy("uri").limit(limit)


def embed_new_objects(
    embedded: DataFrame,
    objects_with_content: DataFrame,
    encoder: VideoEncoder,
    limit: int | None = BATCH_LIMIT,
    interval_seconds: int = SEGMENT_SECONDS,
) -> DataFrame:
    """Embedding rows for the next batch of unembedded objects.

    The batch is chosen on uris alone, then the bytes of just those objects
    are fetched: the batch holds at most ``limit`` uris, which bounds the
    broadcast. An object with stored rows is never sent again, even when
    those rows are invalid."""
    batch = next_batch(objects_with_content, embedded, limit)
    if limit is not None:
        batch = F.broadcast(batch)
    chosen = objects_with_content.join(batch, "uri", "left_semi")
    return generate_embeddings(chosen, encoder, interval_seconds)


def reembed_failed(
    embedded: DataFrame, objects_with_content: DataFrame, encoder: VideoEncoder, interval_seconds: int = SEGMENT_SECONDS
) -> DataFrame:
    """New embedding rows for every stored object with a failed segment: one
    whose vector is NULL or not ``EMBEDDING_DIM`` long."""
    vector = F.col("ml_generate_embedding_result")
    failed = embedded.where(vector.isNull() | (F.size(vector) != EMBEDDING_DIM)).select("uri").distinct()
    return generate_embeddings(objects_with_content.join(failed, "uri", "left_semi"), encoder, interval_seconds)


def rejection_reason(dim: int = EMBEDDING_DIM) -> F.Column:
    """'vector' when the vector is NULL or not ``dim`` long; otherwise
    'metadata' when metadata is NULL or lacks post_id, timestamp or
    canister_id; NULL for a row the index accepts."""
    vec = F.col("ml_generate_embedding_result")
    return F.when(vec.isNull() | (F.size(vec) != F.lit(dim)), F.lit("vector")).when(
        ~has_names(F.col("metadata"), INDEX_METADATA_NAMES), F.lit("metadata")
    )


def validate_embeddings(embedded: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Stored embedding rows the video index would reject, with the reason."""
    vec = F.col("ml_generate_embedding_result")
    return (
        embedded.withColumn("reason", rejection_reason(dim))
        .where(F.col("reason").isNotNull())
        .select(
            "uri",
            "ml_generate_embedding_status",
            "ml_generate_embedding_start_sec",
            "ml_generate_embedding_end_sec",
            F.when(vec.isNotNull(), F.size(vec)).cast("int").alias("vector_length"),
            "reason",
        )
    )


def index_rows(embedded: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Index rows of the embedding rows that pass validation: uri, the first
    post_id, timestamp and canister_id metadata values, and the vector."""
    md = F.col("metadata")
    return embedded.where(rejection_reason(dim).isNull()).select(
        "uri",
        metadata_value(md, "post_id").alias("post_id"),
        metadata_value(md, "timestamp").alias("timestamp"),
        metadata_value(md, "canister_id").alias("canister_id"),
        F.col("ml_generate_embedding_result").alias("embedding"),
    )


def rebuild_video_index(embedded: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """The index from scratch: every validated row, repeats and every segment
    of a uri included."""
    return index_rows(embedded, dim)


def new_index_rows(index: DataFrame, embedded: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Validated rows whose uri is NULL or not yet in the index; every such row of a
    new uri counts."""
    return new_rows(index, index_rows(embedded, dim), "uri").select(*INDEX_COLUMNS)


def merge_video_index(index: DataFrame, embedded: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """The index with its new rows. Existing ones are never updated."""
    return index.select(*INDEX_COLUMNS).unionByName(new_index_rows(index, embedded, dim))


def missing_index_rows(index: DataFrame, embedded: DataFrame) -> DataFrame:
    """Valid rows of uris that the index lacks, from the whole embeddings table.

    The uris are compared first, so only the vectors of new ones are read into
    the join. Rows with a NULL uri are left out, since every run would add them
    again."""
    uris = embedded.where(rejection_reason().isNull() & F.col("uri").isNotNull()).select("uri").distinct()
    fresh = uris.join(index.select("uri"), "uri", "left_anti")
    return index_rows(embedded.join(fresh, "uri", "left_semi"))


def unembedded_objects(objects: DataFrame, embedded: DataFrame) -> DataFrame:
    """The embedding backlog: objects whose uri equals no non-NULL uri of the
    embeddings, whatever the state of those rows. No cap."""
    seen = embedded.select("uri").where(F.col("uri").isNotNull()).distinct()
    return objects.join(seen, "uri", "left_anti").select("uri", "size", "updated")


def object_inventory(objects: DataFrame) -> DataFrame:
    """One row per object and metadata entry (0-based ``entry_pos``); an
    object with NULL or empty metadata gives one row with NULL entry fields.
    Bytes are never read."""
    return objects.select(
        "uri",
        "generation",
        "content_type",
        "size",
        "md5_hash",
        "updated",
        F.posexplode_outer("metadata").alias("entry_pos", "entry"),
    ).select(
        "uri",
        "generation",
        "content_type",
        "size",
        "md5_hash",
        "updated",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("entry.name").alias("name"),
        F.col("entry.value").alias("value"),
    )
