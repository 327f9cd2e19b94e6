"""Table jobs outside the engagement chain: daily counts, user facts, the
daily popularity rebuild and the hourly embedding cycle.

Every job writes through ``sources.store``: a table is replaced or appended
atomically, so a stopped run leaves the previous version readable and a
rerun gives the same result as an uninterrupted run.
"""

from __future__ import annotations

import hashlib
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.encoders import VideoEncoder
from vidpulse.operators import embeddings as E
from vidpulse.operators import events as EV
from vidpulse.operators import popularity as POP
from vidpulse.operators import users as U
from vidpulse.session import session_settings, work_root
from vidpulse.sources import schemas, store

EVENT_COUNTS = "daily_event_counts"
USER_FACTS = "user_base_facts"
VIDEO_EMBEDDINGS = "video_embeddings"
VIDEO_INDEX = "video_index"
POPULARITY_TABLES = {
    ("global", 7): "global_popular_videos_l7d",
    ("global", 90): "global_popular_videos_l90d",
    ("local", 7): "local_popular_videos_l7d",
    ("local", 90): "local_popular_videos_l90d",
}


def table_in(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


# ------------------------------------------------------------------ event counts


def refresh_event_counts(spark: SparkSession, events: DataFrame, folder: str, as_of: datetime) -> bool:
    """The daily counts job: backfill the latest dates when no counts table
    exists, otherwise recount the day before ``as_of`` and upsert it. Rows are
    stored by date descending, then name. Returns True when it merged."""
    path = table_in(folder, EVENT_COUNTS)
    if not store.table_exists(spark, path):
        store.replace_table(EV.backfill_counts(events), path)
        return False
    merged = EV.merge_day_counts(store.read_table(spark, path), events, as_of)
    store.replace_table(merged.orderBy(F.col("event_date").desc(), F.col("event_name").asc()), path)
    return True


def read_counts_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return store.read_table(spark, table_in(folder, EVENT_COUNTS)).orderBy(
        F.col("event_date").desc(), F.col("event_name").asc()
    )


# -------------------------------------------------------------------- user facts


def clustered_by_user(df: DataFrame) -> DataFrame:
    """Range-partitioned and sorted by user_id, so each file covers a user
    range and lookups by user skip the others."""
    return df.repartitionByRange("user_id").sortWithinPartitions("user_id")


def refresh_user_facts(spark: SparkSession, snapshots: DataFrame, folder: str, as_of: datetime) -> bool:
    """The user facts job: build from all snapshots when the table is absent,
    otherwise upsert the users updated in the two days before ``as_of``.
    The table is written clustered by user_id. Returns True when it merged."""
    path = table_in(folder, USER_FACTS)
    if not store.table_exists(spark, path):
        store.replace_table(clustered_by_user(U.build_user_facts(snapshots)), path)
        return False
    recent = store.written(U.recent_user_facts(snapshots, as_of), "recent-user-facts")
    merged = U.replace_user_facts(store.read_table(spark, path), recent)
    store.replace_table(clustered_by_user(merged), path)
    return True


# ------------------------------------------------------------------- popularity


def rebuild_popularity(
    spark: SparkSession, relation: DataFrame, user_facts: DataFrame, folder: str, as_of: datetime
) -> dict[tuple[str, int], str]:
    """Rebuilds the four popularity tables (global and local, 7 and 90 days)
    from one relation and one user facts table.

    Each table is replaced whole or left unchanged: a failure in one does not
    stop the others, and the first failure is raised after all were tried."""
    builders = {
        ("global", 7): lambda: POP.global_popularity(relation, as_of, 7, shifted=True),
        ("global", 90): lambda: POP.global_popularity(relation, as_of, 90, shifted=False),
        ("local", 7): lambda: POP.local_popularity(relation, user_facts, as_of, 7),
        ("local", 90): lambda: POP.local_popularity(relation, user_facts, as_of, 90),
    }
    written, errors = {}, []
    for key, build in builders.items():
        path = table_in(folder, POPULARITY_TABLES[key])
        try:
            store.replace_table(build(), path)
            written[key] = path
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return written


def popularity_union(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the four popularity tables in one shape: scope, days,
    video_id, region (NULL for global rows), like_value, watch_value, score."""
    frames = []
    for (scope, days), name in POPULARITY_TABLES.items():
        df = store.read_table(spark, table_in(folder, name))
        cols = df.columns
        like, watch, score = cols[-3], cols[-2], cols[-1]
        region = F.col("region") if "region" in cols else F.lit(None).cast("string")
        frames.append(
            df.select(
                F.lit(scope).alias("scope"),
                F.lit(days).cast("int").alias("days"),
                "video_id",
                region.alias("region"),
                F.col(like).alias("like_value"),
                F.col(watch).alias("watch_value"),
                F.col(score).alias("score"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -------------------------------------------------------------------- embeddings


# A running job renews its lock this often; one not renewed for ``LOCK_DEAD``
# seconds belongs to a run that died.
LOCK_RENEWAL = 30
LOCK_DEAD = 600


def _name_of(table: str) -> str:
    return hashlib.sha256(table.rstrip("/").encode()).hexdigest()[:32]


def lock_of(spark: SparkSession, table: str) -> str:
    """The lock file of a table that jobs only read in place, kept in the shared
    working folder."""
    return f"{work_root(spark)}/vidpulse-locks/{_name_of(table)}.lock"


def additions_to(spark: SparkSession, table: str) -> str:
    """Where jobs append rows to a table that they only read in place. Every run
    over the table finds the same folder."""
    return f"{work_root(spark)}/vidpulse-additions/{_name_of(table)}"


@contextmanager
def single_run(spark: SparkSession, lock: str) -> Iterator[None]:
    """Allows one run at a time among those that name the file ``lock``.

    The file is made atomically, renewed while the run works, however long it
    takes, and removed by the run that made it. A lock that is no longer
    renewed is renamed before a new one is made; only one of several takers can
    rename it, and the others are refused."""
    fs, path = store._hadoop_path(spark, lock)
    token = uuid.uuid4().hex

    def taken() -> bool:
        try:
            return not fs.createNewFile(path)
        except Py4JJavaError:  # made by another run in between
            return True

    if taken():
        dead = False
        if fs.exists(path):
            age = time.time() - fs.getFileStatus(path).getModificationTime() / 1000.0
            dead = age > LOCK_DEAD and fs.rename(path, store._hadoop_path(spark, f"{lock}.{token}")[1])
        if not dead or taken():
            raise RuntimeError(f"another run holds {lock}")
    store._write_text(spark, lock, token)
    over = threading.Event()

    def renew() -> None:
        while not over.wait(LOCK_RENEWAL):
            fs.setTimes(path, int(time.time() * 1000), -1)

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        over.set()
        renewal.join()
        if store._read_text(spark, lock) == token:
            fs.delete(path, False)


def embedding_cycle(
    spark: SparkSession,
    objects_with_content: DataFrame,
    folder: str,
    encoder: VideoEncoder,
    limit: int | None = E.BATCH_LIMIT,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """The hourly embedding job: embed the next batch of unembedded objects
    and append the rows to the embeddings table, then add all valid rows of
    unseen uris to the video index. Returns the rows appended to the
    embeddings table.

    The index takes what it lacks from the whole embeddings table, so rows that
    a stopped run embedded but did not index enter with the next run.
    ``earlier`` holds embeddings kept outside the table."""
    emb_path = table_in(folder, VIDEO_EMBEDDINGS)
    idx_path = table_in(folder, VIDEO_INDEX)

    def embedded() -> DataFrame:
        own = store.read_table_or_none(spark, emb_path)
        parts = [p.select(*E.EMBEDDING_COLUMNS) for p in (earlier, own) if p is not None]
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schemas.VIDEO_EMBEDDINGS)

    with single_run(spark, f"{emb_path}/_embedding.lock"):
        new_rows = E.embed_new_objects(embedded(), objects_with_content, encoder, limit)
        with session_settings(spark, E.FEW_AT_A_TIME):
            appended = store.read_segment(spark, store.append_table(new_rows, emb_path))
        index = store.read_table_or_none(spark, idx_path)
        if index is None:
            store.replace_table(E.rebuild_video_index(embedded()), idx_path)
        else:
            # An insert-only merge adds rows and changes none, so it is an append.
            store.append_table(E.missing_index_rows(index, embedded()), idx_path)
        return appended
