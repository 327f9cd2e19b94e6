"""Exact deduplication with state that a stream keeps on disk.

Documents arrive as a stream of their digests. For each digest the state holds
how many rows had it, the largest document id, and where that document's text
lies. It is kept in RocksDB and never expires, so a later run over the same
state folder finds copies of everything seen before. A digest seen twice is
only a hit: the texts behind it are fetched and their bytes compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.batches import written
from vidpulse.session import new_run_folder, session_settings
from vidpulse.streaming import run_until_caught_up

#: State on disk, without reserving megabytes for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def file_place() -> Column:
    """Where a row lies, for a DataFrame read directly from Parquet."""
    return F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def fold_into_state(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Adds the new files of the Parquet folder ``arrivals`` (doc_id, digest,
    place) to the state and returns all of it: digest, n, keep_id, keep_place.

    Files already folded in are not read again; a stopped run continues where
    it was."""
    source = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
    groups = source.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", "place")).alias("keep"))
    with session_settings(spark, STATE_SETTINGS):
        run_until_caught_up(
            groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
            .trigger(availableNow=True).start()
        )
        found = spark.read.format("statestore").load(state)
        held = found.select("key.*", "value.*").toDF("digest", "n", "keep")
        return written(held.select("digest", "n", "keep.doc_id", "keep.place").toDF("digest", "n", "keep_id", "keep_place"), "digest-groups")


def _confirmed(texts: DataFrame, arrivals: DataFrame, groups: DataFrame) -> DataFrame:
    """(place, n, keep_id, keep_place) of rows whose digest was seen before.

    Grouping by digest and whole text compares every byte. A digest shared by
    different texts is then split, and its rows find their group by the text."""
    hits = arrivals.join(groups.where("n > 1").select("digest"), "digest", "left_semi")
    fetched = texts.join(hits.hint("shuffle_hash"), "place")
    by_text = fetched.groupBy("digest", "text").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", "place")).alias("keep")
    )
    split = written(
        by_text.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest"), "digest-clashes"
    )
    if split.isEmpty():
        return hits.join(groups, "digest").select("place", "n", "keep_id", "keep_place")
    whole = hits.join(split, "digest", "left_anti").join(groups, "digest").select("place", "n", "keep_id", "keep_place")
    parts = (
        fetched.join(split, "digest", "left_semi")
        .join(by_text.join(split, "digest", "left_semi"), ["digest", "text"])
        .select("place", "n", F.col("keep.doc_id").alias("keep_id"), F.col("keep.place").alias("keep_place"))
    )
    return whole.union(parts)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", place: Column | None = None,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """doc_id, keep_id, group_size, kept, digest and place of every row.

    Of equal texts the row with the largest id stays, and of rows that also
    share their id, the one with the last place. Null texts count as empty, and
    a null id loses to any other. ``place`` is unique per row and names where
    its text lies. An empty table gives an empty result."""
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        (file_place() if place is None else place).alias("place"),
    )
    folder = new_run_folder(spark, "arrivals")
    rows.select("doc_id", digest(F.col("text")).alias("digest"), "place").write.parquet(folder)
    arrivals = spark.read.parquet(folder)
    groups = fold_into_state(spark, folder, new_run_folder(spark, "digest-state"))
    copies = written(_confirmed(rows.select("place", "text"), arrivals, groups), "confirmed-copies")
    return arrivals.join(copies, "place", "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_place") == F.col("place"), F.lit(True)).alias("kept"),
        "digest",
        "place",
    )


def keep_one_of_equal(docs: DataFrame) -> DataFrame:
    """``docs``, read directly from Parquet, without rows whose text another
    row with a larger id has too."""
    gone = find_copies(docs).where(~F.col("kept")).select(F.col("place").alias("_place"))
    return docs.withColumn("_at", file_place()).join(gone.hint("shuffle_hash"), F.col("_at") == F.col("_place"), "left_anti").drop("_at")
