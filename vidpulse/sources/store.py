"""Atomic replace and append for Parquet tables kept in plain folders.

Spark's built-in Parquet tables cannot be merged into or overwritten while
being read. Jobs here read a table, compute its next state and write it, so a
table is a folder of numbered segments::

    <table>/00000001.base/            one full version of the table
    <table>/00000002.append/          rows appended after it
    <table>/00000003.merge/           rows that replace earlier ones with their keys
    <table>/00000004.base.<tag>/      a later full version, written by a tagged run

A segment counts once Spark's job commit has written its ``_SUCCESS`` marker.
Readers take the newest committed ``base`` and every committed ``append`` and
``merge`` after it. A run that stops before its commit leaves an uncommitted segment
that readers ignore, so the previous version stays readable, and running the
job again writes the next number. Tags let a retried streaming micro-batch see
that its segment is already committed. One writer per table at a time is
assumed, as in the scheduled jobs. A process removes old versions that it wrote
itself and leaves those of others alone.

The folder may be on any Hadoop file system the cluster reaches; listing goes
through the session's Hadoop configuration.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.session import new_run_folder

_SEGMENT = re.compile(r"^(\d{8})\.(base|append|merge)(?:\.([A-Za-z0-9_\-]+))?$")
_SCHEMA_FILE = "_schema.json"
_KEYS_FILE = "_keys.json"

# Newest full versions of a table that stay readable.
KEPT_VERSIONS = 3
# Appended or merged segments after which a table is written as one version again.
FOLD_AFTER = 24
# Segments written by this process.
_own_segments: set[str] = set()


@dataclass(frozen=True)
class Segment:
    number: int
    kind: str
    tag: str | None
    path: str
    committed: bool


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def segments(spark: SparkSession, path: str) -> list[Segment]:
    """All segments of the table at ``path``, in number order."""
    fs, root = _hadoop_path(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        m = _SEGMENT.match(name)
        if not m:
            continue
        seg_path = f"{path.rstrip('/')}/{name}"
        committed = fs.exists(jvm.org.apache.hadoop.fs.Path(seg_path + "/_SUCCESS"))
        found.append(Segment(int(m.group(1)), m.group(2), m.group(3), seg_path, committed))
    return sorted(found, key=lambda s: s.number)


def live_segments(spark: SparkSession, path: str) -> list[Segment]:
    committed = [s for s in segments(spark, path) if s.committed]
    bases = [i for i, s in enumerate(committed) if s.kind == "base"]
    if not bases:
        return []
    return committed[bases[-1]:]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the table has a committed version."""
    return bool(live_segments(spark, path))


def has_tag(spark: SparkSession, path: str, tag: str) -> bool:
    """True when a committed segment carries ``tag`` (a finished run)."""
    return any(s.committed and s.tag == tag for s in segments(spark, path))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _hadoop_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_segment(
    df: DataFrame,
    path: str,
    kind: str,
    tag: str | None,
    partition_by: list[str] | None,
    keys: list[str] | None = None,
) -> str:
    spark = df.sparkSession
    existing = segments(spark, path)
    number = (existing[-1].number + 1) if existing else 1
    name = f"{number:08d}.{kind}" + (f".{tag}" if tag else "")
    seg_path = f"{path.rstrip('/')}/{name}"
    # The schema travels with the segment so that an empty partitioned
    # version still reads back with its columns.
    _write_text(spark, f"{seg_path}/{_SCHEMA_FILE}", df.schema.json())
    if keys:
        _write_text(spark, f"{seg_path}/{_KEYS_FILE}", json.dumps(keys))
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(seg_path)
    _own_segments.add(seg_path)
    if kind == "base":
        _remove_superseded(spark, path)
    return seg_path


def _remove_superseded(spark: SparkSession, path: str) -> None:
    """Removes this process's own segments that are older than the versions to keep."""
    for old in superseded(spark, path):
        if old in _own_segments:
            fs, jpath = _hadoop_path(spark, old)
            fs.delete(jpath, True)
            _own_segments.discard(old)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table that no reader needs any more, beyond the versions to keep.

    Processes remove only what they wrote themselves. Where each run is a process of
    its own, whoever looks after the tables removes these folders from time to time."""
    found = segments(spark, path)
    versions = [s.number for s in found if s.committed and s.kind == "base"]
    return [s.path for s in found if len(versions) > KEPT_VERSIONS and s.number < versions[-KEPT_VERSIONS]]


def replace_table(
    df: DataFrame,
    path: str,
    *,
    tag: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as the new full version of the table at ``path``.

    The previous version stays the current one until Spark commits this
    write, so a stopped run leaves the old table whole."""
    return _write_segment(df, path, "base", tag, partition_by)


def append_table(
    df: DataFrame,
    path: str,
    *,
    tag: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Append ``df`` to the table at ``path``; the rows appear all or none.

    Appending to a folder with no version yet starts the table."""
    spark = df.sparkSession
    live = live_segments(spark, path)
    written = _write_segment(df, path, "append" if live else "base", tag, partition_by)
    if len(live) >= FOLD_AFTER:
        # The tag goes along, so a retried batch still finds itself done.
        _write_segment(read_table(spark, path), path, "base", tag, partition_by)
    return written


def merge_rows(df: DataFrame, path: str, keys: list[str], *, tag: str | None = None) -> str:
    """Writes ``df`` in place of the stored rows that share its keys; the change
    appears all or none. A NULL key replaces nothing.

    Only these rows are written. Readers leave the replaced ones out, until after
    some merges the table is written as one version again."""
    spark = df.sparkSession
    written = _write_segment(df, path, "merge", tag, None, keys)
    if len(live_segments(spark, path)) > FOLD_AFTER:
        _write_segment(read_table(spark, path), path, "base", tag, None)
    return written


def _read_segment(spark: SparkSession, seg: Segment) -> DataFrame:
    text = _read_text(spark, f"{seg.path}/{_SCHEMA_FILE}")
    reader = spark.read.option("basePath", seg.path)
    if text:
        reader = reader.schema(T.StructType.fromJson(json.loads(text)))
    return reader.parquet(seg.path)


def read_segment(spark: SparkSession, seg_path: str) -> DataFrame:
    """The rows of one segment, as returned by ``replace_table`` or ``append_table``."""
    name = seg_path.rstrip("/").rsplit("/", 1)[-1]
    m = _SEGMENT.match(name)
    if not m:
        raise ValueError(f"not a table segment: {seg_path}")
    return _read_segment(spark, Segment(int(m.group(1)), m.group(2), m.group(3), seg_path, True))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table at ``path``."""
    live = live_segments(spark, path)
    if not live:
        raise FileNotFoundError(f"no committed table at {path}")
    if len(live) > 1 and all(s.kind != "merge" for s in live):
        schemas = {_read_text(spark, f"{s.path}/{_SCHEMA_FILE}") for s in live}
        if len(schemas) == 1:  # one scan, however many segments
            return spark.read.schema(T.StructType.fromJson(json.loads(schemas.pop()))).parquet(*[s.path for s in live])
    frames = [_read_segment(spark, s) for s in live]
    merges = [(s, f) for s, f in zip(live, frames) if s.kind == "merge"]
    if not merges:
        return reduce(DataFrame.unionByName, frames)
    # One join with the merged keys, which are few, whatever the number of merges.
    keys = json.loads(_read_text(spark, f"{merges[0][0].path}/{_KEYS_FILE}"))
    merged = [f.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.lit(s.number).alias("_by")) for s, f in merges]
    latest = reduce(DataFrame.unionByName, merged).groupBy(*[f"_key_{k}" for k in keys]).agg(F.max("_by").alias("_by"))
    rows = reduce(DataFrame.unionByName, [f.withColumn("_from", F.lit(s.number)) for s, f in zip(live, frames)])
    same = reduce(Column.__and__, [F.col(k) == F.col(f"_key_{k}") for k in keys])
    return rows.join(latest, same & (F.col("_from") < F.col("_by")), "left_anti").drop("_from")


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return read_table(spark, path) if table_exists(spark, path) else None


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """``df`` written as Parquet in the shared working folder and read again;
    ``options`` are those of the write.

    Later steps start from the files, so a lost executor does not undo them, and
    the planner knows their true size."""
    path = new_run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
