"""Session-level helpers: the shared working folder and UTC time values."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

UTC = timezone.utc


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """A timezone-aware UTC datetime, safe to use as a Spark timestamp literal."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def as_utc(value: datetime) -> datetime:
    """Treat a naive datetime as UTC; convert an aware one to UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def day_start(value: datetime) -> datetime:
    """Midnight UTC of the day that contains ``value``."""
    v = as_utc(value)
    return datetime(v.year, v.month, v.day, tzinfo=UTC)


def days(n: int) -> timedelta:
    return timedelta(days=n)


def work_root(spark: SparkSession) -> str:
    """Shared folder where jobs keep their tables and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    SparkContext checkpoint folder). Every executor must see it, so on a
    cluster an unset folder is an error. Only on a local master, where the
    driver is the only machine, is a fresh temporary folder taken instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vidpulse-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared working folder for one run of ``job``."""
    return f"{work_root(spark)}/vidpulse-runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block."""
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
