"""Lands the raw event log as a typed, date-partitioned events table, with
unusable rows also written to a quarantine table.

Two file-sink queries share the source: each commits its files through its
own metadata log and checkpoint, so a restart neither loses nor repeats a
row in either table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.dates import utc_date
from vidpulse.operators import events as EV
from vidpulse.streaming import read_event_stream, run_until_caught_up

TYPED = "events_typed"
QUARANTINE = "events_quarantine"


def _paths(folder: str) -> dict[str, str]:
    root = folder.rstrip("/")
    return {
        "typed": f"{root}/{TYPED}",
        "quarantine": f"{root}/{QUARANTINE}",
        "typed_ckpt": f"{root}/_checkpoints/{TYPED}",
        "quarantine_ckpt": f"{root}/_checkpoints/{QUARANTINE}",
    }


def run_event_ingest(
    spark: SparkSession, source_path: str, folder: str, max_files_per_trigger: int | None = None
) -> None:
    """Processes everything available in the source, then stops."""
    p = _paths(folder)
    stream = read_event_stream(spark, source_path, max_files_per_trigger)
    typed = EV.parse_event_log(stream).withColumn("event_date", utc_date(F.col("timestamp")))
    q1 = (
        typed.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", p["typed"])
        .option("checkpointLocation", p["typed_ckpt"])
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q1)
    q2 = (
        EV.quarantine_events(stream)
        .writeStream.format("parquet")
        .option("path", p["quarantine"])
        .option("checkpointLocation", p["quarantine_ckpt"])
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q2)


def read_typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed events table (its date partition column left out)."""
    return spark.read.parquet(_paths(folder)["typed"]).select(*EV.PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_paths(folder)["quarantine"])
