"""Table jobs: build-or-merge, stopped runs, and per-table isolation."""

import os

import pytest

from compare import diff, spark_rows
from conftest import data_dir
from vidpulse.plans import engagement as ENG
from vidpulse.session import utc
from vidpulse.sources import store
from vidpulse.sources import tables as TB


def test_refresh_builds_then_merges_and_a_stopped_run_changes_nothing(spark, folder):
    events = TB.read_app_events(spark, f"{data_dir()}/sf0.001/app_events.parquet")
    assert ENG.refresh_relation(spark, events, folder) is False
    built = spark_rows(store.read_table(spark, ENG.table_in(folder, ENG.RELATION)))
    # A run that died before its commit leaves a segment without _SUCCESS.
    os.makedirs(f"{ENG.table_in(folder, ENG.RELATION)}/00000050.base")
    assert diff(spark_rows(store.read_table(spark, ENG.table_in(folder, ENG.RELATION))), built) is None
    assert ENG.refresh_relation(spark, events, folder) is True


def test_rebuild_from_a_failed_step(spark, folder):
    events = TB.read_app_events(spark, f"{data_dir()}/sf0.001/app_events.parquet")
    ENG.rebuild_chain(spark, events, folder, through=ENG.VIDEO_STATS)
    assert not store.table_exists(spark, ENG.table_in(folder, ENG.GLOBAL_STATS))
    ENG.rebuild_chain(spark, events, folder, start_from=ENG.GLOBAL_STATS)
    assert store.read_table(spark, ENG.table_in(folder, ENG.QUALITY)).count() > 0
