"""Atomic replace and append of table folders."""

import os
import random

from vidpulse.sources import store


def test_replace_append_and_uncommitted_segments(spark, folder):
    path = f"{folder}/t"
    assert not store.table_exists(spark, path)
    store.replace_table(spark.range(3), path)
    store.append_table(spark.range(10, 12), path)
    assert sorted(r.id for r in store.read_table(spark, path).collect()) == [0, 1, 2, 10, 11]
    # A version whose write never committed is ignored by readers.
    os.makedirs(f"{path}/00000099.base")
    assert sorted(r.id for r in store.read_table(spark, path).collect()) == [0, 1, 2, 10, 11]
    store.replace_table(spark.range(5, 6), path)
    assert [r.id for r in store.read_table(spark, path).collect()] == [5]


def test_empty_partitioned_version_keeps_its_columns(spark, folder):
    path = f"{folder}/p"
    df = spark.createDataFrame([], "a long, d date")
    store.replace_table(df, path, partition_by=["d"])
    back = store.read_table(spark, path)
    assert set(back.columns) == {"a", "d"} and back.count() == 0


def test_tags_mark_finished_runs(spark, folder):
    path = f"{folder}/tagged"
    store.replace_table(spark.range(1), path, tag="batch0")
    assert store.has_tag(spark, path, "batch0") and not store.has_tag(spark, path, "batch1")


def test_versions_and_segments_stay_bounded(spark, folder, monkeypatch):
    path = f"{folder}/b"
    for i in range(8):
        store.replace_table(spark.range(i, i + 1), path)
        assert len(store.segments(spark, path)) <= store.KEPT_VERSIONS
    monkeypatch.setattr(store, "FOLD_AFTER", 3)
    for i in range(10, 20):
        store.append_table(spark.range(i, i + 1), path)
    assert len(store.live_segments(spark, path)) <= 4
    assert sorted(r.id for r in store.read_table(spark, path).collect()) == [7, *range(10, 20)]


def test_versions_of_another_process_stay(spark, folder):
    path = f"{folder}/o"
    store.replace_table(spark.range(1), path)
    store._own_segments.clear()  # as seen by a new process
    for _ in range(6):
        store.replace_table(spark.range(2), path)
    assert store.segments(spark, path)[0].number == 1
    assert [p.rsplit("/", 1)[1] for p in store.superseded(spark, path)] == ["00000001.base"]


def test_merged_rows_replace_earlier_ones(spark, folder, monkeypatch):
    """A plain dictionary is kept beside the table; NULL keys never match."""
    path, rng = f"{folder}/m", random.Random(1)
    schema = "k string, part int, v int"
    rows = [(str(i), i % 2, 0) for i in range(500)] + [(None, 0, -1)]
    store.replace_table(spark.createDataFrame(rows, schema), path)
    expected = {r[:2]: r[2] for r in rows[:-1]}
    monkeypatch.setattr(store, "FOLD_AFTER", 4)
    for step in range(1, 7):
        changed = {(str(i), i % 2): step for i in rng.sample(range(600), 20)}
        expected |= changed
        written = store.merge_rows(spark.createDataFrame([(*k, v) for k, v in changed.items()] + [(None, 0, step)], schema), path, ["k", "part"])
        assert store.read_segment(spark, written).count() == 21  # not the whole table
        found = store.read_table(spark, path).collect()
        assert {(r.k, r.part): r.v for r in found if r.k} == expected
        assert sum(r.k is not None for r in found) == len(expected) and sum(r.k is None for r in found) == step + 1
        assert len(store.live_segments(spark, path)) <= 5
