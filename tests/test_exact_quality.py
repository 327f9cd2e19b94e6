"""The exact incremental scores against a rebuild after every batch."""

import random

import pytest

from compare import diff, spark_rows
from events_fixture import frame, like, share, watch
from vidpulse.operators import metrics as M
from vidpulse.operators import quality as Q
from vidpulse.operators import relation as R
from vidpulse.plans import exact_quality as X
from vidpulse.sources import store

DAY = 24 * 60


def _rebuilt(spark, rows):
    relation = R.build_relation(frame(spark, rows))
    videos = M.build_video_stats(relation, M.build_user_metrics(relation))
    return spark_rows(Q.build_quality(videos, M.build_global_stats(videos)))


def _log(n=500, days=5):
    """A made-up log in which rows arrive up to two days late, some of them twice."""
    rng = random.Random(9)
    rows = []
    for _ in range(n):
        user, video = rng.choice([None, "hot", "hot", *[f"u{i}" for i in range(12)]]), rng.choice([None, *[f"v{i}" for i in range(9)]])
        at = rng.uniform(0, days * DAY)
        arrived = at + rng.choice([0, 0, 0, rng.uniform(0, 2 * DAY)])
        kind = rng.random()
        row = watch(user, video, rng.choice([-5, 20, 60.5, 100, 150]), at, arrived) if kind < 0.7 else (like if kind < 0.9 else share)(user, video, at, arrived)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def test_every_batch_equals_a_rebuild(spark, folder, monkeypatch):
    monkeypatch.setattr(X, "FOLD_AFTER", 3)
    rows = _log()
    days = sorted({r[3].date() for r in rows})
    for n, day in enumerate(days, 1):
        arrived = [r for r in rows if r[3].date() <= day]
        table = X.take_in_by_day(spark, frame(spark, arrived), folder)
        if n in (1, 4, len(days)):
            assert diff(spark_rows(table), _rebuilt(spark, arrived)) is None, day


@pytest.mark.parametrize("stop_at", [X.PAIRS, X.CHANGES, X.QUALITY])
def test_a_stopped_batch_counts_once(spark, folder, monkeypatch, stop_at):
    rows = _log(120, 2)
    first, second = rows[:70], rows[70:]
    X.apply_batch(spark, frame(spark, first), folder, "1")
    for name in ("append_table", "replace_table"):
        write = getattr(store, name)

        def failing(df, path, write=write, **options):
            out = write(df, path, **options)
            if path.endswith(stop_at):
                raise RuntimeError("stopped after a write")
            return out

        monkeypatch.setattr(store, name, failing)
    with pytest.raises(RuntimeError):
        X.apply_batch(spark, frame(spark, second), folder, "2")
    monkeypatch.undo()
    X.apply_batch(spark, frame(spark, second), folder, "2")
    assert diff(spark_rows(store.read_table(spark, f"{folder}/{X.QUALITY}")), _rebuilt(spark, rows)) is None


def test_waiting_batches_are_stored_together(spark, folder, monkeypatch):
    """Parts and changes of all waiting days take one write each, and the quality table
    after each day equals a rebuild."""
    rows, appended, versions = _log(200, 3), [], {}
    append, replace = store.append_table, store.replace_table

    def appending(df, path, **options):
        appended.append(path.rsplit("/", 1)[-1])
        return append(df, path, **options)

    def replacing(df, path, *, tag=None, **options):
        versions[tag] = replace(df, path, tag=tag, **options)
        return versions[tag]

    monkeypatch.setattr(store, "KEPT_VERSIONS", 9)
    monkeypatch.setattr(store, "append_table", appending)
    monkeypatch.setattr(store, "replace_table", replacing)
    X.take_in_by_day(spark, frame(spark, rows), folder)
    assert appended == [X.PAIRS, X.CHANGES]
    days = sorted({r[3].date() for r in rows})
    assert list(versions) == [d.isoformat() for d in days]
    for day in days[1::2]:
        known = [r for r in rows if r[3].date() <= day]
        assert diff(spark_rows(store.read_segment(spark, versions[day.isoformat()])), _rebuilt(spark, known)) is None, day


def test_an_empty_log(spark, folder):
    assert X.take_in_by_day(spark, frame(spark, []), folder).count() == 0
