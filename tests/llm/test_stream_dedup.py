"""Exact copies against plain grouping by text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from vidpulse.llm import stream_dedup

ROWS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "A"), (7, "x" * 300_000), (8, "x" * 300_000), (9, "a "), (None, "b"), (None, "q"), (10, "b"), (10, "b")]


@pytest.fixture()
def docs(spark, folder):
    spark.createDataFrame([(i, t, 1) for i, t in ROWS], "doc_id long, text string, n long").repartition(3).write.parquet(f"{folder}/d")
    return spark.read.parquet(f"{folder}/d")


def _expected():
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[t or ""].append(i)
    return sorted(
        ((i or 0, max((x or 0 for x in groups[t or ""])), len(groups[t or ""])) for i, t in ROWS)
    )


@pytest.mark.parametrize("digest", [stream_dedup.sha256, lambda text: F.length(text) % 2])
def test_copies_equal_grouping_by_text(docs, digest):
    """The second digest is the same for many different texts."""
    found = stream_dedup.find_copies(docs, digest=digest).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found) == _expected()
    assert sum(r.kept for r in found) == len({t or "" for _, t in ROWS})
    assert all((r.doc_id or 0) == (r.keep_id or 0) for r in found if r.kept)


def test_state_carries_over_to_later_files(spark, folder):
    rows = lambda *x: spark.createDataFrame([(i, bytearray(d), str(i)) for i, d in x], "doc_id long, digest binary, place string")
    rows((1, b"p"), (2, b"q")).write.parquet(f"{folder}/in")
    assert {r.n for r in stream_dedup.fold_into_state(spark, f"{folder}/in", f"{folder}/state").collect()} == {1}
    rows((3, b"p")).write.mode("append").parquet(f"{folder}/in")
    found = stream_dedup.fold_into_state(spark, f"{folder}/in", f"{folder}/state").collect()
    assert sorted((bytes(r.digest), r.n, r.keep_id) for r in found) == [(b"p", 2, 3), (b"q", 1, 2)]


def test_one_row_of_each_text_stays(spark, docs, folder):
    kept = stream_dedup.keep_one_of_equal(docs)
    assert kept.columns == docs.columns
    assert sorted(t or "" for t, in kept.select("text").collect()) == sorted({t or "" for _, t in ROWS})
    docs.limit(0).write.parquet(f"{folder}/none")
    assert stream_dedup.find_copies(spark.read.parquet(f"{folder}/none")).count() == 0
