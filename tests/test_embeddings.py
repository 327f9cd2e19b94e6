"""Embedding jobs: batch choice, appends, the index and inference laws."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vidpulse.functions.encoders import EMBEDDING_DIM, ContentHashEncoder
from vidpulse.operators import embeddings as E
from vidpulse.plans import jobs as J
from vidpulse.sources import store
from vidpulse.sources import tables as TB


@pytest.fixture()
def inputs(spark):
    src = f"{data_dir()}/sf0.001"
    objects = TB.read_video_objects(spark, f"{src}/video_objects.parquet", with_content=True)
    embedded = TB.read_video_embeddings(spark, f"{src}/video_embeddings.parquet")
    return objects, embedded


def test_batch_is_the_capped_backlog(spark, inputs):
    objects, embedded = inputs
    backlog = {r.uri for r in E.unembedded_objects(objects, embedded).collect()}
    rows = E.embed_new_objects(embedded, objects, ContentHashEncoder(), limit=20).collect()
    uris = {r.uri for r in rows}
    assert len(uris) == min(20, len(backlog)) and uris <= backlog
    meta = {r.uri: r.metadata for r in objects.select("uri", "metadata").collect()}
    for r in rows:
        assert r.metadata == meta[r.uri]
        assert len(r.ml_generate_embedding_result) == EMBEDDING_DIM and r.ml_generate_embedding_status == ""
        assert r.ml_generate_embedding_end_sec > r.ml_generate_embedding_start_sec


def test_cycle_never_resends_and_indexes_new_rows(spark, inputs, folder):
    objects, embedded = inputs
    store.replace_table(embedded, J.table_in(folder, J.VIDEO_EMBEDDINGS))
    store.replace_table(E.rebuild_video_index(embedded), J.table_in(folder, J.VIDEO_INDEX))
    rows1 = J.embedding_cycle(spark, objects, folder, ContentHashEncoder(), limit=15)
    valid1 = {r.uri for r in E.index_rows(rows1).collect()}
    first = {r.uri for r in rows1.collect()}
    rows2 = J.embedding_cycle(spark, objects, folder, ContentHashEncoder(), limit=15)
    valid2 = {r.uri for r in E.index_rows(rows2).collect()}
    second = {r.uri for r in rows2.collect()}
    assert first and second and not (first & second)
    index = store.read_table(spark, J.table_in(folder, J.VIDEO_INDEX))
    indexed = {r.uri for r in index.select("uri").collect()}
    assert valid1 | valid2 <= indexed
    assert not ((first | second) - (valid1 | valid2)) & indexed
    per_uri = index.where(F.col("uri").isin(list(first))).groupBy("uri").count().collect()
    assert all(r["count"] >= 1 for r in per_uri)


def test_generate_embeddings_is_deterministic(spark, inputs):
    objects, _ = inputs
    a = E.generate_embeddings(objects.limit(5).repartition(3), ContentHashEncoder()).orderBy("uri", "ml_generate_embedding_start_sec").collect()
    b = E.generate_embeddings(objects.limit(5).repartition(2), ContentHashEncoder()).orderBy("uri", "ml_generate_embedding_start_sec").collect()
    assert [r.ml_generate_embedding_result for r in a] == [r.ml_generate_embedding_result for r in b]


def test_validation_reasons(spark):
    # Made-up embedding rows covering each rejection.
    md_ok = [("post_id", "1"), ("timestamp", None), ("canister_id", "c1")]
    rows = [
        ("u1", md_ok, [0.0] * EMBEDDING_DIM, "", 0, 10),
        ("u2", md_ok, [0.0] * 512, "", 0, 10),
        ("u3", md_ok, None, "error", 0, 10),
        ("u4", [("post_id", "1")], [0.0] * EMBEDDING_DIM, "", 0, 10),
        ("u5", None, [0.0] * EMBEDDING_DIM, "", 0, 10),
    ]
    from vidpulse.sources import schemas

    df = spark.createDataFrame(rows, schemas.VIDEO_EMBEDDINGS)
    got = {r.uri: (r.reason, r.vector_length) for r in E.validate_embeddings(df).collect()}
    assert got == {"u2": ("vector", 512), "u3": ("vector", None), "u4": ("metadata", EMBEDDING_DIM), "u5": ("metadata", EMBEDDING_DIM)}
    index = E.rebuild_video_index(df).collect()
    assert [(r.uri, r.post_id, r.timestamp, r.canister_id) for r in index] == [("u1", "1", None, "c1")]


def test_object_files_with_metadata(spark, folder):
    # Made-up stand-in video files for the test.
    for name, body in (("a.mp4", b"first"), ("b.mp4", b"second one")):
        with open(f"{folder}/{name}", "wb") as f:
            f.write(body)
    uris = {r.path for r in spark.read.format("binaryFile").load(f"{folder}/*.mp4").select("path").collect()}
    a_uri = next(u for u in uris if u.endswith("a.mp4"))
    from vidpulse.sources import schemas

    meta = spark.createDataFrame([(a_uri, [("post_id", "7")])], f"uri string, metadata {schemas.METADATA.simpleString()}")
    rows = {r.uri: r for r in TB.read_object_files(spark, f"{folder}/*.mp4", meta).collect()}
    assert {u.rsplit("/", 1)[-1]: r.size for u, r in rows.items()} == {"a.mp4": 5, "b.mp4": 10}
    assert rows[a_uri].metadata[0].value == "7"
    assert all(r.metadata is None for u, r in rows.items() if u != a_uri)


def test_rows_of_a_stopped_run_are_indexed_by_the_next(spark, inputs, folder, monkeypatch):
    objects, embedded = inputs
    store.replace_table(embedded, J.table_in(folder, J.VIDEO_EMBEDDINGS))
    store.replace_table(E.rebuild_video_index(embedded), J.table_in(folder, J.VIDEO_INDEX))
    with monkeypatch.context() as m:
        m.setattr(E, "missing_index_rows", lambda *_: 1 / 0)  # stops between the two writes
        with pytest.raises(ZeroDivisionError):
            J.embedding_cycle(spark, objects, folder, ContentHashEncoder(), limit=15)
    J.embedding_cycle(spark, objects, folder, ContentHashEncoder(), limit=15)
    valid = E.index_rows(store.read_table(spark, J.table_in(folder, J.VIDEO_EMBEDDINGS))).where("uri IS NOT NULL")
    index = store.read_table(spark, J.table_in(folder, J.VIDEO_INDEX))
    assert valid.join(index, "uri", "left_anti").count() == 0
    assert index.where("uri IS NULL").count() == E.index_rows(embedded).where("uri IS NULL").count()


def test_only_one_run_at_a_time(spark, folder, monkeypatch):
    lock = f"{folder}/x.lock"
    with J.single_run(spark, lock):
        with pytest.raises(RuntimeError):
            with J.single_run(spark, lock):
                pass
        monkeypatch.setattr(J, "LOCK_DEAD", -1)  # as if the holder had died
        with J.single_run(spark, lock):
            pass
    monkeypatch.undo()
    with J.single_run(spark, lock):
        pass
