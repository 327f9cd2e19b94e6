"""The corpus jobs over an input folder: whole tables, folds and derived columns."""

from zlib import crc32

from conftest import data_dir
from vidpulse.llm import queries


def test_new_jobs_cover_their_whole_tables(spark):
    source = f"{data_dir()}/odd"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "source", "lang").collect()}
    mix = queries.source_mix(spark, source)
    assert mix.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = mix.collect()
    assert {r.doc_id for r in rows} == set(docs) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    audit = queries.source_divergence(spark, source)
    assert audit.columns == ["lang", "source", "part", "item", "value", "rank"]
    pairs = audit.where("part = 'pair'").select("lang", "source").distinct().count()
    assert pairs == len({(r.lang or "", r.source or "") for r in docs.values()})
    clusters = queries.vector_clusters(spark, source)
    usable = spark.read.parquet(f"{source}/embeddings.parquet").where("size(embedding) = 64 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x))")
    assert clusters.count() == usable.count() and clusters.select("cluster").distinct().count() == 16


def test_learnt_jobs_hold_out_their_folds(spark):
    source = f"{data_dir()}/sf0.001"
    fold = lambda i, n: crc32(str(i).encode()) % n
    languages = queries.document_languages(spark, source).collect()
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and 0 <= r.score <= 1 for r in languages)
    scores = queries.document_quality_scores(spark, source).collect()
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) and r.predicted == int(r.score >= 0.7) for r in scores)


def test_segmentations_decode_to_the_documents(spark):
    source = f"{data_dir()}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet").selectExpr("doc_id", "sha2(text, 256) AS text_sha256")
    found = queries.document_pieces(spark, source).join(docs, "doc_id")
    assert found.count() == docs.count()
    assert found.where("NOT (decoded_sha256 <=> text_sha256)").count() == 0
