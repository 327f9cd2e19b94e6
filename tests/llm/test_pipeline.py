"""The document pipeline end to end on a few made-up documents."""

import random

import corpus_pipeline


def test_stages_hand_on_what_they_keep(spark, folder):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(120))
    first, second = text(), text()
    rows = [(1, first), (2, first), (3, second), (4, text() + " " + second[:300]), (5, "too short"), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    left, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, folder).write.parquet(f"{folder}/{k}")
        left = spark.read.parquet(f"{folder}/{k}")
        assert left.columns == docs.columns, name
        kept.append(sorted(r.doc_id for r in left.select("doc_id").collect()))
    assert kept == [[1, 2, 3, 4], [2, 3, 4], [2, 3, 4], [2, 3, 4]]
    assert second[:300] not in left.where("doc_id = 4").first().text
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {2, 3, 4}
