"""Source mixing against targets worked out by repeated sharing."""

import random
import re
from collections import Counter, defaultdict

from vidpulse.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, place int, target double"


def _plain_targets(sizes, weights, share, most):
    """Shares out by weight, stops full sources, and shares out the rest anew."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, still = {}, share * sum(sizes.values()), set(names)
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in still}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        still -= full
    return target


def _rows(seed=4):
    rng = random.Random(seed)
    sources = [None, "", "a", "B", "é", "z", "hot"] + ["hot"] * 9
    texts = [None, "", " \t\n", "one", "x" * 100_000, "w " * 30_000, "a b c d", "t\u000bw\u000co"]
    texts += ["word " * rng.randint(1, 400) for _ in range(900)]
    return [(i, t, rng.choice(sources), "clash", 7, 0.5) for i, t in enumerate(texts)]


def test_words_taken_come_near_the_targets(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in mixing.copies(docs).collect()}
    assert sorted(got) == [r[0] for r in rows]
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    by_source = defaultdict(list)
    for i, _, source, *_ in rows:
        by_source[source].append(i)
    totals = {s: sum(size[i] for i in ids) for s, ids in by_source.items()}
    targets = _plain_targets(totals, mixing.WEIGHTS, 1.5, 2)
    assert any(abs(targets[s] - 2 * totals[s]) < 1e-6 for s in targets)  # a full source is among them
    for source, ids in by_source.items():
        taken = 0
        for i in ids:
            assert (got[i].size, got[i].source_size) == (size[i], totals[source])
            assert abs(got[i].target - targets[source]) < 1e-6 * (1 + targets[source])
            ratio = targets[source] / totals[source] if totals[source] else 0
            assert int(ratio) <= got[i].copies <= 2 and abs(got[i].copies - ratio) < 1 + 1e-9
            taken += got[i].copies * size[i]
        assert abs(taken - targets[source]) <= max(size[i] for i in ids) + 1e-6
    again = mixing.copies(docs.repartition(5)).collect()
    assert {r.doc_id: r.copies for r in again} == {i: r.copies for i, r in got.items()}


def test_the_mix_repeats_whole_documents(spark):
    docs = spark.createDataFrame(_rows(8), SCHEMA)
    expected = {r.doc_id: r.copies for r in mixing.copies(docs, seed=3).collect() if r.copies}
    mixed = mixing.mix(docs, seed=3)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert Counter(r.doc_id for r in found) == expected
    texts = {r.doc_id: r for r in docs.collect()}
    assert all(r == texts[r.doc_id] for r in found)


def test_empty_tables_and_texts(spark):
    assert mixing.copies(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    wordless = spark.createDataFrame([(1, None, "a", "", 1, 0.0), (2, " ", None, "", 1, 0.0)], SCHEMA)
    assert [(r.size, r.target, r.copies) for r in mixing.copies(wordless).collect()] == [(0, 0.0, 0)] * 2
    twice = spark.createDataFrame([(1, "a b", "s", "", 1, 0.0)] * 2, SCHEMA)
    assert sum(r.copies for r in mixing.copies(twice).collect()) == 3
