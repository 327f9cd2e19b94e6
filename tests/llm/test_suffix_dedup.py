"""Removed passages against a plain look at every window in corpus order."""

import random

import numpy as np
import pytest

from vidpulse.llm import suffix_dedup
from vidpulse.session import session_settings


def _plain(rows):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), sum(1 for x in bytes(gone).split(b"\0") if x), kept)
    return out


def _texts():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(4)]
    texts = [None, "", "short", "y" * 99, "y" * 100, "y" * 101, "z" * 1000, "ab" * 700]
    for _ in range(40):
        p = rng.choice(passages)
        a, b = sorted(rng.sample(range(len(p)), 2))
        texts.append(word() + p[a:b] + word() + rng.choice(passages) * rng.randint(0, 2) + word())
    texts += texts[8:12]
    return texts


@pytest.mark.parametrize("crowd,block", [(500, 1 << 20), (2, 300)])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, crowd, block):
    """Also with tiny limits, so that texts are cut into blocks and common
    grams are compared window by window."""
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, doc string").repartition(5)
    got = {r["row"].doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == _plain(rows)


def test_windows_of_a_gram_meet_also_where_joins_are_planned_for_large_tables(spark, monkeypatch):
    """Spark then broadcasts small sides only once it knows their size."""
    monkeypatch.setattr(suffix_dedup, "CROWD", 12)
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=9))
    passages = [" ".join(word() for _ in range(14)) for _ in range(30)]
    # Made-up texts: the first passage stands in many, always with other words around it.
    texts = [f"{word()} {passages[0] if i % 3 else passages[i % 30]} {word()} {word()}" for i in range(300)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    large = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
        # Several tasks write and read the small files.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4000",
    }
    with session_settings(spark, large):
        found = suffix_dedup.remove_repeats(docs).collect()
    assert {r["row"].doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == _plain(rows)


def test_runs_sorted_in_parts_give_the_same_windows(monkeypatch):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh", k=180)).encode()
    gram = suffix_dedup.runs(np.frombuffer(passage, np.uint8), np.ones(81, bool))
    first, last = int(gram[2][0]), int(gram[3][0])
    texts = []
    for _ in range(60):
        a, b = sorted(rng.choices(range(first, last + 1), k=2))
        texts.append(passage[a : b + 100])
    grams = np.full(60, 4)
    whole = suffix_dedup.repeated_windows(grams, texts)
    assert len(whole[0])
    monkeypatch.setattr(suffix_dedup, "SORTED", 7)
    assert np.array_equal(suffix_dedup.repeated_windows(grams, texts), whole)


def test_odd_rows_and_text_output(spark):
    passage = "".join(chr(0xE0 + i * i % 29) for i in range(29)) + "".join(chr(0x3B1 + i * 7 % 23) for i in range(23))
    other = " ".join(map(str, range(60)))
    schema = "doc_id long, text string, spans long"
    rows = [(None, passage, 1), (1, "a" + passage + "b", 2), (2, other, 3), (2, other, 3), (3, None, 4), (4, other[3:] + "é", 5)]
    found = suffix_dedup.without_repeats(spark.createDataFrame(rows, schema))
    assert found.columns == ["doc_id", "text", "spans"]
    assert {r.spans: r.text for r in found.collect()} == {1: passage, 2: "ab", 3: other, 4: None, 5: "é"}
    assert found.count() == 6
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], schema)).count() == 0


def test_factor_lengths_equal_a_plain_search():
    rng = random.Random(5)
    text = lambda: "".join(rng.choices("ab", [9, 1], k=rng.randint(100, 160))).encode()
    texts = [text() for _ in range(12)] + [b"a" * 150, b"\0" * 120]
    texts += texts[2:4]
    grams = np.array([-5] * 7 + [3] * 9)
    number, offset, factors = suffix_dedup.previous_factors(grams, texts)
    windows = [(grams[t], texts[t][k : k + 100]) for t, k in zip(number, offset)]
    assert len(windows) == sum(len(t) - 99 for t in texts)

    def shared(a, b):
        return next((i for i in range(100) if a[i] != b[i]), 100)

    for i, (gram, window) in enumerate(windows):
        assert factors[i] == max((shared(window, w) for g, w in windows[:i] if g == gram), default=0)
