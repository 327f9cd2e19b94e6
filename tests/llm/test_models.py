"""Held-out accuracy and odd rows of the language and quality models."""

import random

import numpy as np
from vidpulse.llm import language, quality_model

# Invented words of two made-up languages.
WORDS = {"aa": ["balo", "miro", "teno", "saru", "lomi", "rano"], "bb": ["krst", "plim", "vrok", "strup", "gnek", "brul"]}


def _texts(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", ".", "a"]) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, _texts(rng, x, 30), x) for i, x in enumerate(["aa", "bb"] * 60)] + [(500, "balo", None)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(1, "BALO Miro", "aa"), (2, "vrokk, gnekk", "bb"), (3, None, "und"), (4, " 12 !? ", "und"), (5, "", "und"), (6, "krst " * 90_000, "bb"), (None, "saruu", "aa")]
    docs = spark.createDataFrame([(i, t, x) for i, t, x in unseen], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert {i: got[i].lang_pred for i, _, _ in unseen} == {i: x for i, _, x in unseen}
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_languages_with_few_words_or_without_spaces(spark, monkeypatch):
    # Made-up texts: "cc" has one short text, and "dd" writes long runs of letters that hardly recur.
    monkeypatch.setattr(language, "MAX_WORDS", 60)
    rng = random.Random(3)
    runs = lambda: "\u3002".join("".join(chr(0x4E00 + int(rng.random() ** 2 * 200)) for _ in range(12)) for _ in range(20))
    rows = [(i, _texts(rng, x, 30), x) for i, x in enumerate(["aa", "bb"] * 60)] + [(200, "zuhi quexo", "cc"), (201, "12", "ee")]
    rows += [(300 + i, runs(), "dd") for i in range(60)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(i, _texts(rng, x, 30), x) for i, x in enumerate(["aa", "bb"] * 10)] + [(30, "quexo zuhi", "cc")] + [(40 + i, runs(), "dd") for i in range(10)]
    got = language.identify(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: x for i, _, x in unseen}
    assert len(model.words) <= 80


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    good = lambda: _texts(rng, "aa", 50)
    bad = lambda: " ".join(w + "&&&" for w in _texts(rng, "aa", 50).split())
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(600)] + [(900, "x", None), (901, None, 1), (902, "", 0)]
    weights = quality_model.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    docs = spark.createDataFrame([(i, good() if i % 2 else bad(), 0.0) for i in range(50)] + [(60, None, 0.0), (61, "", 0.0), (62, "lomi " * 90_000, 0.0)], "doc_id long, text string, score double")
    got = {r.doc_id: r.score for r in quality_model.score(docs, weights).collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(50)) >= 48
    assert got[60] == got[61] and all(0 <= s <= 1 for s in got.values())
    untrained = quality_model.fit(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert not untrained.any() and {r.score for r in quality_model.score(docs, untrained).collect()} == {0.5}


def test_updates_lower_the_loss_and_keep_rare_weights_at_zero():
    model = quality_model.Ftrl(10)
    where, values = np.array([1, 3]), np.array([0.6, 0.8])
    before = model.weights(where) @ values
    for _ in range(20):
        model.learn(where, values, 1)
    assert model.weights(where) @ values > before and model.weights()[5] == 0
