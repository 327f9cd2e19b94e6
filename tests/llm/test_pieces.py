"""Sampled segmentations: lossless, reproducible and drawn as often as they should be."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from vidpulse.llm import pieces
from vidpulse.llm.queries import piece_model

TEXTS = [None, "", " ", "   ", "the cat", " the  cat ", "a\nb\tc", "été ▁ 漢字 😀", "x" * 5000, "word " * 30_000, "the cat"]


@pytest.fixture(scope="module")
def sampler():
    return pieces.PieceSampler(piece_model())


def test_decoding_gives_the_texts_back(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    encoded = pieces.encode(docs, piece_model())
    assert {r.doc_id: r.text for r in pieces.decode(encoded, piece_model()).collect()} == dict(enumerate(TEXTS))
    model = SentencePieceProcessor(model_proto=piece_model())
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert all(model.decode(ids[i]) == TEXTS[i] for i in (1, 4, 5, 6, 8))
    again = {r.doc_id: r.ids for r in pieces.encode(docs.repartition(5), piece_model()).collect()}
    assert again == ids
    other = {r.doc_id: r.ids for r in pieces.encode(docs, piece_model(), seed=1).collect()}
    assert other[9] != ids[9]
    assert pieces.encode(docs.limit(0), piece_model()).count() == 0


def test_segmentations_come_with_their_exact_probability(sampler):
    word, n = " sting", 40_000
    model = SentencePieceProcessor(model_proto=piece_model())
    flat = pieces.PieceSampler(piece_model(), sharpness=0.3)
    weights = {}
    for i in range(model.get_piece_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            weights[model.id_to_piece(i).replace("▁", " ")] = (i, (1 - model.get_score(i)) ** -0.3)
    expected = {}
    for cuts in product([False, True], repeat=len(word) - 1):
        parts, last = [], 0
        for k in [k + 1 for k, cut in enumerate(cuts) if cut] + [len(word)]:
            parts.append(word[last:k])
            last = k
        if all(p in weights for p in parts):
            expected[tuple(weights[p][0] for p in parts)] = np.prod([weights[p][1] for p in parts])
    ids, lengths = flat.encode([word[1:]] * n, np.arange(n, dtype=np.uint64))
    ends = np.cumsum(lengths)
    found = Counter(tuple(ids[b - a : b].tolist()) for a, b in zip(lengths, ends))
    total = sum(expected.values())
    assert set(found) <= set(expected) and len(found) > 5
    for path, weight in expected.items():
        p = weight / total
        assert abs(found[path] / n - p) < 5 * (p * (1 - p) / n) ** 0.5 + 1e-4
