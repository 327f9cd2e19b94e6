"""Packed pieces against the tokenizer, and plans against their histogram."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from vidpulse.llm import packing
from vidpulse.llm.batches import split_words
from vidpulse.llm.queries import tokenizer_definition

ODD_TEXTS = ["", " ", "  ", "a  b", "a   b ", "\n a\n\nb \t c", "a   b", "it's 12 o'clock!!  ", "<|endoftext|> x", "a<|endoftext|>b.<|endoftext|>", "été ñandú", "   ", "x\n", " \n x", "a'll. b's' c'. d“. e_ f². &&& g.###", "don't\n'tis"]


def test_words_give_the_same_ids_as_whole_texts():
    whole = Tokenizer.from_str(tokenizer_definition())
    by_word = packing.WordTokenizer(tokenizer_definition())
    for text, ids in zip(ODD_TEXTS, by_word.encode(ODD_TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    end = whole.token_to_id("<|endoftext|>")
    assert np.frombuffer(by_word.encode(["so <|endoftext|>, it ends"])[0], "<u4").tolist().count(end) == 1


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(" \n\tab1'!é "), max_size=30))
def test_words_join_without_loss(text):
    assert "".join(split_words(text)) == text


def test_every_id_lies_in_one_gapless_place(spark):
    texts = [None, *ODD_TEXTS, "word " * 9000, *[f"text number {i} " * (i % 40) for i in range(300)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(4)
    rows = packing.pack(docs, tokenizer_definition()).collect()
    whole = Tokenizer.from_str(tokenizer_definition())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.WINDOW
    assert packing.pack(docs.limit(0), tokenizer_definition()).count() == 0


def test_plan_uses_each_piece_once_with_little_padding():
    counts = np.zeros(2049, np.int64)
    for size in np.random.default_rng(4).integers(1, 2049, 30_000):
        counts[size] += 1
    used, sequences = Counter(), 0
    for p in packing.plan(counts):
        assert sum(p.lengths) <= 2048
        sequences += p.times
        for size in p.lengths:
            used[size] += p.times
    assert all(used[s] == counts[s] for s in range(1, 2049))
    assert (counts * np.arange(2049)).sum() / (2048 * sequences) > 0.98
