"""Packing of tokenised documents into training sequences of one length.

Whole windows are cut off long documents first. What is left has a length below
the window, and only the number of pieces of each length matters for the plan:
combinations of up to three lengths that fill a window exactly are enumerated,
and non-negative least squares finds how often to repeat each so that together
they use up the histogram. The counts are rounded, and the few pieces left over
are packed greedily. The plan has a bounded size whatever the corpus; pieces
then find their place in it by their rank among those of their length.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidpulse.llm.batches import slices, split_words, written

WINDOW = 2048
#: Id that ends every document.
END = 1
#: Sweeps of the least-squares solver over all combinations.
SWEEPS = 12
#: Words whose ids a task remembers, at about 200 bytes each.
KNOWN_WORDS = 1_500_000

_ID = 4  # bytes


class WordTokenizer:
    """Ids of whole texts, by words that are encoded once and remembered.

    The vocabulary never joins what a single space begins with what precedes
    it, so texts can be cut before such spaces without changing any id. Nearly all
    words follow a single space and are known by what comes after it. Any other
    part of a text is known by a space and then itself."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, names)) or "(?!)").search
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self.begins_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.begins_word[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith(space)]] = True
        self.known: dict[str, bytes] = {}

    def _parts(self, word: str) -> tuple[str, str]:
        """A word and the marks after it, which the vocabulary never joins. The name
        of a special token is one id, so a word that holds one stays whole."""
        stem = word.rstrip(punctuation)
        if not stem or not stem[-1].isalnum() or self.special(word):
            return word, " "
        return stem, " " + word[len(stem) :]

    def _learn(self, new: list[str]) -> None:
        """Encodes words. Plain ones, letters or digits after a space, go as running
        text, in which each begins with the next id that stands for a space."""
        plain = [w for w in new if w.isalnum()]
        for at in range(0, len(plain), 2000):
            part = plain[at : at + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            begins = (np.flatnonzero(self.begins_word[ids]) * _ID).tolist()
            data = ids.tobytes()
            self.known.update(zip(part, map(data.__getitem__, map(slice, begins, [*begins[1:], len(data)])), strict=True))
        other = [w for w in new if w not in self.known]
        for at in range(0, len(other), 10_000):
            part = other[at : at + 10_000]
            texts = [w[1:] if w[:1] == " " else " " + w for w in part]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()

    @staticmethod
    def _split(text: str) -> list[str]:
        """What the words of a text are known by."""
        parts = text.split(" ")
        if "" not in parts[1:]:
            parts[0] = " " + parts[0]
            return parts
        return [w[1:] if w[:1] == " " and w[1:2].strip(" ") else " " + w for w in split_words(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = [self._split(t) for t in texts]
        words = set().union(*split)
        if len(self.known) > KNOWN_WORDS:  # frequent words are among those at hand, and stay
            self.known = {w: self.known[w] for w in words if w in self.known}
        unseen = words.difference(self.known)
        marked = {w: self._parts(w) for w in unseen if not w[-1:].isalnum()}
        unseen.difference_update(marked)
        self._learn(list(unseen.union(*marked.values()).difference(self.known)))
        for word, (stem, marks) in marked.items():
            self.known[word] = self.known[stem] + self.known[marks]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
    return WordTokenizer(definition)


def cut_into_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW) -> DataFrame:
    """Pieces of at most ``window`` ids: doc_id, start, length, ids_crc32,
    doc_tokens, and the piece's rank among those of its length in its ``part``.
    """
    picked = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["start", "length", "ids_crc32", "doc_tokens", "rank", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = _tokenizer(shared.value), TaskContext.get().partitionId(), Counter()
        last = np.array([END], "<u4").tobytes()
        for b in slices(batches):
            row, pieces = [], []
            for k, ids in enumerate(tokenizer.encode(b.column("text").to_pylist())):
                ids += last
                total = len(ids) // _ID
                for start in range(0, total, window):
                    size = min(window, total - start)
                    row.append(k)
                    pieces.append((start, size, crc32(ids[start * _ID : (start + size) * _ID]), total, seen[size], part))
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(pa.array(row)), *[pa.array(x, pa.int64()) for x in zip(*pieces)]], names=["doc_id", *names]
            )

    return picked.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names))


@dataclass(frozen=True)
class Pattern:
    """Lengths that share a sequence, in order, and the number of sequences."""

    lengths: tuple[int, ...]
    times: int


def combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of one to three lengths, zeros first, that add up to the window and
    occur in the histogram ``counts`` (indexed by length)."""
    window = len(counts) - 1
    there = np.flatnonzero(counts > 0)
    a, b = np.meshgrid(np.append(0, there), np.append(0, there), indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c) & ((a == 0) | (b > 0))
    fits[fits] = counts[c[fits]] > 0
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def solve(counts: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """How often to repeat each combination: non-negative least squares of the
    lengths used against ``counts``, by coordinate descent from zero.

    Shallow combinations come first, so that long pieces find a partner before
    short ones are spent on each other; equally deep ones are swept in random
    order. A combination whose lengths are used up stays at zero, so few get a
    share."""
    rest = counts.astype(float).tolist()
    rest[0] = 0.0
    uses = [tuple(Counter(x for x in row if x).items()) for row in combos.tolist()]
    norms = [sum(n * n for _, n in u) for u in uses]
    x = [0.0] * len(uses)
    depth = (combos > 0).sum(axis=1)
    order = np.lexsort((np.random.default_rng(11).random(len(uses)), depth)).tolist()
    for _ in range(SWEEPS):
        active = []
        for s in order:
            step = 0.0
            for size, n in uses[s]:
                step += n * rest[size]
            step = max(step / norms[s], -x[s])
            if step:
                x[s] += step
                for size, n in uses[s]:
                    rest[size] -= n * step
            if x[s] > 0:
                active.append(s)
        order = active
    return np.array(x)


def plan(counts: np.ndarray) -> list[Pattern]:
    """Patterns that use every piece of the histogram ``counts`` exactly once."""
    window, left = len(counts) - 1, counts.astype(np.int64).copy()
    left[0] = 0
    combos = combinations(left)
    shares = solve(left, combos)
    out = []

    def take(lengths: tuple[int, ...], most: int | None = None) -> None:
        uses = Counter(lengths)
        times = min(int(left[size]) // n for size, n in uses.items())
        times = times if most is None else min(times, most)
        if times > 0:
            out.append(Pattern(lengths, times))
            for size, n in uses.items():
                left[size] -= n * times

    for s in np.argsort(-shares, kind="stable"):
        if shares[s] < 0.5:
            break
        take(tuple(int(v) for v in combos[s][::-1] if v), int(np.rint(shares[s])))
    while left.any():  # the longest piece first, then the longest that still fits
        lengths, room, free = [], window, left.copy()
        while room and len(fitting := np.flatnonzero(free[: room + 1])):
            size = int(fitting[-1])
            lengths.append(size)
            free[size] -= 1
            room -= size
        take(tuple(lengths))
    return out


def pack(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    ``definition`` is the JSON text of a tokenizer. Returns doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id and offset. A null or empty text
    is one piece with the end id alone. Repeated rows are packed each on its
    own; an empty table gives an empty result."""
    spark = docs.sparkSession
    pieces = written(cut_into_pieces(docs, definition, id_col, text_col, window), "token-pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(window + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # one row for each length at most
        counts[r["length"]] = r["count"]
    slots, sequence, used = [], 0, Counter()
    for p in plan(counts):
        offset = 0
        for size in p.lengths:
            slots.append((size, used[size], used[size] + p.times, sequence, offset))
            used[size] += p.times
            offset += size
        sequence += p.times
    table = spark.createDataFrame(slots, "length long, from_rank long, to_rank long, first_sequence long, offset long")
    before = by_part.select(
        "length", "part",
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"),
    )
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(
        F.broadcast(table),
        (ranked["length"] == table["length"]) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")),
    )
    return placed.select(
        "doc_id", "start", ranked["length"], "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset",
    )
