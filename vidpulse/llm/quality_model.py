"""A quality classifier: logistic regression over hashed word n-grams.

Words and pairs of neighbouring words are hashed into a fixed number of
weights. Training follows the regularised leader (FTRL-proximal): each weight
keeps the sum of its adjusted gradients and of their squares, and is zero until
the evidence exceeds the L1 penalty. Several learners each see their own share
of the labelled documents, and their weights are averaged. A score is the
logistic function of a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import Memo, encoded, slices

BITS = 18
#: Labelled documents used for training, at most; they are picked by a hash of
#: their id, so the pick does not depend on partitioning.
MAX_LABELLED = 24_000
LEARNERS = 6
PASSES = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.001, 0.001

_PART = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff]+")
_MIX = 0x9E3779B1


def _word_hash(word: bytes) -> tuple[int, int]:
    """A hash of the word, and one of its shape: the case of its letters and
    the marks around them, which carry over to words never seen before."""
    shape = b"".join(
        (b"A" if p.isupper() and len(p) > 1 else b"a") if p[0] > 127 or p.isalnum() else p[:3]
        for p in _PART.findall(word)[:4]
    )
    return crc32(word.lower()), crc32(shape, 77)


def features(text: bytes, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Distinct weight numbers of a text and their values, of unit length.

    Features are words, word shapes, and pairs of each; a word equal to the
    one before it counts as a feature of its own. No word gives none."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    pairs = np.array([memo[w] for w in words], np.uint64)
    found = [pairs[:, 0], pairs[:, 1]]
    for k in (0, 1):
        h = pairs[:, k]
        found.append((h[:-1] * np.uint64(_MIX) + h[1:]) ^ np.uint64(k + 1))
    same = int((pairs[1:, 0] == pairs[:-1, 0]).sum())
    found.append(np.full(same, 12345, np.uint64))
    h = np.concatenate(found)
    h = (h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
    where, counts = np.unique(h.astype(np.int64), return_counts=True)
    values = np.sqrt(counts)
    return where, values / np.sqrt((values**2).sum())


class Ftrl:
    """Follow-the-regularised-leader updates of logistic regression weights."""

    def __init__(self, size: int = 1 << BITS):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, where=slice(None)) -> np.ndarray:
        z, n = self.z[where], self.n[where]
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, where: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(where)
        g = (_logistic(w @ values) - label) * values
        self.z[where] += g - (np.sqrt(self.n[where] + g * g) - np.sqrt(self.n[where])) / ALPHA * w
        self.n[where] += g * g


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _with_bias(where: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.append(where, 1 << BITS), np.append(values, 0.5)


def fit(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Weights learnt from rows of (doc_id, text, label 0 or 1).

    Rows with a null or other label are ignored; with none left, all weights
    are zero and every score is 0.5. ``max_labelled`` bounds what is read into
    the learners."""
    rows = labelled.where(F.col("label").isin(0, 1))
    n = rows.select("doc_id").count()
    step = 1 << 30
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) < int(step * min(1.0, max_labelled / max(n, 1))))
    shares = picked.select(
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(LEARNERS)).cast("int").alias("learner"),
        "doc_id", "text", F.col("label").cast("int").alias("label"),
    )

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        memo, model = Memo(_word_hash), Ftrl()
        rows = [_with_bias(*features(t, memo)) for t in encoded(table.combine_chunks().to_batches()[0])]
        labels = table.column("label").to_pylist()
        order = np.random.default_rng(7)
        for _ in range(PASSES):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i], labels[i])
        w = model.weights().astype("<f4")
        return pa.table({"weights": pa.array([w.tobytes()], pa.binary()), "seen": pa.array([len(rows)], pa.int64())})

    learnt = shares.groupBy("learner").applyInArrow(learn, "weights binary, seen long").collect()
    if not learnt:
        return np.zeros((1 << BITS) + 1)
    total = sum(r.seen for r in learnt)
    return sum(np.frombuffer(r.weights, "<f4").astype(float) * (r.seen / total) for r in learnt)


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every document; empty texts get the bias."""
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    packed = weights.astype("<f4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, w = Memo(_word_hash), packed.astype(float)
        for b in slices(batches):
            found = []
            for text in encoded(b):
                where, values = _with_bias(*features(text, memo))
                found.append(float(_logistic(w[where] @ values)))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return picked.mapInArrow(run, f"doc_id {kind}, score double")
