"""Sampled segmentations of texts into the pieces of a SentencePiece model.

Training on several segmentations of the same text makes a language model
robust. All ways to split a word into known pieces form a lattice. A forward
pass sums the weight of all paths to each place in the word; sampling then walks
backwards, choosing each piece by its share of that sum, which draws whole
segmentations with their exact probability. The random numbers of a row come
from its key, so any run on any cluster gives the same pieces. Characters
without a piece are spelled in bytes, and decoding returns the text unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vidpulse.llm.batches import slices, split_words

#: Exponent of the piece weights: 0 draws all segmentations alike, and larger
#: values prefer frequent pieces more and more.
SHARPNESS = 1.0
SEED = 0
#: Longer words are cut, which keeps the weight of a path within a double.
LONGEST_WORD = 64

_HASH = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A random function of 64-bit counters."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


class PieceSampler:
    """The piece lattice of a model, and its inverse.

    All words of a batch share one lattice. Its nodes are the places in a word,
    and its edges the pieces between them."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        sp = SentencePieceProcessor(model_proto=model)
        bytes_of: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        #: By length and hash: every piece, and with id -1 every start of one.
        by_length: dict[int, dict[int, tuple[int, float]]] = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i):
                bytes_of.append(b"")
            else:
                text = piece.replace("▁", " ")
                # Scores of merge-based models are ranks; by Zipf's law a
                # piece's frequency falls with its rank.
                weight = (1.0 - min(sp.get_score(i), 0.0)) ** -sharpness
                h = 0
                for n, c in enumerate(text, 1):
                    h = (h * int(_HASH) + ord(c)) % (1 << 64)
                    by_length.setdefault(n, {}).setdefault(h, (-1, 0.0))
                by_length[len(text)][h] = (i, weight)
                bytes_of.append(text.encode())
        self.bytes_of = pa.array(bytes_of, pa.large_binary())
        self.known = {}
        for n, found in sorted(by_length.items()):
            hashes = sorted(found)
            ids, weights = zip(*map(found.__getitem__, hashes))
            self.known[n] = (np.array(hashes, np.uint64), np.array(ids), np.array(weights))
        self.rarest = min((w[w > 0].min() for _, _, w in self.known.values() if w.any()), default=1.0)

    def _edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """(end node, start node, piece, weight) of all pieces in the words.

        A word of n characters has n + 1 nodes. A character without a piece
        gets an edge with -1 minus its code."""
        codes = _codes("".join(words))
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))  # characters up to the word's end
        at, hashes, edges = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        single = np.zeros(len(codes), bool)
        for n, (table, ids, weights) in self.known.items():
            long = rest[at] >= n
            at, hashes = at[long], hashes[long] * _HASH + codes[at[long] + n - 1]
            k = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
            started = table[k] == hashes  # others begin no longer piece either
            at, hashes, k = at[started], hashes[started], k[started]
            whole = ids[k] >= 0
            edges.append((at[whole] + n, at[whole], ids[k[whole]], weights[k[whole]]))
            if n == 1:
                single[at[whole]] = True
        none = np.flatnonzero(~single)
        edges.append((none + 1, none, -1 - codes[none].astype(np.int64), np.full(len(none), self.rarest)))
        end, start, piece, weight = (np.concatenate(x) for x in zip(*edges))
        return end + word[start], start + word[start], piece, weight

    def sample(self, words: list[str], chosen: np.ndarray, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments the words ``words[chosen]``; the draws depend on ``counters``.

        Returns the pieces one after another, and their number for each word."""
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes + 1) - sizes - 1
        end, start, piece, weight = self._edges(words)
        word_of = np.repeat(np.arange(len(words)), sizes + 1)
        depth = end - first[word_of[end]]
        order = np.argsort(depth * len(word_of) + end)
        sums = np.zeros(len(word_of))
        sums[first] = 1.0
        for group in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):  # forward: all words one character on
            weight[group] *= sums[start[group]]
            ends = end[group]
            turn = np.flatnonzero(np.diff(ends, prepend=-1))
            sums[ends[turn]] = np.add.reduceat(weight[group], turn)
        order = np.argsort(end * LONGEST_WORD + (end - start - 1))  # no ties, so the same order everywhere
        end, start, piece = end[order], start[order].astype(np.int32), piece[order]
        share = np.cumsum(weight[order] / sums[end])  # grows by one at each node
        counts = np.bincount(end, minlength=len(word_of))
        begin = np.cumsum(counts) - counts
        rank = np.cumsum(counts > 0) - 1

        node, base = first[chosen] + sizes[chosen], first[chosen]
        active, steps = np.argsort(chosen), []  # by word, so that memory is read in order
        active = active[node[active] > base[active]]
        lengths = np.zeros(len(chosen), np.int64)
        while len(active):  # backward: one piece of every unfinished word
            at = node[active]
            draw = (_mixed(counters[active] + np.uint64(len(steps))) >> np.uint64(11)) / 2.0**53  # in [0, 1)
            k = begin[at]
            several = np.flatnonzero(counts[at] > 1)
            some = at[several]
            found = np.searchsorted(share, rank[some] + draw[several], "right")
            k[several] = np.clip(found, begin[some], begin[some] + counts[some] - 1)
            steps.append((active, piece[k]))
            lengths[active] += 1
            node[active] = start[k]
            active = active[start[k] > base[active]]
        out = np.zeros(int(lengths.sum()), np.int64)
        last = np.cumsum(lengths) - 1
        for back, (which, found) in enumerate(steps):
            out[last[which] - back] = found
        return out, lengths

    def encode(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One sampled segmentation of each text, after the space that starts
        every text: all ids one after another, and their number for each text."""
        split = []
        for text in texts:
            words = split_words(" " + text)
            if max(map(len, words)) > LONGEST_WORD:
                words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
            split.append(words)
        number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        counts = np.array([len(words) for words in split])
        chosen = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        text = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(chosen)) - np.repeat(np.cumsum(counts) - counts, counts)
        counters = _mixed(seeds[text] * _HASH + place.astype(np.uint64))
        pieces, lengths = self.sample(list(number), chosen, counters)
        per_text = np.bincount(text, lengths, len(texts)).astype(np.int64)
        spelled = np.flatnonzero(pieces < 0)
        if len(spelled):
            owner = np.repeat(np.arange(len(texts)), per_text)
            as_bytes = [chr(-1 - c).encode("utf-8", "replace") for c in pieces[spelled].tolist()]
            width = np.ones(len(pieces), np.int64)
            width[spelled] = [len(b) for b in as_bytes]
            begin = np.cumsum(width) - width
            ids = np.repeat(pieces, width)
            places = np.repeat(begin[spelled], width[spelled])
            places += np.arange(len(places)) - np.repeat(np.cumsum(width[spelled]) - width[spelled], width[spelled])
            ids[places] = self.byte_ids[np.frombuffer(b"".join(as_bytes), np.uint8)]
            pieces, per_text = ids, np.bincount(owner, width, len(texts)).astype(np.int64)
        return pieces.astype(np.int32), per_text

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts that any segmentations came from: the reverse of ``encode``."""
        if not len(ids):
            return [""] * len(lengths)
        spelled = self.bytes_of.take(pa.array(ids))
        _, offsets, data = spelled.buffers()
        places = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        data = memoryview(data)
        return [str(data[a + 1 : b], "utf-8", "replace") for a, b in zip(places, places[1:])]  # less the opening space


@lru_cache(maxsize=1)
def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    return PieceSampler(model, sharpness)


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
           sharpness: float = SHARPNESS) -> DataFrame:
    """doc_id and ``ids``, one sampled segmentation of every whole text.

    The draw depends on ``seed`` and the id alone, so repeated rows are split
    alike. A null text gives null ids; an empty one is the opening space."""
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(shared.value, sharpness)
        for b in slices(batches):
            texts = b.column("text")
            seeds = np.array([crc32(f"{seed}:{i}".encode()) for i in b.column("doc_id").to_pylist()], np.uint64)
            ids, lengths = sampler.encode(texts.fill_null("").to_pylist(), seeds)
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            found = pa.ListArray.from_arrays(ends, pa.array(ids), mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), found], names=["doc_id", "ids"])

    return picked.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and the text of each row of ``encode``; null ids give null."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(shared.value, SHARPNESS)
        for b in batches:
            for k in range(0, b.num_rows, 500):
                part = b.slice(k, 500)
                ids = part.column("ids")
                some = ids.is_valid().to_numpy(zero_copy_only=False)
                found = np.full(len(part), None)
                lengths = pc.list_value_length(ids.drop_null()).to_numpy()
                found[some] = sampler.decode(ids.flatten().to_numpy(), lengths)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
