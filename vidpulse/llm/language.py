"""Language identification by words first, then by shorter and shorter n-grams.

A known word scores each language by the log of its frequency there. A word
never seen in training falls back to its character n-grams: the longest length
of which any n-gram is known decides, and its mean log frequency counts. The
model holds a bounded number of words and is sent to every task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vidpulse.llm.batches import Memo, encoded, slices

#: Training documents of each language, at most, picked by a hash of their id.
MAX_PER_LANGUAGE = 4_000
#: Languages, words, and n-grams of each length that the model can hold. The
#: languages share the room, and the most frequent of each are learnt.
MAX_LANGUAGES = 200
MAX_WORDS = 60_000
MAX_GRAMS = 100_000
LONGEST_GRAM = 5
#: Terms that a task counts before it hands them on.
HELD_TERMS = 200_000
UNKNOWN = "und"

_LETTERS = regex.compile(r"\p{L}+")


@dataclass
class Model:
    """Log frequencies by language: one table row for each word and n-gram,
    and a last row of zeros."""

    langs: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray

    def word_rows(self, word: str) -> list[int]:
        """The table rows whose mean scores a word."""
        row = self.words.get(word)
        if row is not None:
            return [row]
        framed, grams = f"^{word}$", self.grams
        for n in range(LONGEST_GRAM, 0, -1):
            found = [grams[g] for i in range(len(framed) - n + 1) if (g := framed[i : i + n]) in grams]
            if found:
                return found
        return [len(self.table) - 1]

    def token_rows(self, token: bytes) -> tuple[list[int], list[float], int]:
        """Rows and weights that score a token between white space, and its
        number of words."""
        text = token.decode("utf-8", "replace").lower()
        words = [text] if text.isalpha() else _LETTERS.findall(text)
        rows, weights = [], []
        for w in words:
            found = self.word_rows(w)
            rows += found
            weights += [1 / len(found)] * len(found)
        return (rows, weights, len(words)) if words else ([len(self.table) - 1], [0.0], 0)

    def token_scores(self, found: list[tuple[list[int], list[float], int]]) -> np.ndarray:
        """For each of ``token_rows``: scores by language, then words."""
        rows = np.fromiter(chain.from_iterable(f[0] for f in found), np.int64)
        weights = np.fromiter(chain.from_iterable(f[1] for f in found), float)
        starts = np.cumsum([0] + [len(f[0]) for f in found[:-1]])
        sums = np.add.reduceat(self.table[rows] * weights[:, None], starts)
        return np.column_stack([sums, [f[2] for f in found]])


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Smoothed over all entries, so that each language's frequencies add up to
    one, however few words of it are known."""
    return np.log((counts + 0.1) / (counts.sum(axis=0, dtype=float) + 0.1 * len(counts))).astype(np.float32)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted words as terms of size 0, and their n-grams, counted once for each
    place in a different word, as terms of size n."""
    found: Counter[tuple[str, int, str]] = Counter()

    def batch() -> pa.RecordBatch:
        langs, sizes, terms = zip(*found) if found else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(terms, pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(found.values(), pa.int64())], names=["lang", "size", "term", "count"])

    for b in batches:
        for lang, word, count in zip(*(c.to_pylist() for c in b.columns)):
            found[lang, 0, word] = count
            framed = f"^{word}$"
            for n in range(1, LONGEST_GRAM + 1):
                found.update((lang, n, framed[i : i + n]) for i in range(len(framed) - n + 1))
                if len(found) >= HELD_TERMS:
                    yield batch()
                    found.clear()
    yield batch()


def _share(sizes: list[int], total: int) -> int:
    """The most that each may keep so that all together keep ``total``: what the
    small ones leave goes to the others."""
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) > total:
            return total // (len(sizes) - i)
        total -= size
    return max(sizes)


def _most_frequent(terms: DataFrame) -> list[Row]:
    """Each language's most frequent terms of each size.

    Where only some of the equally frequent terms fit, a hash picks them, so no
    language's terms have to be sorted in one task."""
    levels: dict[int, dict[str, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    for r in terms.groupBy("size", "lang", "count").agg(F.count("*").alias("terms")).collect():
        levels[r["size"]][r["lang"]].append((r["count"], r["terms"]))
    borders = []
    for size, by_lang in levels.items():
        share = _share([sum(n for _, n in x) for x in by_lang.values()], MAX_GRAMS if size else MAX_WORDS)
        for lang, found in by_lang.items():
            left, border = share, (0, 0.0)
            for count, n in sorted(found, reverse=True):
                if n > left:
                    border = (count, left / n)
                    break
                left -= n
            borders.append((size, lang, *border))
    if not borders:
        return []
    limits = terms.sparkSession.createDataFrame(borders, "size int, lang string, least long, part double")
    place = F.pmod(F.xxhash64("term"), F.lit(1 << 30)) / (1 << 30)
    kept = (F.col("count") > F.col("least")) | ((F.col("count") == F.col("least")) & (place < F.col("part")))
    return terms.join(F.broadcast(limits), ["size", "lang"]).where(kept).select("lang", "size", "term", "count").collect()


def fit(labelled: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> Model:
    """A model from rows of (doc_id, text, lang); null languages are ignored."""
    rows = labelled.where(F.col("lang").isNotNull())
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not sizes:
        return Model([], {}, {}, np.zeros((1, 0)))
    step = 1 << 30
    part = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], int(step * min(1.0, max_per_language / r["count"])))])
    terms = (
        rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) < part[F.col("lang")])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .count()
        .mapInArrow(_terms, "lang string, size int, term string, count long")
        .groupBy("lang", "size", "term")
        .agg(F.sum("count").alias("count"))
        .persist()
    )
    found = _most_frequent(terms)
    terms.unpersist()
    # Languages whose sampled texts hold no word can't be told from any other.
    langs = sorted({r["lang"] for r in found})
    places = {x: i for i, x in enumerate(langs)}
    numbers: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    for r in found:
        numbers[r["size"]].setdefault(r["term"], len(numbers[r["size"]]))
    counts = [np.zeros((len(x), len(langs)), np.float32) for x in numbers]
    for r in found:
        counts[r["size"]][numbers[r["size"]][r["term"]], places[r["lang"]]] = r["count"]
    words, *grams = numbers
    return Model(
        langs,
        words,
        {g: i + len(words) for i, g in enumerate(chain.from_iterable(grams))},
        np.concatenate([*map(_log_frequencies, counts), np.zeros((1, len(langs)), np.float32)]),
    )


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    ``und`` with score 0 where the text is null or has no letter, or where the
    model has learnt no language. Ties go to the first language by name. The
    score is the language's share of the posterior, all languages being equally
    likely beforehand."""
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        memo = Memo(model.token_rows, 200_000)
        for b in slices(batches):
            texts = [t.split() for t in encoded(b)]
            tokens = {t: i for i, t in enumerate(set().union(*texts))}
            table = model.token_scores([memo[t] for t in tokens or [b""]])
            numbers = [np.fromiter(map(tokens.__getitem__, t), np.int64, len(t)) for t in texts]
            langs, scores = [], []
            for n in numbers:
                sums = table[n].sum(axis=0)
                if sums[-1] and model.langs:
                    odds = np.exp(sums[:-1] - sums[:-1].max())
                    langs.append(model.langs[int(odds.argmax())])
                    scores.append(float(odds.max() / odds.sum()))
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return picked.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
