"""Quality rules with thresholds that follow each language and source.

Fixed limits drop clean documents of unusual sources and keep junk of others.
Here every measured share gets an upper fence from the quantiles of its own
language and source. The quantiles come from KLL sketches, which merge: one
aggregation sketches each pair, and the sketches of small pairs are merged into
that of their language, and of small languages into that of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import encoded, slices, written

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
#: Documents a group needs for thresholds of its own.
MIN_GROUP = 200
#: The fence starts from this quantile of the group. It lies ``SPREADS`` times the
#: quantile's distance from the median above it, or the share's margin if that is more.
UPPER = 0.8
SPREADS = 2.0
#: Measured shares and their least margins.
SHARES = {"symbol_share": 0.03, "shout_share": 0.25, "repeat_share": 0.25, "dup_line_share": 0.5}

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total, covered = 0, 0  # covered: first word not yet counted
    for i, w in enumerate(windows):
        if found[w] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measure(text: bytes) -> tuple[int, int, int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, repeated words,
    capital letters A-Z and lines with a word."""
    words = text.split()
    solid = text.translate(None, _SPACE)
    chars = len(solid.decode("utf-8", "replace"))
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (
        len(words),
        chars,
        len(solid) - len(solid.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(solid) - len(solid.translate(None, _CAPITALS)),
        len(lines),
    )


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row per document: id, the two grouping columns and its counts."""
    picked = docs.select(
        F.col(id_col).alias("doc_id"), F.col(by[0]).cast("string").alias("lang"),
        F.col(by[1]).cast("string").alias("source"), F.col(text_col).alias("text"),
    )
    names = [*_COUNTS, "n_capitals", "n_lines"]
    kept = picked.drop("text").schema
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + "".join(f", {n} long" for n in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = list(zip(*map(measure, encoded(b))))
            yield pa.RecordBatch.from_arrays(
                [b.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(x, pa.int64()) for x in found],
                names=["doc_id", "lang", "source", *names],
            )

    return picked.mapInArrow(run, schema)


def _shares() -> dict[str, Column]:
    def share(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "shout_share": share("n_capitals", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    }


def _fence(sketch: Column, margin: float) -> Column:
    mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, UPPER))
    return high + F.greatest(F.lit(SPREADS) * (high - mid), F.lit(margin))


def thresholds(measured: DataFrame) -> DataFrame:
    """Upper fences of each share for every (lang, source), null being a value.

    Documents that fail the fixed rules are left out of the sketches."""
    sound = measured.where(~base_failed())
    pairs = written(
        sound.select("lang", "source", *[c.alias(n) for n, c in _shares().items()])
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in SHARES]),
        "quality-sketches",
    )

    def merged(df: DataFrame, suffix: str) -> list[Column]:
        return [F.sum("n").alias(f"n{suffix}")] + [F.kll_merge_agg_double(n).alias(f"{n}{suffix}") for n in SHARES]

    by_lang = pairs.groupBy(F.col("lang").alias("of_lang")).agg(*merged(pairs, "_lang"))
    overall = pairs.agg(*merged(pairs, "_all"))
    joined = pairs.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left").crossJoin(overall)
    fences = []
    for name, margin in SHARES.items():
        sketch = (
            F.when(F.col("n") >= MIN_GROUP, F.col(name))
            .when(F.col("n_lang") >= MIN_GROUP, F.col(f"{name}_lang"))
            .otherwise(F.col(f"{name}_all"))
        )
        fences.append(_fence(sketch, margin).alias(f"max_{name}"))
    return joined.select(F.col("lang").alias("t_lang"), F.col("source").alias("t_source"), *fences)


def base_failed() -> Column:
    """The fixed rules: too few words, or most of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MAX_REPEAT_SHARE)
    )


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The counts of every document and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept. A null or empty text has no words and
    fails the fixed rules; an empty table gives an empty result; repeated rows
    are judged each on its own."""
    measured = written(measure_documents(docs, id_col, text_col, by), "quality-counts")
    limits = thresholds(measured)
    judged = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("t_lang")) & F.col("source").eqNullSafe(F.col("t_source")),
        "left",
    )
    within = F.lit(True)
    for name, share in _shares().items():
        within = within & F.coalesce(share <= F.col(f"max_{name}"), F.lit(True))
    return judged.select("doc_id", *_COUNTS, base_failed().alias("base_failed"), (~base_failed() & within).alias("kept"))


def keep_good(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that the rules reject.

    Rows that share an id, null included, go together if one is rejected."""
    out = judge(docs, id_col).where(~F.col("kept")).select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(out, docs[id_col].eqNullSafe(F.col("_rejected")), "left_anti")
