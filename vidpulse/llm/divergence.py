"""How the sources of each language differ in their words.

Every source of a language gives each of the language's terms a probability, in
billionths and smoothed by one occurrence. Two distributions p and q differ at a
term by (p - q)² / q, rounded down. The audit reports, for every source, its
summed difference from each other source of the language, and the terms by which
it stands out most from the language as a whole.

**Pairs of sources.** Terms are cut into blocks. Each block meets the profiles of
its language's sources, and only the blocks' sums are added up.

**Outstanding terms.** A term's difference grows with its count in the source and
shrinks with its count in the language, and ties go to the earlier term. So a term
cannot be among the first k if k others are at least as frequent in the source, at
most as frequent in the language, and earlier. The terms that fewer than k others
dominate in this way are the k-skyband. Partitions keep only theirs; skybands are
merged sixteen at a time until one is left, which is then ranked exactly.

A term is a run of ASCII letters, lower-cased, and non-ASCII characters. A
language keeps terms found in at least ``min_docs`` of its documents. Null texts,
languages and sources count as empty ones.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.batches import encoded, slices, written

MIN_DOCS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
#: Distinct terms that a task counts before it passes them on.
_HELD_TERMS = 500_000
#: Rows of (source, term) in a block, and numbers in a dense part of one.
_BLOCK_ROWS = 200_000
_DENSE = 1 << 20
#: Skybands merged in one group, and rows gathered before pruning again.
_FAN_IN = 16
_GATHERED = 20_000

# Letters become lower-case ones, other ASCII characters spaces.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term by language and source: lang,
    source, term (UTF-8 bytes), n, docs. Tasks count before the shuffle."""

    def rows(held) -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, inside) in held.items():
            of = lambda text: pa.repeat(pa.scalar(text, pa.string()), len(found))
            counts = [pa.array(list(x), pa.int64()) for x in (found.values(), map(inside.__getitem__, found))]
            yield pa.RecordBatch.from_arrays([of(lang), of(source), pa.array(list(found), pa.binary()), *counts], names=[*_GROUP, "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))
        for b in slices(batches):
            for lang, source, text in zip(b.column("lang").to_pylist(), b.column("source").to_pylist(), encoded(b)):
                words = text.translate(_LETTERS).split()
                found, inside = held[lang, source]
                found.update(words)
                inside.update(set(words))
            if sum(len(found) for found, _ in held.values()) > _HELD_TERMS:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    partial = docs.select(*_GROUP, "text").mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    # One shuffle serves this count and the language's own.
    return partial.repartition("lang", "term").groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _billionths(count: Column, total: Column, terms: Column) -> Column:
    """1 + a billion times (count + 1) / (total + terms), rounded down."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(BILLION), (total + terms).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def skyband(n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Positions of the rows that fewer than ``k`` others dominate: those with n
    as great or greater, lang_n as small or smaller, and an earlier place.

    In this order rows are dominated by earlier ones only. Comparing a row with
    the retained ones is enough: if k rows dominate it, so do k retained ones."""
    order = np.lexsort((place, lang_n, -n))
    same = np.ones(len(order), bool)
    same[1:] = (np.diff(n[order]) != 0) | (np.diff(lang_n[order]) != 0)
    starts = np.maximum.accumulate(np.where(same, np.arange(len(order)), 0))
    order = order[np.arange(len(order)) - starts < k]  # of equal counts, the first k
    kept = np.empty(0, np.int64)
    lang_n = np.unique(lang_n, return_inverse=True)[1].astype(np.int32)  # smaller numbers compare faster
    place = place.astype(np.int32)
    for i in range(0, len(order), 512):
        block = order[i : i + 512]
        dominated = np.zeros(len(block), np.int64)
        for others, earlier in ((kept, True), (block, np.tri(len(block), k=-1, dtype=bool))):
            dominated += ((lang_n[others] <= lang_n[block, None]) & (place[others] < place[block, None]) & earlier).sum(1)
        kept = np.concatenate([kept, block[dominated < k]])
    return kept


def _bands(terms: DataFrame, k: int) -> DataFrame:
    """The skyband of every (lang, source, part) within each partition of ``terms``."""
    keys = [*_GROUP, "part"]

    def pruned(parts: list[pa.Table]) -> pa.Table:
        rows = pa.concat_tables(parts).combine_chunks()
        place = np.empty(len(rows), np.int64)
        place[pc.sort_indices(rows.column("term")).to_numpy()] = np.arange(len(rows))
        return rows.take(skyband(rows.column("n").to_numpy(), rows.column("lang_n").to_numpy(), place, k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list[pa.Table]] = defaultdict(list)
        for b in batches:
            table = pa.Table.from_batches([b])
            table = table.take(pc.sort_indices(table, [(c, "ascending") for c in keys]))
            groups = list(zip(*(table.column(c).to_pylist() for c in keys)))
            ends = [i for i in range(1, len(groups)) if groups[i] != groups[i - 1]] + [len(groups)]
            first = 0
            for end in ends if groups else []:
                parts = held[groups[first]]
                parts.append(table.slice(first, end - first))
                if len(parts) > 1 and sum(map(len, parts[1:])) > _GATHERED:
                    held[groups[first]] = [pruned(parts)]
                first = end
        for parts in held.values():
            yield from pruned(parts).to_batches()

    return terms.mapInArrow(run, terms.schema)


def outstanding_terms(terms: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms by which every source exceeds its language most."""
    over = terms.where("p > q").select(*_GROUP, "term", "n", "lang_n", "p", "q")
    bands = written(_bands(over.withColumn("part", F.spark_partition_id()), k), "term-skybands")
    parts = (bands.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        parts = -(-parts // _FAN_IN)
        joined = bands.withColumn("part", F.floor(F.col("part") / _FAN_IN).cast("int")).repartition(*_GROUP, "part")
        bands = written(_bands(joined, k), "term-skybands")
    item, value = F.col("term").cast("string").alias("item"), _difference(F.col("p"), F.col("q")).alias("value")
    return _ranked(bands.select(*_GROUP, F.lit("term").alias("part"), item, value)).where(F.col("rank") <= k)


def source_pairs(terms: DataFrame, profiles: DataFrame) -> DataFrame:
    """The difference of every source from each other one of its language."""
    blocks = -(-terms.count() // _BLOCK_ROWS) or 1
    entries = terms.select(*_GROUP, "term", "p", F.pmod(F.hash("term"), F.lit(blocks)).alias("block"))
    sources = profiles.select(*_GROUP, "absent", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def differences(left: pa.Table, right: pa.Table) -> pa.Table:
        names = right.column("source").to_pylist()
        if not names:
            raise ValueError("terms of a language without sources")
        absent = right.column("absent").to_numpy()
        place = pc.index_in(left.column("source"), value_set=right.column("source").combine_chunks()).to_numpy()
        term = left.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        p = left.column("p").to_numpy()
        order = np.argsort(term, kind="stable")
        term, place, p = term[order], place[order], p[order]
        count = int(term[-1]) + 1 if len(term) else 0
        total = np.zeros((len(names), len(names)), np.int64)
        step = max(1, _DENSE // len(names))
        for first in range(0, count, step):
            a, b = np.searchsorted(term, [first, first + step])
            dense = np.tile(absent, (min(step, count - first), 1))
            dense[term[a:b] - first, place[a:b]] = p[a:b]
            for j in range(len(names)):
                q = dense[:, j : j + 1]
                total[:, j] += ((dense - q) ** 2 // q).sum(0)
        n = len(names)
        return pa.table({
            "lang": pa.array(right.column("lang").to_pylist()[:1] * (n * n), pa.string()),
            "source": pa.array([s for s in names for _ in names], pa.string()),
            "item": pa.array(names * n, pa.string()),
            "value": pa.array(total.ravel()),
        })

    found = (
        entries.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
        .applyInArrow(differences, "lang string, source string, item string, value long")
        .where("source <> item")
        .groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    )
    return _ranked(found.select(*_GROUP, F.lit("pair").alias("part"), "item", "value"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit(docs: DataFrame, text_col: str = "text", by: tuple[str, str] = ("lang", "source"),
          min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Both reports in one table: lang, source, part (``pair`` or ``term``), item,
    value and rank, the greatest difference first."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(by, _GROUP)], F.col(text_col).alias("text"))
    in_lang = Window.partitionBy("lang", "term")
    counted = written(
        term_counts(texts)
        .withColumns({"lang_n": F.sum("n").over(in_lang), "lang_docs": F.sum("docs").over(in_lang)})
        .where(F.col("lang_docs") >= min_docs)
        .select(*_GROUP, "term", "n", "lang_n"),
        "kept-terms",
    )
    # One row per language, and one per source of a language.
    vocabulary = (
        counted.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
        .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    )
    profiles = written(
        texts.select(*_GROUP).distinct()
        .join(counted.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
        .join(vocabulary, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("absent", F.when(F.col("terms") > 0, _billionths(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)),
        "source-profiles",
    )
    terms = written(
        counted.join(profiles, _GROUP).select(
            *_GROUP, "term", "n", "lang_n",
            _billionths(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            _billionths(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
        ),
        "term-shares",
    )
    return source_pairs(terms, profiles).unionByName(outstanding_terms(terms, top))
