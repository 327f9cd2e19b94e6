"""Mixes the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words. All its documents are expected in the
mix equally often, target over size times. These expected copies are summed up
over the source's documents, starting from one random offset, and a document is
emitted once for every whole number that the sum passes at it. So a document's
copies differ from its expectation by less than one.

Documents are summed up from the longest to the shortest. Neighbours are then of
nearly the same length, and the words taken miss a source's target by no more
than its longest document.

A running sum over a source would need all its documents in one task. Instead
they are dealt out by range, each range is numbered on its own, and only the
ranges' counts are summed up.

Documents without words count as size 0. A null source is a source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.batches import written

#: Weights of the sources in code point order, used again from the first.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of the corpus.
SHARE = 1.5
#: A document's greatest number of copies.
MOST = 2

_EARLIER = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    """Words set apart by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST
) -> DataFrame:
    """Adds to each source (source, source_size) its weight and ``target``.

    Targets are in proportion to the weights and add up to ``share`` of all
    sizes, but none exceeds ``most`` times its source's size; what is cut off goes
    to the others by weight. With sources ordered by the level at which they are
    full, the common level is the greatest of what each would leave to the rest.
    The windows run over one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(full.rowsBetween(*_EARLIER)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumns({"place": place, "weight": weight, "most": F.lit(float(most)) * F.col("source_size")})
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.greatest(F.max("level").over(everything) * F.col("weight"), F.lit(0.0))))
        .select("place", "source", "source_size", "weight", "target")
    )


def copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target
    and copies, one row for every row of ``docs``. Equal seeds give equal mixes."""
    sized = written(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "document-sizes",
    )
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(source_targets(by_source, weights, share, most), "source-targets")

    known = sources.withColumnRenamed("source", "_source")
    ranges = written(
        sized.join(known, sized["source"].eqNullSafe(known["_source"]))
        .select("doc_id", "size", "place")
        .repartitionByRange("place", F.desc("size"), "doc_id")
        .withColumn("range", F.spark_partition_id()),
        "document-ranges",
    )
    in_source = Window.partitionBy("place").orderBy("range")
    starts = (
        ranges.groupBy("place", "range").count()
        .select("place", "range", F.coalesce(F.sum("count").over(in_source.rowsBetween(*_EARLIER)), F.lit(0)).alias("before"))
    )
    in_range = Window.partitionBy("place", "range").orderBy(F.desc("size"), "doc_id")
    numbered = (
        ranges.withColumn("nth", F.row_number().over(in_range))
        .join(starts, ["place", "range"])
        .join(sources.drop("source"), "place")
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    position = F.col("before") + F.col("nth")
    passed = F.floor(position * expected + offset) - F.floor((position - 1) * expected + offset)
    return numbered.select(
        "doc_id", "size", "source_size", "target", F.least(passed, F.ceil(expected)).cast("int").alias("copies")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says, with all its
    columns. Ids must be unique."""
    taken = copies(docs, id_col, **options).where("copies > 0").select(F.col("doc_id").alias(id_col), "copies")
    names = [F.col(f"row.`{c}`") for c in docs.columns]
    repeated = F.explode(F.array_repeat("row", F.col("copies"))).alias("row")
    return docs.select(id_col, F.struct(*docs.columns).alias("row")).join(taken, id_col).select(repeated).select(*names)
