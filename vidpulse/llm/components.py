"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import written


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest of them.

    With ``larger_only`` all neighbours vote and the larger ones move;
    otherwise only the smaller ones do both, together with the node. The
    smallest neighbour comes from a grouped minimum that is joined back, so a
    node with very many links is never gathered in one task."""
    if larger_only:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        found = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        found = moved.union(least.select("a", F.col("m").alias("b")))
    return found.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link to another one.

    ``links`` has two columns of one orderable type; the root is the smallest
    node reachable. Large and small stars alternate until no link changes,
    which takes a number of passes that grows with the logarithm of the longest
    chain. Only a count and a checksum of the links reach the driver."""
    a, b = links.columns
    current = written(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        current = written(_stars(_stars(current, True), False), "links")
