"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each bit position that is set in over half of the
hashes of a text's word shingles. To find fingerprints that differ in few bits
without comparing all pairs, each is mapped to the bit counts of its segments:
two fingerprints differ in at least as many bits as their count vectors lie
apart by Manhattan distance. A grid join brings together vectors within reach,
and the bits themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.batches import encoded, slices, written
from vidpulse.llm.components import components

SEED = 42
SHINGLE_WORDS = 3
#: Fingerprints are linked up to this many differing bits.
MAX_BITS = 2
#: Bits of a segment; a count from 0 to 4 fits into its four bits.
SEGMENT = 4
#: A grid cell with more fingerprints is refined to segments of one bit.
CROWD = 64

_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; zero where it has no word.

    A-Z count as a-z, words are separated by ASCII white space, shingles count
    as often as they occur, and a text of fewer words is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id and its fingerprint as a signed long, for every row."""
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in encoded(b)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return picked.mapInArrow(run, f"doc_id {kind}, fp long")


def segment_counts(fps: np.ndarray) -> np.ndarray:
    """Set bits of each 4-bit segment, kept in that segment's place."""
    pairs = fps - ((fps >> np.uint64(1)) & np.uint64(0x5555555555555555))
    low = np.uint64(0x3333333333333333)
    return (pairs & low) + ((pairs >> np.uint64(2)) & low)


def grid_cells(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count vectors within Manhattan distance 1 of each fingerprint's own,
    and the number of the fingerprint each belongs to.

    Two vectors at distance 2 or less share at least one of these cells."""
    own, every = segment_counts(fps), np.arange(len(fps))
    cells, owners = [own], [every]
    for shift in range(0, 64, SEGMENT):
        one, count = np.uint64(1 << shift), (own >> np.uint64(shift)) & np.uint64(15)
        for ok, moved in ((count < SEGMENT, own + one), (count > 0, own - one)):
            cells.append(moved[ok])
            owners.append(every[ok])
    return np.concatenate(cells), np.concatenate(owners)


def _one_bit_cells(fps: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for one-bit segments, where a count vector is the fingerprint:
    those whose 4-bit counts are the given cells'."""
    own, every = segment_counts(fps), np.arange(len(fps))
    same = own == cells
    centres, owners = [fps[same]], [every[same]]
    for bit in range(64):
        flipped = fps ^ np.uint64(1 << bit)
        ok = ~same & (segment_counts(flipped) == cells)
        centres.append(flipped[ok])
        owners.append(every[ok])
    return np.concatenate(centres), np.concatenate(owners)


def _in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        fps = b.column("fp").to_numpy(zero_copy_only=False).astype(np.int64)
        cells, owners = grid_cells(fps.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(fps[owners])], names=["cell", "fp"])


def _in_one_bit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        fps, cells = (b.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("fp", "cell"))
        centres, owners = _one_bit_cells(fps.view(np.uint64), cells.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(centres.view(np.int64)), pa.array(fps[owners])], names=["cell", "fp"])


def links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in two bits or less.

    In ordinary cells each pair is compared bit by bit. The members of a
    crowded cell are dealt into cells of one-bit segments instead: there all
    members differ in two bits at most, and linking each to the smallest
    connects them without listing their pairs."""
    by_cell = Window.partitionBy("cell")
    shared = written(
        distinct.select("fp").mapInArrow(_in_cells, "cell long, fp long")
        .withColumn("n", F.count(F.lit(1)).over(by_cell))
        .where("n > 1"),
        "fingerprint-cells",
    )
    near = (
        shared.where(F.col("n") <= CROWD)
        .groupBy("cell")
        .agg(F.collect_list("fp").alias("fps"))
        .select(F.explode("fps").alias("a"), "fps")
        .select("a", F.explode(F.filter("fps", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= MAX_BITS))).alias("b"))
    )
    crowded = (
        shared.where(F.col("n") > CROWD)
        .select("cell", "fp")
        .mapInArrow(_in_one_bit_cells, "cell long, fp long")
        .select("fp", F.min("fp").over(by_cell).alias("least"))
        .where("fp <> least")
    )
    return near.union(crowded.select("least", "fp")).distinct()


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    The component is the smallest id reachable over links, the row's own
    included. Texts without a word, null ones too, share fingerprint zero and so
    one component. Rows with a null id are grouped like others, but a component
    of null ids alone has a null component_id. An empty table gives an empty
    result."""
    rows = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(links(distinct))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the smallest id of every group of near copies.

    Rows with a null id stay."""
    others = (
        group_near_copies(docs, id_col=id_col)
        .where(F.col("doc_id") != F.col("component_id"))
        .select(F.col("doc_id").alias("_copy"))
    )
    return docs.join(others, docs[id_col] == F.col("_copy"), "left_anti")
