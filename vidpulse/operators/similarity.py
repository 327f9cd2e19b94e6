"""The most similar other videos of every video, by the cosine of embeddings.

Comparing all videos with all others grows with the square of their number, so
most of it is left out where that provably changes nothing:

1. Videos are grouped around pivots, a bounded sample of them, and each group is
   cut into tiles of bounded size. Copies of one video may fill many tiles.
2. Every tile is searched within itself, as one matrix product. Then each of its
   videos has ``k`` neighbours, and the worst of these is the tile's floor.
3. Angles obey the triangle inequality: two videos cannot be closer than their
   pivots less their own distances from them. So a tile meets only those others
   that may hold a neighbour above its floor, by more than ``tolerance``.
4. Each task passes on the ``k`` best per video that its meetings found, and the best
   of all stay.

Embeddings without any structure leave nothing out; every pair of tiles then meets, in
one matrix product. Tiles are read from their files for it, never shuffled, so the disk
that this takes grows with the number of videos, not with the number of meetings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.sources.store import written

SIMILAR = 10
#: A neighbour may be missed if it is closer than those found by no more than this.
TOLERANCE = 0.005
#: Videos in a tile, and greatest number of pivots.
TILE = 4096
MAX_PIVOTS = 1024
#: Videos compared with a tile at a time.
_ROWS = 512

_FOUND = "uri string, similar_uri string, similarity double"
_PACKED = "tile string, pivot int, radius double, n long, uris array<string>, directions binary"


def video_directions(index: DataFrame) -> DataFrame:
    """One unit vector per uri: the direction of its rows' mean embedding.

    Rows with a NULL uri or a NULL, NaN or infinite value are left out, and so are
    videos whose mean is zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    means = (
        index.where(F.col("uri").isNotNull() & finite)
        .groupBy("uri").agg(vector_to_array(Summarizer.mean(array_to_vector("embedding"))).alias("mean"))
    )

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            v = _matrix(b.column("mean"), np.float64)
            top = np.abs(v).max(1, keepdims=True)
            some = top[:, 0] > 0
            v = v[some] / top[some]
            v /= np.sqrt((v * v).sum(1, keepdims=True))
            yield pa.RecordBatch.from_arrays([b.column("uri").filter(pa.array(some)), _lists(v)], names=["uri", "direction"])

    return means.mapInArrow(unit, "uri string, direction array<float>")


def _matrix(column: pa.Array | pa.ChunkedArray, kind=np.float32) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.shape[1] if len(matrix) else 0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel().astype(np.float32)))


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


def _packed(videos: pa.Table) -> pa.Table:
    """One row for a whole tile, with its videos' names and directions."""
    names = videos.column("uri").combine_chunks()
    return pa.table({
        "tile": videos.column("tile")[:1], "pivot": videos.column("pivot")[:1],
        "radius": pa.array([pc.max(videos.column("angle")).as_py()], pa.float64()), "n": pa.array([len(names)], pa.int64()),
        "uris": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
        "directions": pa.array([_matrix(videos.column("direction")).tobytes()], pa.binary()),
    })


def _unpacked(names: pa.ListScalar, directions: pa.BinaryScalar) -> tuple[pa.Array, np.ndarray]:
    return names.values, np.frombuffer(directions.as_buffer(), np.float32).reshape(len(names.values), -1)


def _best(videos: tuple[pa.Array, np.ndarray], others: tuple[pa.Array, np.ndarray], k: int, same: bool = False) -> pa.Table:
    """The ``k`` most similar ``others`` of every video, video by video; with ``same``,
    both are the same videos."""
    (names, left), (other_names, right) = videos, others
    k = min(k, len(right) - same)
    parts = []
    for first in range(0, len(left) if k else 0, _ROWS):
        block = left[first : first + _ROWS]
        scores = block @ right.T
        if same:
            scores[np.arange(len(block)), first + np.arange(len(block))] = -np.inf
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        exact = np.einsum("ij,ikj->ik", block.astype(np.float64), right[top].astype(np.float64))
        parts.append(pa.table({
            "uri": names.take(pa.array(np.repeat(np.arange(first, first + len(block)), k))),
            "similar_uri": other_names.take(pa.array(top.ravel())),
            "similarity": pa.array(exact.ravel()),
        }))
    none = pa.table({"uri": pa.array([], pa.string()), "similar_uri": pa.array([], pa.string()), "similarity": pa.array([], pa.float64())})
    return pa.concat_tables([none, *parts]).combine_chunks()


def _best_of_both(a: pa.Table, b: pa.Table, n: int, k: int) -> pa.Table:
    """The ``k`` best of what ``_best`` found for the same ``n`` videos in two tiles."""
    place = np.hstack([np.arange(len(a)).reshape(n, -1), len(a) + np.arange(len(b)).reshape(n, -1)])
    both = pa.concat_tables([a, b]).combine_chunks()
    scores = both.column("similarity").to_numpy()[place]
    top = np.argsort(-scores, axis=1)[:, :k]
    return both.take(pa.array(np.take_along_axis(place, top, 1).ravel()))


def _within(tiles: DataFrame, k: int) -> DataFrame:
    """The ``k`` best neighbours of every video in its own tile."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for tile, *packed in zip(b.column("tile"), b.column("uris"), b.column("directions")):
                videos = _unpacked(*packed)
                found = _best(videos, videos, k, same=True)
                yield from found.append_column("tile", pa.array([tile.as_py()] * len(found), pa.string())).to_batches()

    return tiles.select("tile", "uris", "directions").mapInArrow(search, _FOUND + ", tile string")


def _across(tiles: DataFrame, meetings: DataFrame, k: int) -> DataFrame:
    """The ``k`` best neighbours of every video in the tiles that its own one meets.

    Each task reads some tiles and, one part of the files after another, those that
    they meet."""
    # Names of tiles only.
    met = F.broadcast(meetings.groupBy("tile").agg(F.collect_list("other").alias("met")))
    ours = tiles.select("tile", "uris", "directions").join(met, "tile")
    theirs = tiles.select(F.col("tile").alias("other"), F.col("uris").alias("other_uris"), F.col("directions").alias("other_directions"))
    pairs = ours.join(theirs.hint("shuffle_replicate_nl"), F.array_contains("met", F.col("other"))).drop("met", "other")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, pa.Table] = {}
        for b in batches:
            for tile, *packed in zip(*(b.column(c) for c in ("tile", "uris", "directions", "other_uris", "other_directions"))):
                videos, name = _unpacked(*packed[:2]), tile.as_py()
                found = _best(videos, _unpacked(*packed[2:]), k)
                best[name] = _best_of_both(best[name], found, len(videos[0]), k) if name in best else found
        for found in best.values():
            yield from found.to_batches()

    # Neighbouring partitions of the product share their first tiles.
    return pairs.coalesce(2 * tiles.rdd.getNumPartitions() or 1).mapInArrow(search, _FOUND)


def _tiled(directions: DataFrame, pivots: np.ndarray, tile: int) -> DataFrame:
    """Adds to each video its nearest pivot, the angle to it and its tile."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            cosines = _matrix(b.column("direction")) @ pivots.T
            pivot = cosines.argmax(1)
            angle = _angle(cosines[np.arange(len(pivot)), pivot].astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [b.column("uri"), b.column("direction"), pa.array(pivot, pa.int32()), pa.array(angle)],
                names=["uri", "direction", "pivot", "angle"],
            )

    placed = written(directions.mapInArrow(place, "uri string, direction array<float>, pivot int, angle double"), "placed-videos")
    # One row per pivot.
    parts = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / F.lit(tile)).alias("parts"))
    part = F.pmod(F.xxhash64("uri"), F.col("parts"))
    return placed.join(F.broadcast(parts), "pivot").withColumn("tile", F.concat_ws("-", "pivot", part)).drop("parts")


def _meetings(tiles: DataFrame, pivots: np.ndarray, tolerance: float) -> DataFrame:
    """Pairs of tiles (tile, other) of which the first may find neighbours in the
    second. Each tile is held against the pivots, and joined only with the tiles of
    those that are near enough."""
    widest = np.full(len(pivots), -np.inf)
    for r in tiles.groupBy("pivot").agg(F.max("radius").alias("radius")).collect():
        widest[r.pivot] = r.radius
    apart = _angle((pivots @ pivots.T).astype(np.float64)) - 1e-3  # single precision

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, pivot, radius, floor in zip(*(b.column(c).to_pylist() for c in ("tile", "pivot", "radius", "floor"))):
                closest = np.cos(np.clip(apart[pivot] - radius - widest, 0, np.pi))
                found = np.flatnonzero((closest > floor + tolerance) & (widest >= 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found, pa.int32())], names=["tile", "pivot"]
                )

    others = tiles.select("pivot", F.col("tile").alias("other"))
    return tiles.mapInArrow(near, "tile string, pivot int").join(others, "pivot").where("tile <> other").select("tile", "other")


def similar_videos(index: DataFrame, k: int = SIMILAR, tolerance: float = TOLERANCE, tile: int = TILE) -> DataFrame:
    """For every video of the index its ``k`` most similar other ones: uri, rank,
    similar_uri and similarity, the cosine of the two. At every rank the similarity
    is the true one less ``tolerance`` at most. With fewer other videos, all are
    named."""
    directions = written(video_directions(index), "video-directions")
    wanted = min(MAX_PIVOTS, -(-directions.count() // tile)) or 1
    sample = directions.orderBy(F.xxhash64("uri"), "uri").limit(wanted).select("direction").collect()
    pivots = np.array([r.direction for r in sample] or [[1.0]], np.float32)
    # A file for each tile, so that readers hold one at a time.
    packed = written(
        _tiled(directions, pivots, tile).groupBy("tile").applyInArrow(_packed, _PACKED), "video-tiles", maxRecordsPerFile=1
    )
    within = written(_within(packed, k), "similar-in-tile")
    floors = within.groupBy("tile").agg(F.min("similarity").alias("floor"))
    tiles = written(
        packed.select("tile", "pivot", "radius", "n").join(floors, "tile", "left")
        .withColumn("floor", F.when(F.col("n") > k, F.col("floor")).otherwise(-2.0)),
        "tile-bounds",
    )
    across = _across(packed, written(_meetings(tiles, pivots, tolerance), "tile-meetings"), k)
    best = Window.partitionBy("uri").orderBy(F.desc("similarity"), "similar_uri")
    return (
        within.drop("tile").unionByName(across)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("uri", "rank", "similar_uri", "similarity")
    )
