"""Clusters vectors around centroids, comparing again only where it can matter.

All arithmetic is exact: components become integers, and distances are squared
Euclidean ones. A vector's nearest centroid can only change once the centroids
have moved, together, by more than the gap between its nearest and its second
nearest distance. So each cluster keeps a heap of its vectors by the movement at
which their gaps are used up. A round pops those that have expired, compares them
with every centroid and pushes them onto the heap of their cluster; the others
aren't looked at.

The vectors with their clusters and expiries are written between rounds. Each task
works through them batch by batch, with heaps of one batch at a time, so memory is
bounded and a lost task repeats only its own part. Only the centroids and sums of
as many rows as there are clusters pass through Spark's driver.

Vectors of another length, or with a null, non-finite or very large component (see
``largest``), belong to no cluster and are left out. With fewer vectors than
clusters, each vector starts one. Ties go to the smaller cluster number.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import written

#: Distances computed in floating point are exact below this.
_EXACT = 1 << 52


def largest(dim: int) -> int:
    """The greatest integer component with which squared distances fit a long."""
    return min(math.isqrt((1 << 61) // dim), (1 << 31) - 1)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    reach = max(int(np.abs(x).max(initial=0)) for x in (vectors, centroids))
    kind = np.float64 if 4 * reach * reach * vectors.shape[1] < _EXACT else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cluster, and the movement at which it must be compared again.

    ``moved`` is how far each cluster's bounds have drifted so far. Expiries are
    set a little early, so rounding never hides a change."""
    found = squared_distances(vectors, centroids)
    cluster = found.argmin(1)
    rows = np.arange(len(found))
    first = np.sqrt(found[rows, cluster].astype(np.float64))
    if len(centroids) == 1:
        return cluster, np.full(len(found), np.inf)
    others = found.astype(np.float64)
    others[rows, cluster] = np.inf
    second = np.sqrt(others.min(1))
    return cluster, moved[cluster] + (second - first) - 1e-9 * (1 + second + moved[cluster])


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, expiry: np.ndarray, centroids: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Clusters and expiries after the centroids moved, and how many vectors were compared."""
    heaps = [list(zip(expiry[rows].tolist(), rows.tolist())) for rows in (np.flatnonzero(cluster == c) for c in range(len(centroids)))]
    expired = []
    for heap, limit in zip(heaps, moved.tolist()):
        heapq.heapify(heap)
        while heap and heap[0][0] <= limit:
            expired.append(heapq.heappop(heap)[1])
    if expired:
        again = np.array(expired)
        found, until = nearest(vectors[again], centroids, moved)
        for row, c, e in zip(expired, found.tolist(), until.tolist()):
            heapq.heappush(heaps[c], (e, row))
    for c, heap in enumerate(heaps):
        if heap:
            until, rows = zip(*heap)
            cluster[list(rows)], expiry[list(rows)] = c, until
    return cluster, expiry, len(expired)


def _pass(table: DataFrame, centroids: np.ndarray, moved: np.ndarray, last: bool) -> DataFrame:
    """One assignment of all vectors. The first row of each batch carries the
    count and component sums of the batch's clusters; the last pass adds distances."""
    k, dim = centroids.shape
    started = "cluster" in table.columns
    id_type = table.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, vector array<int>, cluster int, expiry double, distance long, sums array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = b.num_rows
            if not n:
                continue
            vectors = b.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, dim)
            if started:
                cluster, expiry = (b.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "expiry"))
                cluster, expiry, _ = reassign(vectors, cluster, expiry, centroids, moved)
            else:
                cluster, expiry = nearest(vectors, centroids, moved)
            distance = None
            if last:
                distance = np.empty(n, np.int64)
                for c in range(k):
                    own = cluster == c
                    distance[own] = squared_distances(vectors[own], centroids[c : c + 1])[:, 0]
            sums = np.zeros((k, dim + 1), np.int64)
            for c in range(k):
                own = vectors[cluster == c]
                sums[c] = [len(own), *own.sum(0, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), b.column("vector"), pa.array(cluster, pa.int32()), pa.array(expiry, pa.float64()),
                 pa.nulls(n, pa.int64()) if distance is None else pa.array(distance),
                 pa.array([sums.ravel().tolist()] + [None] * (n - 1), pa.list_(pa.int64()))],
                names=["vec_id", "vector", "cluster", "expiry", "distance", "sums"],
            )

    return written(table.mapInArrow(run, schema), "clustered-vectors")


def _moved_centroids(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every cluster's componentwise mean, rounded down; empty clusters stay."""
    k, dim = centroids.shape
    parts = table.where("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "part"))
    sums = np.zeros(k * (dim + 1), object)
    for r in parts.groupBy("place").agg(F.sum("part").alias("total")).collect():
        sums[r.place] = r.total
    sums = sums.reshape(k, dim + 1)
    out = centroids.copy()
    for c in range(k):
        if sums[c, 0]:
            out[c] = [int(x) // int(sums[c, 0]) for x in sums[c, 1:]]
    return out


def cluster(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dim: int = 64,
    k: int = 16,
    rounds: int = 3,
    scale: float = 64.0,
    seed: int = 1,
) -> DataFrame:
    """Every usable vector's cluster after ``rounds`` moves of the centroids.

    Components are multiplied by ``scale`` and rounded down. The first centroids
    are the vectors whose seeded id hashes come first. Returned are vec_id,
    cluster, the squared distance to its centroid, the sum of distances in the
    cluster and over all vectors, and the SHA-256 of the centroid's components."""
    part = lambda x: x.cast("double") * F.lit(float(scale))
    usable = lambda x: x.isNotNull() & (F.abs(part(x)) <= F.lit(float(largest(dim))))
    column = F.col(vector_col)
    kept = vectors.where(F.coalesce((F.size(column) == dim) & F.forall(column, usable), F.lit(False)))
    table = kept.select(F.col(id_col).alias("vec_id"), F.transform(column, lambda x: F.floor(part(x)).cast("int")).alias("vector"))

    chosen = table.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(k)
    centroids = np.array([r.vector for r in chosen.collect()], np.int64).reshape(-1, dim)
    if not len(centroids):
        return table.select(
            "vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
            F.lit("").alias("centroid_sha256"),
        )
    moved = np.zeros(len(centroids))
    for done in range(rounds + 1):
        table = _pass(table, centroids, moved, last=done == rounds)
        if done < rounds:
            before, centroids = centroids, _moved_centroids(table, centroids)
            step = np.sqrt(((centroids - before).astype(np.float64) ** 2).sum(1))
            others = [np.delete(step, c).max(initial=0.0) for c in range(len(step))]
            moved = moved + step + others

    inertia = {r.cluster: r.total for r in table.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    clusters = table.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digest(c)) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # At most k rows.
    return table.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
