"""Exact centroid clustering of integer vectors, with most distances ruled out by a pivot table.

Every vector's distances to a few fixed pivots are stored once. In each round the distance of a
vector and a centroid is at least the difference of their distances to any pivot. Only centroids
whose bound does not exceed the distance to the most promising one are compared component by component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

PIVOTS = 8


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every point."""
    return np.stack([np.sqrt(((vectors - p).astype(float) ** 2).sum(axis=1)) for p in points], axis=1)


def nearest(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector, its squared distance, and how many distances that took.

    ``table`` holds the vectors' distances to the pivots. Ties go to the smaller number.
    """
    known = distances(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(table[:, p, None] - known[:, p]), out=bound)
    bound = bound * (1 - 1e-9) - 1e-6  # rounding must not rule out a centroid
    squared = lambda rows, c: ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
    cluster = bound.argmin(axis=1)
    first, best = cluster.copy(), squared(slice(None), cluster)
    compared = len(vectors)
    for c in range(len(centroids)):
        rows = np.flatnonzero((first != c) & (bound[:, c] <= np.sqrt(best.astype(float))))
        own = squared(rows, c)
        closer = (own < best[rows]) | ((own == best[rows]) & (c < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = own[closer], c
        compared += len(rows)
    return cluster, best, compared


def _matrix(column: pa.Array, dims: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), dims)


def cluster_vectors(rows: DataFrame, k: int = 16, rounds: int = 3, seed: str = "1") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every vector.

    ``rows`` has (id, vector array<bigint>) with vectors of one length, whose squared distances fit in
    64 bits. The first centroids are the vectors with the smallest SHA-256 of ``seed:id``. Each round
    assigns all vectors and replaces every centroid that has some by the floor of their mean; then all
    are assigned once more. Rows with a null id or vector take no part, repeated rows count each, and
    with fewer than ``k`` vectors there are fewer centroids.
    """
    rows = rows.select("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order, "vector").limit(k).collect()
    result = "id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return rows.sparkSession.createDataFrame([], result)
    centroids = np.array([r.vector for r in first], np.int64)
    pivots, dims = centroids[:PIVOTS], centroids.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_matrix(batch.column("vector"), dims, np.int64), pivots)
            yield batch.append_column("pivots", pa.FixedSizeListArray.from_arrays(found.ravel(), len(pivots)).cast(pa.list_(pa.float64())))

    table = stored(rows.mapInArrow(measure, "id bigint, vector array<bigint>, pivots array<double>"), "pivot_table")

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch.column("vector"), dims, np.int64)
        return vectors, *nearest(vectors, _matrix(batch.column("pivots"), len(pivots), float), centres, pivots)[:2]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, cluster, _ = assigned(batch, centres)
                for c in np.unique(cluster):
                    own = vectors[cluster == c]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(dims, c)), pa.array(np.arange(dims)), pa.array(own.sum(axis=0)), pa.array(np.full(dims, len(own)))],
                                                     ["cluster", "dim", "total", "n"])

        sums = table.mapInArrow(add_up, "cluster bigint, dim bigint, total bigint, n bigint").groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for r in sums.collect():  # a number per centroid and component
            centroids[r.cluster, r.dim] = r.total // r.n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    final = stored(table.mapInArrow(assign, "id bigint, cluster int, distance bigint"), "clusters")
    inertia = {r.cluster: r.inertia for r in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, own, sum(inertia.values()), digest[c]) for c, own in inertia.items()]
    return final.join(F.broadcast(final.sparkSession.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")),
                      "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
