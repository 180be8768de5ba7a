"""Exact clustering of vectors around centroids, in whole numbers.

The nearest centroid is found by equal-average equal-variance search. With d
components, component sums S and spreads V (d times the sum of squares less
S squared, under a root), the squared distance of two vectors is at least
((S - S')**2 + (V - V')**2) / d. Centroids are sorted by their sums and tried
outward from the vector's own sum. The first term ends the search, as it only
grows from there; both terms together pass over single centroids. Whatever is
left is compared by its exact integer distance.

Vectors never leave the tasks that scan them. The driver gets one sum per
cluster and component in each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTORS_AT_ONCE = 4096


class CentroidSearch:
    """Finds the nearest of several centroids (rows of whole numbers) for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(1)
        self.number = np.argsort(sums, kind="stable")
        self.centroids, self.sums = centroids[self.number], sums[self.number]
        self.spread = _spread(self.centroids, self.sums)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid; ties go to the smaller number."""
        dims, last = x.shape[1], len(self.sums) - 1
        sums = x.sum(1)
        spread = _spread(x, sums)
        best = np.full(len(x), np.iinfo(np.int64).max // dims)
        chosen = np.full(len(x), last + 1)
        above = np.searchsorted(self.sums, sums)
        below, open_rows = above - 1, np.arange(len(x))
        while len(open_rows):
            up, down, own = above[open_rows], below[open_rows], sums[open_rows]
            gap_up = np.where(up <= last, np.abs(self.sums[np.minimum(up, last)] - own), np.iinfo(np.int64).max)
            gap_down = np.where(down >= 0, np.abs(own - self.sums[np.maximum(down, 0)]), np.iinfo(np.int64).max)
            upward = gap_up <= gap_down
            gap = np.where(upward, gap_up, gap_down)
            # No centroid left, or all that are left differ too much in their sums.
            left = gap < np.iinfo(np.int64).max
            left[left] = gap[left] ** 2 <= dims * best[open_rows[left]]
            open_rows, upward, gap = open_rows[left], upward[left], gap[left]
            tried = np.where(upward, above[open_rows], below[open_rows])
            above[open_rows] += upward
            below[open_rows] -= ~upward
            # The margin covers the rounding of the roots, so no nearest centroid is passed over.
            apart = gap.astype(float) ** 2 + (spread[open_rows] - self.spread[tried]) ** 2
            near = apart * (1 - 1e-9) - 1 <= dims * best[open_rows].astype(float)
            rows, tried = open_rows[near], tried[near]
            distance = np.square(x[rows] - self.centroids[tried]).sum(1)
            number = self.number[tried]
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
            best[rows[nearer]], chosen[rows[nearer]] = distance[nearer], number[nearer]
        return chosen, best


def _spread(x: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.sqrt((x.shape[1] * np.square(x).sum(1) - sums ** 2).astype(float))


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """vec_id and x, the components as floor(scale * component).

    Keeps vectors with exactly ``length`` components, none of them null or not finite.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where((F.size("embedding") == length) & finite) \
        .select("vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a few thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
            part = batch.slice(at, VECTORS_AT_ONCE)
            x = part.column("x").flatten().to_numpy().reshape(-1, length)
            if max(int(x.max()), -int(x.min())) * 2 * length >= 2 ** 31:
                raise OverflowError("components are too large for exact distances in 64 bits")
            yield part.column("vec_id"), x


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each centroid's vectors; a centroid without vectors stays."""
    count, length = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums = CentroidSearch(centroids), np.zeros((count, length + 1), dtype=np.int64)
        for _, x in _matrices(batches, length):
            number, _ = search.nearest(x)
            np.add.at(sums, number, np.column_stack((x, np.ones(len(x), dtype=np.int64))))
        cluster, place = np.divmod(np.arange(sums.size), length + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel())],
                                         names=["cluster", "place", "total"])

    found = vectors.mapInArrow(add_up, "cluster long, place long, total long") \
        .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r.cluster, r.place): int(r.total) for r in found}
    return np.array([[total[c, i] // total[c, length] for i in range(length)] if total.get((c, length)) else centroids[c]
                     for c in range(count)], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, first: Column | None = None,
                    length: int = 64, scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of ``clusters`` centroids after some rounds of averaging.

    vectors: vec_id, embedding (array of numbers); other columns are ignored.
    Vectors of another length than ``length``, and those with a null or
    non-finite component, are left out. Components become floor(scale *
    component), and all sums and distances are exact whole numbers. The first
    centroids are the vectors with the smallest values of ``first`` (default:
    a hash of vec_id). Repeated rows count and return as often as they occur.
    With fewer vectors than ``clusters``, each is a centroid; an empty table
    gives an empty result.

    Returns vec_id, cluster and distance (squared), and the centroids.
    """
    kept = whole_vectors(vectors, length, scale)
    order = F.xxhash64("vec_id") if first is None else first
    start = kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    centroids = np.array([r.x for r in start], dtype=np.int64).reshape(-1, length)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for ids, x in _matrices(batches, length):
            number, distance = search.nearest(x)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    key = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(assign, f"vec_id {key}, cluster int, distance long"), centroids
