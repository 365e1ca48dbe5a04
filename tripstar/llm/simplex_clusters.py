"""Exact centroid clustering, with centroids filtered by their n-simplex projection.

The distances of a vector to a few pivots fix where it lies above the simplex that the pivots span: its
apex. The distance between two apexes is at most that of the vectors themselves, and the distance to the
other's mirror image at least that. Each vector's apex is worked out once and stored with it; a round then
compares it with the apexes of the centroids and only works out exact distances to centroids that can still
be the nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.staging import staged
from tripstar.llm.vectors import integer_vectors, matrix

#: Vectors compared at a time in a task.
ROWS = 4096

#: Bounds are widened by this share of the squared distances, far more than rounding can take from them.
SLACK = 1e-5


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of the same number."""
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


@dataclass(frozen=True)
class Simplex:
    """Pivots, and where they lie in the space that they span, the first at the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its foot in the pivots' space, its height above it, its distance to the first pivot."""
        d = np.stack([squared(vectors, p) for p in self.pivots], axis=1).astype(float)
        side = (d[:, :1] - d[:, 1:] + np.einsum("ij,ij->i", self.corners, self.corners)) / 2
        foot = np.linalg.solve(self.corners, side.T).T if len(self.corners) else side
        height = np.sqrt(np.maximum(d[:, 0] - np.einsum("ij,ij->i", foot, foot), 0))
        return np.column_stack([foot, height, np.sqrt(d[:, 0])])


def spread_pivots(vectors: np.ndarray, most: int) -> Simplex:
    """Up to `most` of the vectors, each the furthest from the space that those before it span."""
    chosen, corners = [0], np.zeros((0, 0))
    while len(chosen) < min(most, len(vectors)):
        apexes = Simplex(vectors[chosen], corners).apexes(vectors)
        height = apexes[:, -2]
        best = int(height.argmax())
        if height[best] <= 1e-2 * apexes[:, -1].max():
            break  # all others lie in that space, or nearly so
        chosen.append(best)
        corners = np.vstack([np.column_stack([corners, np.zeros(len(corners))]), apexes[best, :-1]])
    return Simplex(vectors[chosen], corners)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance to it."""
    feet = ((apexes[:, None, :-2] - tops[None, :, :-2]) ** 2).sum(axis=2)
    low = feet + (apexes[:, None, -2] - tops[None, :, -2]) ** 2
    high = feet + (apexes[:, None, -2] + tops[None, :, -2]) ** 2
    slack = SLACK * (1 + apexes[:, None, -1] ** 2 + tops[None, :, -1] ** 2)
    row, centroid = np.nonzero(low - slack <= (high + slack).min(axis=1, keepdims=True))
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = squared(vectors[row], centroids[centroid])
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1,
    pivots: int = 8, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Assign each vector to the nearest of `clusters` centroids after `rounds` of updates.

    Components become floor(scale * x). Centroids start as the vectors with the smallest SHA-256 of
    `seed:id` and move to the floor of their vectors' mean; those without vectors stay. All distances are
    exact integers, ties go to the smaller number. Returns the id, `cluster`, `distance` (squared),
    `cluster_inertia`, `inertia` and `centroid_sha256` (of the components, joined by commas).

    Vectors of another width take no part, nor do null ones and those with a null, non-finite or out-of-range
    component (see `integer_vectors`). Repeated rows count each; rows without an id start no cluster unless
    there are too few others. Other columns are not read. Without any vector there are no rows.
    """
    spark = vectors.sparkSession
    kept = integer_vectors(vectors.filter(F.size(vector_column) == width), scale, vector_column, F.col(id_column).alias("id"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, width)
    if not len(centroids):
        centroids = np.zeros((1, width), np.int64)
    simplex = spread_pivots(centroids, pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(matrix(batch.column(1), width))
            ends = pa.array(np.arange(len(apexes) + 1) * apexes.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))], names=["id", "v", "apex"])

    schema = T.StructType([kept.schema["id"], *T.StructType.fromDDL("v array<long>, apex array<double>")])
    ready = staged(kept.mapInArrow(project, schema), "apexes")
    for _ in range(rounds):
        centroids = moved(ready, centroids, simplex)
    assigned = staged(assign(ready, centroids, simplex), "clusters")

    sums = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}  # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(k, n, sum(sums.values()), digests[k]) for k, n in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _each_nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex):
    tops, width = simplex.apexes(centroids), centroids.shape[1]
    for whole in batches:
        for i in range(0, whole.num_rows, ROWS):
            batch = whole.slice(i, ROWS)
            vectors = matrix(batch.column(1), width)
            yield batch, vectors, *nearest(vectors, matrix(batch.column(2), tops.shape[1]), centroids, tops)


def assign(ready: DataFrame, centroids: np.ndarray, simplex: Simplex) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _each_nearest(batches, centroids, simplex):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    return ready.mapInArrow(run, T.StructType([ready.schema["id"], *T.StructType.fromDDL("cluster int, distance long")]))


def moved(ready: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one update; a task only reports its sums per cluster."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)
        for _, vectors, cluster, _ in _each_nearest(batches, centroids, simplex):
            np.add.at(total, cluster, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        place = np.flatnonzero(total[:, -1].repeat(width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

    # Sums of many tasks may need more than 64 bits.
    sums = ready.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = np.zeros(k * (width + 1), object)
    for r in sums.collect():  # clusters times components
        total[r["place"]] = int(r["total"])
    total = total.reshape(k, width + 1)
    return np.array([[int(x // t[-1]) for x in t[:-1]] if t[-1] else c for t, c in zip(total, centroids.tolist())], np.int64)
