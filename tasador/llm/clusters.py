"""Clusters of vectors around centroids, with distances bounded through pivots.

Ptolemy's inequality bounds the distance of a vector v and a centroid c from
below for any two pivots p and q:

    |v-c| >= | |v-p| |c-q| - |v-q| |c-p| | / |p-q|

The distances of the vectors to the pivots are computed once and stored beside
them.  In every round, a centroid whose bound is above the distance of the best
one known is passed over; the others are compared exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.inner_product import usable
from tasador.session import materialize

#: Pivots, and how many of their pairs are used: those farthest apart.
PIVOTS, PAIRS = 8, 12
#: Share by which bounds are lowered, far above the rounding of doubles.
SLACK = 1e-9


def squares(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to one other."""
    gap = vectors - other
    return np.einsum("ij,ij->i", gap, gap)


@dataclass
class Pivots:
    """Fixed points, and the pairs of them that give bounds."""

    points: np.ndarray
    pairs: list[tuple[int, int, float]]

    @classmethod
    def among(cls, points: np.ndarray) -> Pivots:
        """Points far from each other, each the farthest from those before it."""
        chosen, nearest = [0], squares(points, points[0])
        while len(chosen) < PIVOTS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squares(points, points[chosen[-1]]))
        points = points[chosen]
        gaps = [(float(np.sqrt(squares(points[i:i + 1], points[j])[0])), i, j) for i in range(len(points)) for j in range(i)]
        return cls(points, [(i, j, gap) for gap, i, j in sorted(gaps, reverse=True)[:PAIRS]])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([squares(vectors, p) for p in self.points], 1).astype(float))

    def bounds(self, cached: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """What each vector is away from each centroid at least, given the
        vectors' distances to the pivots."""
        own, low = self.distances(centroids), np.zeros((len(cached), len(centroids)))
        for i, j, gap in self.pairs:
            one, other = np.outer(cached[:, i], own[:, j]), np.outer(cached[:, j], own[:, i])
            np.maximum(low, (np.abs(one - other) - SLACK * (one + other)) / (gap * (1 + SLACK)), out=low)
        return low


def nearest(vectors: np.ndarray, cached: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid, ties to
    the smaller number."""
    low = pivots.bounds(cached, centroids)
    cluster = low.argmin(1)
    gap = vectors - centroids[cluster]
    best = np.einsum("ij,ij->i", gap, gap)
    low *= low * (1 - SLACK)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((low[:, number] <= best) & (cluster != number))
        found = squares(vectors[rows], centroid)
        closer = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        cluster[rows[closer]], best[rows[closer]] = number, found[closer]
    return cluster, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def centroid_clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: float = 256.0, seed: int = 2,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every
    vector of ``dims`` components, each turned into the integer floor(scale * x).

    The first centroids are the k vectors whose ids hash lowest with ``seed``
    (ties: the lower vector; null ids last); there are fewer where there are
    fewer vectors.  Each round moves the centroids to the mean of their vectors,
    rounded down; one without vectors stays.  ``distance`` is squared, and the
    inertias are its sums over the cluster and over all.

    Vectors that are null, of another length, or hold a null or non-finite
    component are left out, as are those with components so large (2**27 after
    scaling, for 64 of them) that squared distances may not fit a long.  A sum
    that doesn't fit one is null.  Rows that repeat an id or a vector all
    count.  Other columns are ignored.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    limit = int((2**62 / dims) ** 0.5) // 2
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    small = F.forall(F.col(vector_col), lambda x: F.abs(x.cast("double")) * scale < limit)
    kept = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == dims)).where(small).select(
        F.col(id_col).alias("id"), whole.cast("array<long>").alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    result = (f"id {kind}, cluster int, distance long", "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    if not first:
        return spark.createDataFrame([], ", ".join(result).replace("cluster int, cluster_inertia", "cluster_inertia"))
    centroids = np.array([row.vector for row in first], np.int64)
    pivots = Pivots.among(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = pivots.distances(_matrix(batch.column(1), dims))
            cached = pa.ListArray.from_arrays(np.arange(len(away) + 1, dtype=np.int32) * away.shape[1], away.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, cached], ["id", "vector", "away"])

    table = materialize(kept.mapInArrow(measure, f"id {kind}, vector array<long>, away array<double>"), "vectors")

    def placed(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(batch.column("vector"), dims)
        return own, *nearest(own, _matrix(batch.column("away"), len(pivots.points)), centroids, pivots)

    def sums(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                own, cluster, _ = placed(batch, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, own)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(count),
                                              pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

        return run

    for _ in range(rounds):
        parts = table.mapInArrow(sums(centroids), "cluster int, n long, total array<long>").where("n > 0")
        moved = parts.select("cluster", "n", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at").agg(
            F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        centroids = centroids.copy()
        for row in moved.collect():  # k times dims rows
            centroids[row.cluster, row.at] = int(row.total) // row.n

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = placed(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    found = materialize(table.mapInArrow(last, result[0]), "clusters")
    inertia = {row.cluster: int(row.sum) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    long = lambda n: n if n < 2**63 else None
    about = spark.createDataFrame([(c, long(n), long(sum(inertia.values())), centroids[c].tolist()) for c, n in inertia.items()],
                                  result[1])
    return found.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
