"""Centroid clusters against plain Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tasador.llm import clusters, jobs
from tasador.llm.clusters import centroid_clusters
from tasador.sources.tables import read_table


def direct(rows, k, dims, rounds=5):
    """(id, cluster, distance, cluster's and whole inertia, centroid) of every row."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)]
    draw = lambda row: (row[0] is None, hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=draw)[:k]]
    place = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    found = [(i, *place(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, c, d in found if c == n) for n in range(k)}
    return sorted(((i, n, d, inertia[n], sum(inertia.values()), centroids[n]) for i, n, d in found), key=repr)


@pytest.mark.parametrize("k", [1, 7, 400])
def test_clusters_equal_those_of_all_distances(spark, k):
    rng = np.random.default_rng(1)
    rows = [(i, (v + 3 * (i % 5)).tolist()) for i, v in enumerate(rng.normal(size=(250, 4)).round(1))]
    rows += [(1000 + i, [0.5, -0.5, 0.5, 0.5]) for i in range(60)] + [(2000, None), (2001, []), (2002, [1.0] * 3), (3, rows[3][1]),
             (2003, [1.0, None, 1.0, 1.0]), (2004, [float("nan")] * 4), (2005, [float("-inf")] * 4), (2006, [1e30] * 4), (None, [2.0] * 4)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    got = centroid_clusters(table, k=k, dims=4)
    assert sorted(map(tuple, got.collect()), key=repr) == direct(rows, k, 4)
    empty = centroid_clusters(table.limit(0), k=k, dims=4)
    assert empty.count() == 0 and empty.dtypes == got.dtypes


def test_bounds_hold_and_spare_far_centroids():
    rng = np.random.default_rng(3)
    centres = rng.integers(-10**6, 10**6, size=(30, 8))
    own = centres[rng.integers(0, 30, 2000)] + rng.integers(-9, 10, (2000, 8))
    own[:50] = centres[0]
    pivots = clusters.Pivots.among(centres)
    low = pivots.bounds(pivots.distances(own), centres)
    real = np.stack([np.sqrt(clusters.squares(own, c).astype(float)) for c in centres], 1)
    assert (low <= real).all()
    assert (low > real.min(1)[:, None]).mean() > 0.8


def test_stored_vectors(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in direct(rows, 40, 64)]
    assert sorted(map(tuple, jobs.vector_clusters(spark, folder).collect()), key=repr) == sorted(want, key=repr)
