"""Nearest sites and recovered districts against a full search."""

from __future__ import annotations

import math
import os
import random

import pytest

from tasador.operators import geo
from tasador.operators.geo import nearest_site


def km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def search(place, sites):
    return min((round(km(place, site), 9), label) for *site, label in sites)


def test_nearest_sites_all_over_the_globe(spark):
    rng = random.Random(3)
    town = lambda: (-16.4 + rng.gauss(0, 0.05), -71.5 + rng.gauss(0, 0.05))
    world = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    sites = [(*town(), f"d{i % 9}") for i in range(300)] + [(*world(), f"w{i}") for i in range(30)]
    sites += [(10.0, 20.0, "b"), (10.0, 20.0, "a"), (0.0, 179.9999, "east"), (90.0, 5.0, "pole")]
    asked = [town() for _ in range(60)] + [world() for _ in range(60)] + [(10.0, 20.0), (0.0, -179.9999), (89.99, -170.0), sites[0][:2]]
    frame = spark.createDataFrame(sites + [(None, 1.0, "x"), (1.0, 1.0, None)], "lat double, lon double, label string")
    queries = spark.createDataFrame(asked * 2 + [(None, 2.0)], "lat double, lon double")
    got = {(r.lat, r.lon): (r.distance_km, r.label) for r in nearest_site(queries, frame, "lat", "lon", "label").collect()}
    assert set(got) == set(asked)
    for place, (distance, label) in got.items():
        want = search(place, sites)
        assert (distance, label) == (pytest.approx(want[0], abs=1e-6), want[1])
    assert got[10.0, 20.0] == (0.0, "a")
    assert nearest_site(queries, frame.limit(0), "lat", "lon", "label").count() == 0


def test_queries_are_not_gathered_by_large_cubes(spark, monkeypatch):
    rng = random.Random(5)
    town = lambda n: spark.createDataFrame([(-16.4 + rng.gauss(0, 0.05), -71.5 + rng.gauss(0, 0.05), "d") for _ in range(n)], "lat double, lon double, label string")
    plans, write = [], geo.materialize

    def record(frame, job):
        if job == "near_cubes":
            plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return write(frame, job)

    monkeypatch.setattr(geo, "materialize", record)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "20000b")
    try:
        assert nearest_site(town(50), town(5000), "lat", "lon", "label").count() == 50
    finally:
        spark.conf.set(threshold, before)
    # all of the town lies in one or a few cubes of the first steps
    assert all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans[:3])
