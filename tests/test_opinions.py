"""Comparable listings and price explanations against plain Python."""

from __future__ import annotations

import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tasador.operators import attribution as A
from tasador.operators.nearest import nearest_items
from tasador.plans import opinions, serving
from tasador.plans import preset as P
from tasador.plans.features import build_feature_table


def test_nearest_items_equal_a_full_search(spark):
    rng = random.Random(1)
    items = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(0, 60, 3)]), i) for i in range(400)] + [("c", 5, 900)]
    queries = [(g, x) for g in ("a", "b", "c", "d", None) for x in (-5, 0, 1, 30, 31, 99, None)] * 2
    rows = spark.createDataFrame([(g, None if x is None else float(x), i) for g, x, i in items], "g string, x double, i int")
    asked = spark.createDataFrame([(g, None if x is None else float(x)) for g, x in queries], "g string, x double")
    got = {(r.g, r.x): [(n.distance, n.item.i) for n in r.nearest]
           for r in nearest_items(asked, rows.select("g", "x", F.struct("i").alias("item")), ["g"], "x", "item", 4).collect()}
    want = {(g, x): sorted((abs(y - x), i) for h, y, i in items if h == g and y is not None)[:4] for g, x in queries if None not in (g, x)}
    assert got == {key: near for key, near in want.items() if near}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_comparable_listings(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    listings = {}
    for r in P.clean(spark, data_dir).collect():
        if r.property_type is not None and r.operation_type is not None:
            listings.setdefault((r.operation_type, r.property_type, r.l4.strip(" ").lower()), []).append(r)
    got = {r.id: r for r in opinions.comparable_listings(spark, data_dir).collect()}
    requests = opinions._accepted(spark, data_dir).collect()
    assert sorted(got) == sorted(r.id for r in requests)
    for q in requests:
        own = listings.get((q.operation_type, q.property_type, (q.district or "").strip(" ").lower()), [])
        near = sorted(own, key=lambda r: (abs(r.surface - q.surface), -r.created_on.toordinal() if r.created_on else math.inf, r.id))[:10]
        r = got[q.id]
        assert (r.n_comparable, r.nearest_ids) == (len(own), [x.id for x in near])
        if near:
            median = statistics.median(x.price_usd / x.surface for x in near)
            assert (r.median_price_per_m2, r.suggested_price_usd) == pytest.approx((median, q.surface * median), rel=1e-12)
        else:
            assert r.median_price_per_m2 is None and r.suggested_price_usd is None


def test_price_explanations(spark, data_root):
    """Means over all listings with the request's inputs put in, scored by the
    serving expressions."""
    data_dir = os.path.join(data_root, "sf0.001")
    got = opinions.explain_request_prices(spark, data_dir).collect()
    served = serving.ServedModels(spark, data_dir)
    scores = {r.id: r.log_prediction for r in served.score(opinions._accepted(spark, data_dir)).select("id", "log_prediction").collect()}
    assert {r.id: r.log_prediction for r in got} == pytest.approx(scores, abs=1e-9)
    for r in got:
        assert r.base_log_price + r.district_effect + r.surface_effect + r.property_type_effect == pytest.approx(r.log_prediction, abs=1e-9)

    listings = build_feature_table(spark, data_dir)
    asked = opinions._accepted(spark, data_dir).orderBy("id").limit(6).select("id", *(F.col(c).alias(f"q_{c}") for c in (
        "district", "surface", "property_type", P.SEGMENT)))
    pairs = asked.join(listings.drop("id"), F.col(f"q_{P.SEGMENT}") == F.col(P.SEGMENT))
    names = "district", "surface", "property_type"
    mean = {}
    for s in A._subsets(names):
        mixed = pairs.select("id", P.SEGMENT, *(F.col(f"q_{c}" if c in s else c).alias(c) for c in names))
        for r in served.score(mixed).groupBy("id").agg(F.avg("log_prediction").alias("v")).collect():
            mean[r.id, s] = r.v
    explained = {r.id: r for r in got}
    for id_ in {i for i, _ in mean}:
        v = lambda *s: mean[id_, frozenset(s)]
        assert explained[id_].base_log_price == pytest.approx(v(), abs=1e-9)
        for i in names:
            a, b = (c for c in names if c != i)
            want = (v(i) - v()) / 3 + (v(i, a) - v(a)) / 6 + (v(i, b) - v(b)) / 6 + (v(i, a, b) - v(a, b)) / 3
            assert explained[id_][f"{i}_effect"] == pytest.approx(want, abs=1e-9)


def test_explanations_without_rows_or_model(spark):
    leaf = {"tree": 0, "node": 0, "feature": None, "threshold": None, "leaf_value": 2.0}
    models = {("m", "1"): A.leaves_of([leaf], ["x"])}
    queries = spark.createDataFrame([(1, "m", "1", None), (2, "m", "1", 7.0), (3, None, None, 1.0)], "id long, model_name string, version string, x double")
    got = {r.id: tuple(r)[1:] for r in A.input_effects(queries, queries.limit(0), models, {"x": "x"}, ["id"]).collect()}
    assert got == {1: (None, 2.0, None), 2: (None, 2.0, None), 3: (None, None, None)}
    with_rows = {r.id: tuple(r)[1:] for r in A.input_effects(queries, queries, models, {"x": "x"}, ["id"]).collect()}
    assert with_rows == {1: (2.0, 2.0, 0.0), 2: (2.0, 2.0, 0.0), 3: (None, None, None)}
    with pytest.raises(ValueError, match="node 0"):
        A.leaves_of([leaf | {"node": 1}], ["x"])
