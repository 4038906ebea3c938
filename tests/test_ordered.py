"""Exact quantiles and running totals without whole-group windows, against NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tasador.operators.ordered import group_quantiles, ordered_prefix


def test_group_quantiles_match_numpy(spark):
    rnd = random.Random(1)
    rows = ([("a", float(rnd.randint(0, 500))) for _ in range(3000)] + [("b", rnd.random()) for _ in range(1000)]
            + [(None, 3.0), (None, 5.0), ("c", 7.0), ("c", None)])
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.01, 0.25, 0.5, 0.99]
    out = {r["g"]: r for r in group_quantiles(df, ["g"], "v", qs).collect()}
    for g in ("a", "b", None, "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert out[g]["n"] == len(vals)
        for i, q in enumerate(qs):
            assert out[g][f"q{i}"] == pytest.approx(np.quantile(vals, q), rel=1e-12, abs=1e-12)
    glob = group_quantiles(df, [], "v", qs).first()
    allv = np.array([v for _, v in rows if v is not None])
    for i, q in enumerate(qs):
        assert glob[f"q{i}"] == pytest.approx(np.quantile(allv, q), rel=1e-12)


def test_ordered_prefix_with_null_group(spark):
    df = spark.createDataFrame([(None, 1.0, 2), (None, 2.0, 3), ("x", 1.0, 1)], "g string, v double, w long")
    out = {(r["g"], r["v"]): r["cum_w"] for r in ordered_prefix(df, ["g"], "v", ["w"], 4).collect()}
    assert out == {(None, 1.0): 2, (None, 2.0): 5, ("x", 1.0): 1}
