"""Regression metrics and the formula-prediction evaluations."""

from __future__ import annotations

import math

import pytest
from tasador.plans import modeling as MD


def test_formula_evaluations_are_consistent(spark, sf001):
    reg = {r["operation_type"]: r for r in MD.regression_metrics(spark, sf001).collect()}
    naive = {r["operation_type"]: r for r in MD.naive_baseline(spark, sf001).collect()}
    gap = {r["operation_type"]: r for r in MD.overfit_gap(spark, sf001).collect()}
    for seg, r in reg.items():
        assert r["r2"] <= 1
        if seg in naive:
            assert naive[seg]["mape_ratio"] == pytest.approx(naive[seg]["mape_pct"] / r["mape_pct"])
            assert naive[seg]["beats_naive"] == (r["r2"] > naive[seg]["r2"])
        if seg in gap:
            assert gap[seg]["r2_test"] == pytest.approx(r["r2"])
            assert gap[seg]["r2_gap"] == pytest.approx(gap[seg]["r2_train"] - gap[seg]["r2_test"])
