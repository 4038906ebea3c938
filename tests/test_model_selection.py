"""Model selection jobs over small tables and short grids: their laws hold."""

from __future__ import annotations

import numpy as np

from tasador.plans import modeling


def test_cross_validation_has_five_folds_per_setting(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modeling, "CV_CONFIGS", ((2, 20),))
    rows = modeling.cross_validate(spark, sf0001).collect()
    assert {(r.operation_type, r.with_avg) for r in rows} == {(s, a) for s in ("Venta", "Alquiler") for a in (True, False)}
    for r in rows:
        assert len(r.r2_by_fold) == 5
        assert np.isclose(r.r2_mean, np.mean(r.r2_by_fold)) and np.isclose(r.r2_std, np.std(r.r2_by_fold))


def test_grid_search_ranks_every_setting(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modeling, "GRID_DEPTHS", (2,))
    monkeypatch.setattr(modeling, "GRID_CHILD_WEIGHTS", (1, 10))
    rows = modeling.holdout_grid_search(spark, sf0001).collect()
    for segment in ("Venta", "Alquiler"):
        own = sorted((r for r in rows if r.operation_type == segment), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4] and sum(r.top3 for r in own) == 3
        assert [r.val_mape_pct for r in own] == sorted(r.val_mape_pct for r in own)


def test_ablation_compares_equal_splits(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modeling, "ABLATION_SEEDS", (42,))
    rows = modeling.feature_ablation(spark, sf0001).collect()
    assert len(rows) == 2 and all(np.isclose(r.delta, r.r2_with - r.r2_without) and r.n_test > 0 for r in rows)
