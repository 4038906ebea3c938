"""Models that are trained, published and served."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tasador.plans import modeling, monitoring, serving
from tasador.plans import preset as P
from tasador.sources.tables import read_table


def test_retrained_models_serve_the_requests(spark, sf0001, tmp_path):
    registry, served, log = (str(tmp_path / n) for n in ("registry", "served", "log"))
    rows = modeling.retrain_and_serve(spark, sf0001, registry, served, log).collect()
    accepted = {r.request_id for r in serving.validate_requests(spark, sf0001).where("accepted").collect()}
    assert {r.id for r in rows} == accepted and len(rows) == len(accepted)
    top = {r.model_name: r.v for r in read_table(spark, sf0001, "model_versions").groupBy("model_name").agg(
        F.max(F.col("version").cast("int")).alias("v")).collect()}
    assert all(r.model_version == str(top[P.MODEL_NAMES[r.operation_type]] + 1) and 0 < r.predicted_price_usd < float("inf") for r in rows)
    prices = {}
    for r in rows:
        prices.setdefault((r.operation_type, r.district, r.surface, r.property_type), set()).add(r.predicted_price_usd)
    assert all(len(p) == 1 for p in prices.values())
    assert spark.read.parquet(log).count() == len(rows)
    newest = {r.model_name: r.latest_version for r in monitoring.latest_model_summary(spark, sf0001, registry).collect()}
    assert newest == {n: str(v + 1) for n, v in top.items()}


def test_failed_publish_leaves_the_old_models(spark, sf0001, tmp_path, monkeypatch):
    served = str(tmp_path / "served")
    found = modeling.export_portable_models(spark, sf0001, served).collect()
    assert len(found) == 2 and all(r.within_tol and r.n_rows > 0 and r.max_abs_diff < 1e-6 for r in found)
    release = serving.current_release(spark, served)
    rows, models, _ = modeling._train_and_score(spark, sf0001)
    with pytest.raises(RuntimeError):  # no difference is below a negative tolerance
        modeling.publish_models(spark, models, dict.fromkeys(P.MODEL_NAMES.values(), "99"), rows, served, tol=-1.0)
    assert serving.current_release(spark, served) == release
    assert {r.version for r in serving.ServedModels(spark, release).latest.collect()} == {r.version for r in found}


def test_only_better_models_are_promoted(spark, sf0001, tmp_path):
    table, registry, served, online = (str(tmp_path / n) for n in ("clean", "registry", "served", "online"))
    found = {r.operation_type: r for r in modeling.retrain_on_new_listings(spark, sf0001, table, registry, served, online).collect()}
    merged = spark.read.parquet(f"{table}/snapshot=00000002").where("price_usd > 0")
    assert {s: r.n_train + r.n_test for s, r in found.items()} == {
        r[0]: r[1] for r in merged.groupBy(P.SEGMENT).count().collect() if r[0] in P.SEGMENTS}
    runs = monitoring.run_history(spark, sf0001, registry)
    assert runs.count() == read_table(spark, sf0001, "model_runs").count() + len(found)
    promoted = {s for s, r in found.items() if r.promoted}
    for r in found.values():
        better = None not in (r.served_mape_pct, r.candidate_mape_pct) and r.candidate_mape_pct < r.served_mape_pct
        assert r.promoted == better and (r.live_version != r.served_version) == better
    release = serving.current_release(spark, served)
    assert (release is not None) == bool(promoted)
    if release:
        live = {r.model_name: r.version for r in serving.ServedModels(spark, release).latest.collect()}
        assert live == {P.MODEL_NAMES[s]: r.live_version for s, r in found.items()}


def test_saved_models_score_as_before(spark, sf0001):
    rows = modeling.model_save_load(spark, sf0001).collect()
    assert len(rows) == 2 and all(r.max_abs_diff == 0 and r.same_vocabulary and r.n_rows > 0 for r in rows)


def test_out_of_time_evaluation(spark, sf0001):
    rows = modeling.out_of_time_eval(spark, sf0001).collect()
    splits = {(r[0], r[1]): r[2] for r in modeling.out_of_time(P.clean(spark, sf0001)).groupBy(P.SEGMENT, "split").count().collect()}
    assert {r.operation_type for r in rows} == set(P.SEGMENTS)
    for r in rows:
        assert (r.n_train, r.n_test) == (splits[r.operation_type, "train"], splits.get((r.operation_type, "test"), 0))
        assert r.n_test == 0 or (r.test_mae > 0 and r.test_r2 <= 1)


def test_variants_score_the_same_rows(spark, sf0001):
    rows = modeling.compare_variants(spark, sf0001).collect()
    assert len({(r.encoding, r.scope, r.target, r.operation_type) for r in rows}) == len(rows) == 16
    assert len({(r.operation_type, r.n_test) for r in rows}) == 2 and all(r.test_r2 <= 1 and r.test_mape_pct > 0 for r in rows)
