"""Jobs that write can be repeated, and what they write feeds the next."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tasador.functions.requests import reject_reason, request_fields
from tasador.operators import monitoring as MO
from tasador.plans import modeling, monitoring, serving
from tasador.sources.tables import read_table


def test_scoring_twice_appends_once(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    first = serving.score_requests(spark, sf001, log)
    assert first.count() == spark.read.parquet(log).count() > 0
    assert serving.score_requests(spark, sf001, log).count() == 0
    stored = spark.read.parquet(log)
    assert stored.count() == stored.select("id").distinct().count() == first.count()


def test_monitoring_reads_what_serving_logged(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    serving.append_to_log(read_table(spark, sf001, "prediction_log"), log)
    first = {r.operation_type: r for r in monitoring.serve_and_monitor(spark, sf001, log).collect()}
    again = {r.operation_type: r for r in monitoring.serve_and_monitor(spark, sf001, log).collect()}
    accepted = serving.validate_requests(spark, sf001).where("accepted").count()
    assert sum(r.n_appended for r in first.values()) == accepted and not any(r.n_appended for r in again.values())
    for segment, r in first.items():
        assert r.n_current == r.n_stored + r.n_appended == again[segment].n_stored
        assert r.drifted_columns == again[segment].drifted_columns


def test_training_twice_registers_two_versions(spark, sf0001, tmp_path):
    registry = str(tmp_path / "registry")
    for _ in range(2):
        modeling.train_segment_models(spark, sf0001, registry)
    versions = spark.read.parquet(f"{registry}/model_versions").groupBy("model_name").agg(
        F.collect_set("version").alias("v"), F.count("version").alias("n")).collect()
    assert len(versions) == 2 and all(len(r.v) == r.n == 2 for r in versions)


@pytest.mark.parametrize("body,reason", [
    ('{"district": "a", "surface": %s, "property_type": "b", "operation_type": "Venta"}' % s + tail, r) for s, tail, r in [
        ("12", "", None), ("12", " \\n", None), ('"1.5e2"', "", None), ('" 7 "', "", None), ('"120d"', "", "surface"),
        ('"0x1p3"', "", "surface"), ('"Infinity"', "", "surface"), ("12", " trailing", "malformed"), ("12", "]", "malformed"),
        ("12", "}", "malformed"), ("12", ",{}", "malformed"), ("12", ', "a": 1', "malformed"), ('1, "surface": 2', "", "malformed")]])
def test_request_bodies_are_read_strictly(spark, body, reason):
    row = spark.createDataFrame([(body.replace("\\n", "\n"),)], "body string")
    assert row.select(reject_reason(request_fields("body"))).first()[0] == reason


def test_latency_percentiles(spark, sf001):
    events = MO.request_events(read_table(spark, sf001, "http_requests"))
    rows = events.select(F.date_trunc("hour", "ts").alias("h"), *MO.LABELS, "duration_s").toPandas()
    want = {}
    for key, g in rows.groupby(["h", *MO.LABELS]):
        for q, name in ((50, "p50_s"), (95, "p95_s"), (99, "p99_s")):
            below, before, n = 0, 0.0, len(g)
            want[key, name] = 10.0
            for bound in MO.LATENCY_BOUNDS:
                count = int((g.duration_s <= bound).sum())
                if count * 100 >= q * n:
                    want[key, name] = before + (bound - before) * (q * n / 100 - below) / (count - below)
                    break
                below, before = count, bound
    got = monitoring.latency_percentiles(spark, sf001).toPandas()
    assert len(got) * 3 == len(want)
    for r in got.itertuples():
        for name in ("p50_s", "p95_s", "p99_s"):
            assert getattr(r, name) == pytest.approx(want[(r.hour, r.method, r.route, r.status_code), name], rel=1e-9)
