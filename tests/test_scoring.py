"""Request validation edge cases, tree-table scoring against a plain Python
traversal, and parity of the logged predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tasador.operators import scoring as SC
from tasador.plans import serving as SV


def _validate(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    return {r["request_id"]: r["reason"] for r in SC.validate(df).collect()}


def test_validation_rules(spark):
    # Made-up request bodies for the test, one rule broken per body.
    bodies = [
        '{"district": "Cayma", "surface": 0, "property_type": "Casa", "operation_type": "Venta"}',
        '{"district": "", "surface": 50, "property_type": "Casa", "operation_type": "Venta"}',
        '{"district": "Cayma", "surface": 50, "property_type": "Casa", "operation_type": "venta"}',
        '{"district": "Cayma", "surface": 5, "property_type": "Casa", "operation_type": "Venta"}',
        '{"district": "Cayma", "surface": "120", "property_type": "Casa", "operation_type": "Alquiler", "source": "web"}',
        '{"district": "Cayma", "surface": -3, "property_type": "Casa", "operation_type": "Venta"}',
        '{"district": 7, "surface": 50, "property_type": "Casa", "operation_type": "Venta"}',
        '{"district": "Cayma", "surface": 50, "property_type": null, "operation_type": "Venta"}',
        '{"district": "Cayma", "surface": 50, "property_type": "Casa"}',
        '{"district": "Cayma", "surface": 50, "property_type": "Casa", "operation_type": "Alquiler temporal"}',
        '{"district": "Cayma", "surface": 5',
        'district=Cayma',
        '[1, 2]',
        '{"surface": "abc", "district": " Cayma ", "property_type": "Casa", "operation_type": "Venta"}',
        '{"operation_type": "Venta", "property_type": "Casa", "surface": 75.5, "district": "Caym\\u00e1"}',
        '{"district": "Cayma", "surface": true, "property_type": "Casa", "operation_type": "Venta"}',
    ]
    got = _validate(spark, bodies)
    assert got == {0: "surface", 1: "district", 2: "operation_type", 3: None, 4: None, 5: "surface",
                   6: "district", 7: "property_type", 8: "operation_type", 9: "operation_type",
                   10: "malformed", 11: "malformed", 12: "malformed", 13: "surface", 14: None, 15: "surface"}


def test_quoted_surface_is_read_as_number(spark):
    df = spark.createDataFrame([(1, '{"district": "A", "surface": "120", "property_type": "Casa", "operation_type": "Venta"}')],
                               "request_id long, body string")
    assert SC.validate(df).first()["surface"] == 120.0


def _walk(nodes, row):
    trees = {}
    for n in nodes:
        trees.setdefault(n["tree"], {})[n["node"]] = n
    total = 0.0
    for t in trees.values():
        n = t[0]
        while n["feature"] is not None:
            v = row[n["feature"]]
            if v is None:
                left = n["missing_left"]
            elif n["threshold"] is not None:
                left = v < n["threshold"]
            else:
                left = v in (n["left_codes"] or [])
            n = t[n["left_child"] if left else n["right_child"]]
        total += n["leaf_value"]
    return total


def test_tree_expression_matches_python_walk(spark, sf001):
    models = SV.ServedModels(spark, sf001)
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet").withColumn("version", F.lit(None).cast("string"))
    scored = models.score(log.drop("version")).select(
        "model_name", "version", "district_code", "surface", "property_type_code", "log_prediction").collect()
    for r in scored[:300]:
        ns = [n for n in models.nodes if n["model_name"] == r["model_name"] and n["version"] == r["version"]]
        row = {"district": r["district_code"], "surface": r["surface"], "property_type": r["property_type_code"]}
        assert r["log_prediction"] == pytest.approx(_walk(ns, row), abs=1e-12)


def test_rescored_log_within_tolerance(spark, sf001):
    for r in SV.rescore_prediction_log(spark, sf001).collect():
        if r["n_rescored"]:
            assert r["within_tol"] is True
        else:
            assert r["within_tol"] is None and r["max_abs_diff"] is None


def test_score_requests_logs_only_accepted(spark, sf001):
    scored = SV.score_requests(spark, sf001)
    accepted = SV.validate_requests(spark, sf001).where("accepted")
    assert scored.count() == accepted.count()
    assert scored.select("id").subtract(accepted.select(F.col("request_id").alias("id"))).count() == 0
    assert scored.where(F.col("predicted_price_usd").isNull()).count() == 0
    assert scored.where(F.col("latency_ms") < 0).count() == 0


def test_batch_scores_every_listing(spark, sf001):
    out = SV.batch_score_listings(spark, sf001)
    assert out.where(F.col("log_prediction").isNull()).count() == 0
    r = out.first()
    assert r["predicted_price_usd"] == pytest.approx(math.exp(r["log_prediction"]))


def test_encoded_vector_uses_nan_for_unknown(spark, sf001):
    out = SV.category_encode(spark, sf001).where(F.col("district_code").isNull()).first()
    assert math.isnan(out["features"][0])


def _python_reason(body):
    """The endpoint rules read directly in Python, for comparison."""
    import json
    try:
        o = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(o, dict):
        return "malformed"

    def text(k):
        v = o.get(k)
        return v if isinstance(v, str) and len(v) >= 1 else None

    def number(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str):
            try:
                x = float(v.strip())
            except ValueError:
                return None
            return None if math.isnan(x) else x
        return None

    if text("district") is None:
        return "district"
    s = number(o.get("surface"))
    if s is None or s <= 0:
        return "surface"
    if text("property_type") is None:
        return "property_type"
    if o.get("operation_type") not in ("Venta", "Alquiler"):
        return "operation_type"
    return None


def test_validation_equals_python_reading_of_rules(spark, sf001):
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{sf001}/prediction_requests.parquet").to_pylist()
    want = {r["request_id"]: _python_reason(r["body"]) for r in rows}
    got = {r["request_id"]: r["reason"] for r in SV.validate_requests(spark, sf001).collect()}
    assert got == want
