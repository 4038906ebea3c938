"""Encodings on hand-checkable groups, and the leakage property."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tasador.operators import features as FE
from tasador.plans import features as PF
from tasador.plans import preset as P


@pytest.fixture()
def groups(spark):
    return spark.createDataFrame([("1", "V", "A", 10.0), ("2", "V", "A", 20.0), ("3", "V", "B", 60.0)],
                                 "id string, op string, g string, x double")


def test_smoothed_leave_one_out(groups):
    out = {r["id"]: r["enc"] for r in FE.smoothed_loo_encode(groups, "op", "g", "x", "enc", 10).collect()}
    assert out["1"] == pytest.approx(320 / 11)
    assert out["2"] == pytest.approx(310 / 11)
    assert out["3"] == pytest.approx(30.0)


def test_lookup_fit_and_apply(spark, groups):
    lookup = FE.target_lookup_fit(groups, "op", "g", "x", 10)
    rows = {(r["district"]): r for r in lookup.collect()}
    assert rows["A"]["encoded"] == pytest.approx(27.5)
    assert rows["B"]["encoded"] == pytest.approx(360 / 11)
    assert rows[None]["encoded"] == pytest.approx(30.0) and rows[None]["n"] == 3
    new = spark.createDataFrame([("a", "V", "A"), ("b", "V", "B"), ("c", "V", "C"), ("d", "R", "A")],
                                "id string, op string, g string")
    out = {r["id"]: (r["encoded"], r["unseen"]) for r in FE.target_lookup_apply(new, lookup, "op", "g").collect()}
    assert out["a"][0] == pytest.approx(27.5) and out["a"][1] is False
    assert out["b"][0] == pytest.approx(360 / 11)
    assert out["c"] == (pytest.approx(30.0), True)
    assert out["d"] == (None, True)


def test_leakage_diagnostic_singleton(groups):
    out = {r["id"]: r for r in FE.leakage_diagnostic(groups, "op", "g", "x").collect()}
    assert out["3"]["loo_mean"] is None and out["3"]["gap_pct"] is None
    assert out["1"]["group_mean"] == pytest.approx(15.0)
    assert out["1"]["loo_mean"] == pytest.approx(20.0)
    assert out["1"]["gap_pct"] == pytest.approx(25.0)


def test_null_group_gets_no_encoding(spark):
    df = spark.createDataFrame([("1", "V", None, 10.0), ("2", "V", None, 20.0)], "id string, op string, g string, x double")
    assert [r["enc"] for r in FE.smoothed_loo_encode(df, "op", "g", "x", "enc", 10).collect()] == [None, None]


def test_fold_safe_test_values_ignore_test_prices(spark, sf001):
    s = PF.out_of_time(P.unit_price(P.clean(spark, sf001)))
    train, test = s.where(F.col("split") == "train"), s.where(F.col("split") == "test")
    _, te1 = PF.fold_safe(train, test)
    shifted = test.withColumn("price_usd", F.col("price_usd") * 3).withColumn("x", F.col("x") * 3)
    _, te2 = PF.fold_safe(train, shifted)
    a = te1.select("id", "encoded")
    b = te2.select("id", "encoded")
    assert a.count() == test.count()
    assert a.exceptAll(b).count() == 0


def test_encoding_falls_as_own_price_rises(spark, sf001):
    f = PF.build_feature_table(spark, sf001).withColumn("x", F.col("price_usd") / F.col("surface"))
    rows = f.where((F.col("district") == f.first()["district"]) & (F.col("operation_type") == f.first()["operation_type"]))
    pts = sorted((r["x"], r["district_avg_price_per_m2"]) for r in rows.collect())
    for (x1, e1), (x2, e2) in zip(pts, pts[1:]):
        if x2 > x1:
            assert e2 < e1


def test_vocabulary_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("V", "b"), ("V", "a"), ("V", "B"), ("V", "á"), ("V", None), ("V", "a")],
                               "op string, d string")
    v = FE.category_vocabulary(df, "op", {"district": "d"}).orderBy("code").collect()
    assert [r["value"] for r in v] == sorted(["b", "a", "B", "á"])
    assert [r["code"] for r in v] == [0, 1, 2, 3]


def test_encode_with_vocabulary_unseen_is_missing(spark):
    vocab = spark.createDataFrame([("m", "1", "property_type", "Casa", 0), ("m", "1", "property_type", "Lote", 1)],
                                  "model_name string, version string, column_name string, value string, code int")
    df = spark.createDataFrame([("m", "1", "Lote"), ("m", "1", "Oficina")], "model_name string, version string, property_type string")
    from tasador.operators.scoring import attach_codes
    out = attach_codes(df, vocab, {"c": "property_type"}).collect()
    assert {r["property_type"]: r["c"] for r in out} == {"Lote": 1, "Oficina": None}


def test_one_hot_rows_sum_to_one(spark, sf001):
    oh = PF.one_hot_encode(spark, sf001)
    bad = oh.where((F.aggregate("district_onehot", F.lit(0), lambda a, b: a + b) != 1)
                   | (F.aggregate("property_type_onehot", F.lit(0), lambda a, b: a + b) > 1))
    assert bad.count() == 0
    lens = oh.select(F.size("district_onehot").alias("n")).distinct().collect()
    assert len(lens) == 1


def test_unseen_values(spark):
    tr = spark.createDataFrame([("V", "A"), ("V", "B")], "op string, d string")
    te = spark.createDataFrame([("V", "A"), ("V", "C"), ("V", "C"), ("V", None), ("R", "A")], "op string, d string")
    out = {(r["op"], r["value"]): r["n_test_rows"] for r in FE.unseen_values(tr, te, "op", {"district": "d"}).collect()}
    assert out == {("V", "C"): 2, ("R", "A"): 1}
