"""Cleaning operators on small hand-built inputs, and the funnel's laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tasador.operators import cleaning as C
from tasador.plans import preset as P


def test_dedup_keeps_earliest_with_nulls_equal(spark):
    rows = [
        ("b", None, "x", dt.date(2020, 1, 5), "s1"),
        ("a", None, "x", dt.date(2020, 1, 3), "s2"),   # earliest of the group
        ("c", None, "x", None, "s3"),                  # no date: last
        ("d", 1.0, "x", dt.date(2019, 1, 1), "s4"),    # other content
        ("e", None, "x", dt.date(2020, 1, 3), "s5"),   # same date as "a": larger id loses
    ]
    df = spark.createDataFrame(rows, "id string, lat double, title string, created_on date, l6 string")
    out = C.dedup_keep_earliest(df, ["lat", "title"]).collect()
    assert sorted(r["id"] for r in out) == ["a", "d"]
    assert {r["id"]: r["l6"] for r in out} == {"a": "s2", "d": "s4"}


def test_dedup_with_only_undated_rows_keeps_smallest_id(spark):
    df = spark.createDataFrame([("z", "t", None), ("y", "t", None)], "id string, title string, created_on date")
    assert [r["id"] for r in C.dedup_keep_earliest(df, ["title"]).collect()] == ["y"]


def test_coalesce_surface(spark):
    df = spark.createDataFrame([(None, 80.0), (100.0, 80.0), (None, None)], "surface_total double, surface_covered double")
    out = [r["surface"] for r in C.coalesce_columns(df, "surface", ["surface_total", "surface_covered"]).collect()]
    assert out == [80.0, 100.0, None]


def test_currency_conversion(spark):
    df = spark.createDataFrame([(350.0, "PEN"), (100.0, "USD"), (100.0, "EUR"), (100.0, None)],
                               "price double, currency string")
    out = C.normalize_currency(df, "price", "currency", "price_usd", P.USD_RATES).collect()
    assert len(out) == 3
    got = {r["currency"]: r["price_usd"] for r in out}
    assert got["PEN"] == pytest.approx(100.0)
    assert got["USD"] == 100.0
    assert got["EUR"] is None


def _trim(spark, rows):
    df = spark.createDataFrame(rows, "operation_type string, price_usd double")
    bounds = C.fit_group_quantile_bounds(df, "operation_type", "price_usd", 0.01, 0.99)
    return bounds, C.trim_group_quantiles(df, bounds, "operation_type", "price_usd")


def test_quantile_trim_interpolates(spark):
    bounds, kept = _trim(spark, [("V", 1.0), ("V", 2.0), ("V", 3.0), ("V", 10.0)])
    b = bounds.first()
    assert b["p_low"] == pytest.approx(1.03)
    assert b["p_high"] == pytest.approx(9.79)
    assert sorted(r["price_usd"] for r in kept.collect()) == [2.0, 3.0]


def test_quantile_trim_small_groups(spark):
    _, kept = _trim(spark, [("A", 100.0), ("A", 200.0), ("S", 5.0), (None, 7.0), ("V", None)])
    assert [(r["operation_type"], r["price_usd"]) for r in kept.collect()] == [("S", 5.0)]


def test_quantile_trim_counts_repeated_values(spark):
    rows = [("V", float(v)) for v in [1, 1, 1, 2, 2, 3, 50]]
    bounds, _ = _trim(spark, rows)
    import numpy as np
    b = bounds.first()
    assert b["n"] == 7
    assert b["p_low"] == pytest.approx(np.quantile([1, 1, 1, 2, 2, 3, 50], 0.01))
    assert b["p_high"] == pytest.approx(np.quantile([1, 1, 1, 2, 2, 3, 50], 0.99))


def test_surface_floor(spark):
    df = spark.createDataFrame([(9.99,), (10.0,)], "surface double")
    assert [r["surface"] for r in C.filter_min_value(df, "surface", 10).collect()] == [10.0]


def test_impute_group_mean(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("A", None), ("B", None), ("B", 0.0)],
                               "l4 string, lat double")
    df = df.withColumn("lon", F.col("lat"))
    means = C.fit_group_means(df.where(F.col("l4") == "A"), "l4", ["lat", "lon"])
    out = C.impute_group_mean(df, means, "l4", ["lat", "lon"]).collect()
    assert [r["lat"] for r in out if r["l4"] == "A"] == [1.0, 3.0, 2.0]
    assert sorted((r["lat"] is None) for r in out if r["l4"] == "B") == [False, True]
