"""Seeded splits: exact sizes, disjoint and complete sides, independence
from partitioning, and out-of-time boundaries."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tasador.operators import splits as SP


def _ids(spark, sizes):
    rows = [(f"{seg}-{i:06d}", seg) for seg, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "id string, op string")


def test_exact_test_sizes(spark):
    df = _ids(spark, {"Venta": 4777, "Alquiler": 2034, "tiny": 1})
    out = SP.train_test_split(df, "op", "id", 0.2, 42)
    got = {(r["op"], r["split"]): r["count"] for r in out.groupBy("op", "split").count().collect()}
    assert got[("Venta", "test")] == 956
    assert got[("Alquiler", "test")] == 407
    assert got[("tiny", "test")] == 1
    assert out.count() == df.count() and out.select("id").distinct().count() == df.count()


def test_split_does_not_depend_on_partitioning(spark):
    df = _ids(spark, {"Venta": 3000, "Alquiler": 500})
    a = SP.train_test_split(df.repartition(1), "op", "id", 0.2, 42).select("id", "split")
    b = SP.train_test_split(df.repartition(13, "id").orderBy(F.rand(7)), "op", "id", 0.2, 42).select("id", "split")
    assert a.exceptAll(b).count() == 0
    c = SP.train_test_split(df, "op", "id", 0.2, 1).select("id", "split")
    assert a.exceptAll(c).count() > 0


def test_three_way_sizes(spark):
    df = _ids(spark, {"V": 1001, "A": 7})
    out = SP.three_way_split(df, "op", "id", 0.4, 0.5, 42)
    got = {(r["op"], r["split"]): r["count"] for r in out.groupBy("op", "split").count().collect()}
    for seg, n in (("V", 1001), ("A", 7)):
        h = math.ceil(0.4 * n)
        assert got.get((seg, "test"), 0) == math.ceil(0.5 * h)
        assert got.get((seg, "validation"), 0) == h - math.ceil(0.5 * h)
        assert got.get((seg, "train"), 0) == n - h


def test_kfold_sizes(spark):
    df = _ids(spark, {"V": 1003, "A": 4})
    out = SP.kfold_assign(df, "op", "id", 5, 42)
    got = {(r["op"], r["fold"]): r["count"] for r in out.groupBy("op", "fold").count().collect()}
    for seg, n in (("V", 1003), ("A", 4)):
        for f in range(5):
            assert got.get((seg, f), 0) == n // 5 + (1 if f < n % 5 else 0)


def test_rank_is_exact_across_buckets(spark):
    df = _ids(spark, {"V": 5000})
    r = SP.seeded_rank(df, "op", "id", 42, bucket_bits=4).select("__rank").collect()
    assert sorted(x["__rank"] for x in r) == list(range(5000))


def test_approx_split_keeps_side_when_rows_change(spark):
    df = _ids(spark, {"V": 4000})
    a = SP.approx_split(df, "id", 0.2, 42)
    n_test = a.where(F.col("split") == "test").count()
    assert abs(n_test - 0.2 * 4000) <= 3 * math.sqrt(0.16 * 4000) + 1
    b = SP.approx_split(df.where(F.col("id") > "V-002000"), "id", 0.2, 42)
    assert b.join(a, ["id", "op"]).where(a["split"] != b["split"]).count() == 0


def test_out_of_time_boundaries(spark):
    df = spark.createDataFrame([("1", dt.date(2020, 1, 31)), ("2", dt.date(2020, 2, 1)), ("3", dt.date(2020, 2, 29)),
                                ("4", dt.date(2020, 3, 1)), ("5", None)], "id string, created_on date")
    out = {r["id"]: r["split"] for r in SP.out_of_time_split(df, "created_on", "2020-02-01").collect()}
    assert out == {"1": "train", "2": "test", "3": "test", "4": "neither", "5": "neither"}
