"""Point-in-time join against a brute-force scan and DuckDB's ASOF join;
online snapshot merges; reconciliation."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tasador.operators import retrieval as R
from tasador.plans import store as ST


def _t(s: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)


def test_as_of_ttl_zero(spark):
    feats = spark.createDataFrame([("k", _t(1), "v1"), ("k", _t(5), "v5")], "key string, ft timestamp_ntz, f string")
    ents = spark.createDataFrame([("k", _t(0), 0), ("k", _t(5), 1), ("k", _t(900), 2), ("other", _t(9), 3),
                                  (None, _t(9), 4), ("k", None, 5)], "key string, et timestamp_ntz, n int")
    out = {r["n"]: r["f"] for r in R.point_in_time_join(ents, feats, "key", "et", "ft", ["f"]).collect()}
    assert out == {0: None, 1: "v5", 2: "v5", 3: None, 4: None, 5: None}


def test_as_of_positive_ttl(spark):
    feats = spark.createDataFrame([("k", _t(1), "v1")], "key string, ft timestamp_ntz, f string")
    ents = spark.createDataFrame([("k", _t(3), 0), ("k", _t(100), 1)], "key string, et timestamp_ntz, n int")
    out = {r["n"]: r["f"] for r in R.point_in_time_join(ents, feats, "key", "et", "ft", ["f"],
                                                        ttl=dt.timedelta(seconds=10)).collect()}
    assert out == {0: "v1", 1: None}


@pytest.mark.parametrize("bucket_days", [None, 1, 30])
def test_as_of_matches_brute_force_and_duckdb(spark, bucket_days):
    rnd = random.Random(3)
    span = 86400 * 90
    feats = [(f"u{rnd.randint(0, 20)}", _t(rnd.randint(0, span)), float(i), float(-i)) for i in range(400)]
    # one hot key holding a large share of the feature history
    feats += [("u0", _t(rnd.randint(0, span)), 1000.0 + i, -1000.0 - i) for i in range(300)]
    seen = set()
    feats = [f for f in feats if (f[0], f[1]) not in seen and not seen.add((f[0], f[1]))]
    ents = [(f"u{rnd.randint(0, 25)}", _t(rnd.randint(0, span + 100)), i) for i in range(300)]
    ents += [("u1", None, 300), (None, _t(5), 301)]
    fdf = spark.createDataFrame(feats, "key string, ft timestamp_ntz, a double, b double")
    edf = spark.createDataFrame(ents, "key string, et timestamp_ntz, n int")
    got = {r["n"]: (r["a"], r["b"]) for r in R.point_in_time_join(edf, fdf, "key", "et", "ft", ["a", "b"],
                                                                  bucket_days=bucket_days).collect()}
    assert len(got) == len(ents)
    for key, et, n in ents:
        if key is None or et is None:
            assert got[n] == (None, None)
            continue
        cands = [f for f in feats if f[0] == key and f[1] <= et]
        want = max(cands, key=lambda f: f[1]) if cands else None
        assert got[n] == ((want[2], want[3]) if want else (None, None))
        if want:
            assert want[1] <= et
    con = duckdb.connect()
    con.execute("CREATE TABLE f(key VARCHAR, ft TIMESTAMP, a DOUBLE, b DOUBLE)")
    con.executemany("INSERT INTO f VALUES (?, ?, ?, ?)", feats)
    con.execute("CREATE TABLE e(key VARCHAR, et TIMESTAMP, n INTEGER)")
    con.executemany("INSERT INTO e VALUES (?, ?, ?)", ents)
    duck = {n: (a, b) for n, a, b in con.sql(
        "SELECT e.n, f.a, f.b FROM e ASOF LEFT JOIN f ON e.key = f.key AND e.et >= f.ft").fetchall()}
    assert duck == got


def test_latest_per_key_and_merge(spark):
    rows = spark.createDataFrame([("a", _t(1), 1.0), ("a", _t(3), 3.0), ("b", _t(2), 2.0), ("c", None, 9.0)],
                                 "id string, ts timestamp_ntz, v double")
    latest = R.latest_per_key(rows, "id", "ts")
    assert {r["id"]: r["v"] for r in latest.collect()} == {"a": 3.0, "b": 2.0}
    ranged = R.latest_per_key(rows, "id", "ts", _t(0), _t(2))
    assert {r["id"]: r["v"] for r in ranged.collect()} == {"a": 1.0, "b": 2.0}
    stored = spark.createDataFrame([("a", _t(5), 5.0), ("b", _t(1), 1.0), ("z", _t(1), 0.0)], latest.schema)
    merged = {r["id"]: r["v"] for r in R.merge_newer(stored, latest, "id", "ts").collect()}
    assert merged == {"a": 5.0, "b": 2.0, "z": 0.0}


def test_materialize_rerun_is_idempotent(spark, sf001, tmp_path):
    from tasador.plans.features import build_feature_table
    feats = build_feature_table(spark, sf001)
    table = str(tmp_path / "online")
    first = ST.materialize(feats, table)
    second = ST.materialize(feats, table)
    assert first.count() == second.count() == first.select("id").distinct().count()
    assert first.exceptAll(second).count() == 0
    assert first.where(F.col("event_timestamp").isNull()).count() == 0


def test_reconcile_mismatches_only_from_undated_rows(spark, sf001):
    rec = {r["column_name"]: r for r in ST.feature_reconcile(spark, sf001).collect()}
    feats = ST.build_feature_table(spark, sf001)
    undated = feats.where(F.col("created_on").isNull()).count()
    for r in rec.values():
        assert r["n_joined"] == feats.count()
        assert r["mismatches"] <= undated


def test_online_lookup_unknown_ids_get_nulls(spark, sf0001):
    out = ST.online_feature_lookup(spark, sf0001)
    raw_ids = spark.read.parquet(f"{sf0001}/listings_raw.parquet").select("id").distinct().count()
    assert out.count() == raw_ids
    assert out.where(F.col("event_timestamp").isNotNull()).count() == ST.materialize_online_features(spark, sf0001).count()
