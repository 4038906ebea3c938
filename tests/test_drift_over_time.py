"""Weekly drift equals the drift of each week scored alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tasador.operators import drift as DR
from tasador.plans import monitoring
from tasador.plans import preset as P
from tasador.plans.features import build_feature_table
from tasador.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weeks_equal_single_scores(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = monitoring.drift_over_time(spark, data_dir).collect()
    log = read_table(spark, data_dir, "prediction_log").where(F.col(P.SEGMENT).isin(*P.SEGMENTS)).withColumn(
        "week", F.date_trunc("week", "requested_at").cast("date"))
    sizes = {(r[0], r[1]): r["count"] for r in log.groupBy(P.SEGMENT, "week").count().collect()}
    assert {(r.operation_type, r.week): r.n_current for r in got} == sizes and len(got) == 3 * len(sizes)
    reference = build_feature_table(spark, data_dir)
    weeks = sorted({w for _, w in sizes})
    for week in weeks[:1] + weeks[-1:]:
        alone = DR.drift_scores(reference, log.where(F.col("week") == week), P.SEGMENT, monitoring.DRIFT_COLUMNS, numeric=["surface"])
        want = {(r.operation_type, r.column_name): r for r in alone.collect()}
        own = [r for r in got if r.week == week]
        assert len(own) == len(want)
        for r in own:
            other = want[r.operation_type, r.column_name]
            assert (r.method, r.drifted, r.n_reference) == (other.method, other.drifted, other.n_reference)
            assert r.value == pytest.approx(other.value, rel=1e-9)
    for segment in P.SEGMENTS:
        own = [r for r in got if r.operation_type == segment]
        drifted = {w for w in weeks if sum(r.drifted for r in own if r.week == w) >= 2}
        assert {r.first_drift_week for r in own} == {min(drifted, default=None)}
        assert all(r.week_drifted == (r.week in drifted) for r in own)


def test_samples_of_one_row_and_without_values(spark):
    reference = spark.createDataFrame([("S", float(i), "ab"[i % 2]) for i in range(1200)], "seg string, x double, c string")
    current = spark.createDataFrame([("S", 1, 600.0, "a"), ("S", 2, None, None), ("T", 1, 5.0, "a")], "seg string, part int, x double, c string")
    rows = {(r.seg, r.part, r.column_name): r for r in DR.drift_scores(reference, current, "seg", ["x", "c"], ["x"], sample="part").collect()}
    assert len(rows) == 6 and all(r.n_current == 1 for r in rows.values())
    assert rows["S", 1, "x"].drifted and rows["S", 1, "x"].value > 0.8
    assert rows["S", 2, "x"].value is None and not rows["S", 2, "c"].drifted
    assert rows["T", 1, "c"].n_reference == 0 and rows["T", 1, "c"].value == 0.0
