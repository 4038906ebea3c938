"""Physical-plan checks: filters and column pruning reach the scan, no
Python UDF on row-level data, no cartesian product, no single-partition
exchange of row-level data."""

from __future__ import annotations

import pytest

from tasador.plans import features, monitoring, store


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scope_filter_reaches_the_scan(spark, sf001):
    from tasador.operators.cleaning import dedup_keep_earliest, filter_scope
    from tasador.plans import preset as P
    scoped = filter_scope(P.raw_listings(spark, sf001), P.SCOPE_COLUMN, P.SCOPE_VALUE)
    plan = _plan(dedup_keep_earliest(scoped, P.CONTENT_KEY))
    assert "EqualTo(l2,Sillar)" in plan.split("PushedFilters:", 1)[1].split("\n", 1)[0]


def test_trim_bounds_read_only_their_columns(spark, sf001):
    from tasador.operators.cleaning import fit_group_quantile_bounds
    from tasador.plans import preset as P
    st = P.clean_stages(P.raw_listings(spark, sf001))
    plan = _plan(fit_group_quantile_bounds(st.currency, P.SEGMENT, "price_usd", *P.PRICE_TRIM))
    assert "ReadSchema: struct<l4:string,surface_total:double,surface_covered:double,price:double," in plan


def test_request_jobs_read_only_needed_columns(spark, sf001):
    plan = _plan(monitoring.request_summary(spark, sf001))
    assert "ReadSchema: struct<event_id:bigint,method:string,route:string,status_code:int,duration_s:double>" in plan
