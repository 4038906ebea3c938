"""Every job with reference SQL returns what the SQL returns, on the small
tables, the medium tables and the odd tables (nulls, repeats, hot keys)."""

from __future__ import annotations

import os

import pytest

from oracle import  rows_of_duck, rows_of_spark
from tasador.plans import features, store


def _catalog_source_is_bad(con) -> bool:
    """The catalog file repeats a name or has a field that is missing or does not parse."""
    dup, bad = con.sql(
        "SELECT count(*) - count(DISTINCT name), "
        "count(*) FILTER (WHERE try_strptime(created_at, '%Y-%m-%d') IS NULL OR TRY_CAST(version AS INTEGER) IS NULL "
        "OR description IS NULL OR dtype IS NULL OR source_columns IS NULL OR transformation IS NULL "
        "OR feature_view IS NULL OR owner IS NULL) FROM catalog_source").fetchall()[0]
    return bool(dup or bad)


def test_feature_catalog_is_ordered_by_name(spark, sf001):
    names = [r["name"] for r in store.feature_catalog(spark, sf001).collect()]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))
