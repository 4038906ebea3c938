"""Cleaning operators: scope filter, repost dedup, surface completion,
completeness, currency conversion, per-segment quantile trim, surface floor
and per-group coordinate imputation.

Every fitted statistic (quantile bounds, group means) is a ``fit_*`` that
returns a small table and an ``apply``-style function that joins it back, so a
new batch can reuse the statistics of an earlier one.  Fits are aggregates,
not windows: a window partitioned by a two-valued segment column would put
half of the data in one task, while an aggregate combines map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.columns import content_digest
from tasador.operators.ordered import group_quantiles, join_on_keys


def filter_scope(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def dedup_keep_earliest(df: DataFrame, key: Sequence[str], order_col: str = "created_on",
                        tiebreak: str = "id") -> DataFrame:
    """One row per content key (NULLs compare equal): the earliest ``order_col``
    with NULL last, then the smallest ``tiebreak``.

    Written as ``min(struct(...))`` per digest of the key so the pick is a
    partial aggregate: each map task keeps one candidate per key before the
    shuffle, which also holds when one key carries a large share of the rows.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in (order_col, tiebreak)]
    pick = F.min(F.struct(
        F.col(order_col).isNull().alias("__order_null"),
        F.col(order_col).alias(order_col),
        F.col(tiebreak).alias(tiebreak),
        *rest, *key,
    )).alias("__pick")
    picked = df.groupBy(content_digest(df, key).alias("__content")).agg(pick)
    return picked.select(*[F.col(f"__pick.{c}").alias(c) for c in df.columns])


def coalesce_columns(df: DataFrame, out: str, columns: Sequence[str]) -> DataFrame:
    """``out`` = the first non-NULL of ``columns``."""
    return df.withColumn(out, F.coalesce(*[F.col(c) for c in columns]))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every one of ``columns`` present."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def currency_rate(currency: str | Column, rates: dict[str, float]) -> Column:
    """Multiplier to the target currency; NULL for currencies not in ``rates``."""
    c = F.col(currency) if isinstance(currency, str) else currency
    expr = None
    for code, rate in rates.items():
        expr = F.when(c == code, F.lit(float(rate))) if expr is None else expr.when(c == code, F.lit(float(rate)))
    return expr


def normalize_currency(df: DataFrame, price: str, currency: str, out: str, rates: dict[str, float]) -> DataFrame:
    """Drop NULL currencies; ``out`` = price times the currency's rate.

    An unknown currency keeps its row with a NULL ``out``; the quantile trim
    drops it later, as the pipeline's funnel expects.
    """
    return (df.where(F.col(currency).isNotNull())
            .withColumn(out, F.col(price) * currency_rate(currency, rates)))


def fit_group_quantile_bounds(df: DataFrame, by: str, value: str, lower: float, upper: float,
                              approx: bool = False, accuracy: int = 100000) -> DataFrame:
    """Per group: ``n_rows``, ``n`` (non-NULL values), ``p_low``, ``p_high``.

    Exact bounds interpolate linearly at position q*(n-1) (see
    ``ordered.group_quantiles``: no task holds a whole group's values when
    groups have many distinct values).  ``approx=True`` uses
    ``percentile_approx`` (bounded memory) for very large groups; its values
    are actual data values within a rank error of n/accuracy.
    """
    if approx:
        stats = df.groupBy(by).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(value).alias("n"),
            F.percentile_approx(value, [lower, upper], accuracy).alias("__q"),
        )
        return stats.select(
            by, F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n").cast("bigint").alias("n"),
            F.col("__q")[0].alias("p_low"), F.col("__q")[1].alias("p_high"))
    rows = df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"))
    q = group_quantiles(df, [by], value, [lower, upper])
    j = join_on_keys(rows, q, [by], "left")
    return j.select(by, F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.col("q0").alias("p_low"), F.col("q1").alias("p_high"))


def trim_group_quantiles(df: DataFrame, bounds: DataFrame, by: str, value: str) -> DataFrame:
    """Rows with ``p_low <= value <= p_high`` of their group.

    Rows of a NULL group or with a NULL value are dropped: an equi-join never
    matches a NULL key and ``between`` is not true for NULL.
    """
    b = bounds.select(by, "p_low", "p_high")
    return (df.join(b, on=by, how="inner")
            .where(F.col(value).between(F.col("p_low"), F.col("p_high")))
            .select(*df.columns))


def filter_min_value(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Rows with ``column >= minimum``."""
    return df.where(F.col(column) >= F.lit(minimum))


def fit_group_means(df: DataFrame, by: str, columns: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Per group: row count, rows missing any of ``columns``, and each column's
    mean over its own non-NULL values."""
    missing = None
    for c in columns:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        *[F.avg(c).alias(f"{prefix}{c}") for c in columns],
    )


def impute_group_mean(df: DataFrame, means: DataFrame, by: str, columns: Sequence[str],
                      prefix: str = "mean_") -> DataFrame:
    """Fill NULLs of ``columns`` with their group's mean; no mean, no fill."""
    m = means.select(by, *[f"{prefix}{c}" for c in columns])
    joined = df.join(m, on=by, how="left")
    return joined.select(*[
        F.coalesce(F.col(c), F.col(f"{prefix}{c}")).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])
