"""Running totals and exact order statistics without a window over a whole group.

A window ordered over a whole group puts the group in one task; with a
two-valued segment column that is half of the data.  Here approximate
quantiles cut each group's values into ranges, range totals are
prefix-summed on the small range table, and only the rows inside one range
are ordered by a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasador.session import materialize


def ordered_prefix(df: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str],
                   n_ranges: int = 256, accuracy: int = 10000) -> DataFrame:
    """Adds ``cum_<c>`` (inclusive running sums in ``order_col`` order within
    ``by``) and ``__next`` (the next ``order_col`` value, NULL for the last).
    ``order_col`` values must be unique within ``by``."""
    by = list(by)
    qs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = df.groupBy(*by).agg(F.percentile_approx(order_col, qs, accuracy).alias("__cuts"))
    v = F.col(order_col)
    ranged = join_on_keys(df, cuts, by, "left").withColumn(
        "__r", F.size(F.filter(F.array_distinct("__cuts"), lambda c: c < v))).drop("__cuts")
    totals = ranged.groupBy(*by, "__r").agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols],
                                            F.min(order_col).alias("__rmin"))
    wr = Window.partitionBy(*by).orderBy("__r")
    before = wr.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "__r", F.lead("__rmin").over(wr).alias("__next_range"),
                            *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                              for c in sum_cols])
    j = join_on_keys(ranged, offsets, [*by, "__r"], "inner")
    wi = Window.partitionBy(*by, "__r").orderBy(order_col)
    running = wi.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        *df.columns,
        *[(F.col(f"__o_{c}") + F.sum(c).over(running)).alias(f"cum_{c}") for c in sum_cols],
        F.coalesce(F.lead(order_col).over(wi), F.col("__next_range")).alias("__next"))



def group_quantiles(df: DataFrame, by: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and ``q0``, ``q1``, ... the exact
    quantiles, linearly interpolated at position q*(n-1).

    Repeated values are first collapsed to (value, count) pairs, which are
    written once.  The order statistics at floor and ceil of each position are
    then selected from running counts in value order, so no task holds a
    group, whatever its size.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__w"))
    if by:
        return select_quantiles(materialize(counts, "value_counts"), by, value, qs)
    counts = materialize(counts.withColumn("__all", F.lit(0)), "value_counts")
    return select_quantiles(counts, ["__all"], value, qs).drop("__all")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two per-group tables on their group columns, NULL groups matching."""
    keys = list(keys)
    if not keys:
        raise ValueError("group columns are required")
    r = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__rk_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__rk_{k}" for k in keys])


def select_quantiles(counts: DataFrame, by: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles from (group, value, __w) counts by rank selection."""
    by = list(by)
    cdf = ordered_prefix(counts, by, value, ["__w"])
    n = counts.groupBy(*by).agg(F.sum("__w").alias("n"))
    j = join_on_keys(cdf, n, by)
    aggs = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("cum___w") >= lo + 1, F.col(value))).alias(f"__lo{i}"))
        aggs.append(F.min(F.when(F.col("cum___w") >= hi + 1, F.col(value))).alias(f"__hi{i}"))
    g = j.groupBy(*by, "n").agg(*aggs)
    out = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        out.append(F.when(hi == lo, lo).otherwise(lo + frac * (hi - lo)).alias(f"q{i}"))
    return g.select(*by, F.col("n").cast("bigint"), *out)
