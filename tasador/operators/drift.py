"""Drift statistics between a reference and current samples, per segment.

The current rows may be one sample or many (one per week, say); all samples are
compared with the one reference in a single pass.  Both sides are first reduced
to counts per distinct value, so the work after the first aggregate is
proportional to the distinct values, not the rows.

A category that a sample lacks adds the same amount to its statistics whichever
category it is, so the reference is joined to the samples' own values only.
Numeric distances compare running totals in value order.  Approximate quantiles
cut each segment's values into ranges, range totals are prefix-summed on the
small range table, and a task orders the reference's values of one range once
for all samples.

Tests, with every threshold a parameter:

* more than ``large_n`` reference rows: numeric score = Wasserstein-1 /
  max(population std of reference, 0.001); categorical score = Jensen-Shannon
  distance (natural log) of value shares; drift when score >= ``score_threshold``.
* otherwise: numeric p = asymptotic two-sample Kolmogorov-Smirnov with
  effective size nm/(n+m); categorical p = chi-square goodness of fit of
  current counts to reference shares (two-proportion z-test for two values;
  a current value unseen in the reference gives p = 0); drift when
  p < ``p_threshold``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasador.functions.stats import p_value
from tasador.session import materialize

RANGES = 256


def value_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str], out: str) -> DataFrame:
    """(keys, column_name, value, count) of several columns in one aggregate;
    values are compared as text (distinct values stay distinct)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    stacked = df.select(*keys, cells.alias("r")).select(*keys, "r.*").where(F.col("value").isNotNull())
    return stacked.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias(out))


def _gaps(key: tuple, points: pa.Table, starts: pa.Table) -> pa.Table:
    """Distances of all samples from the reference within one range of values."""
    points = points.sort_by("value")
    sides = {}
    for side, before, total in zip(*(starts[c].to_pylist() for c in ("sample", "before", "total"))):
        own = points.filter(pa.compute.equal(points["sample"], side) if side is not None else pa.compute.is_null(points["sample"]))
        sides[side] = own["value"].to_numpy(), np.concatenate([[before], before + np.cumsum(own["n"].to_numpy())]) / total
    reference, rows = sides.pop(None, None), []
    until = starts["until"][0].as_py()
    for side, (values, shares) in sides.items() if reference and points.num_rows else ():
        grid = np.unique(np.concatenate([[points["value"][0].as_py()], reference[0], values]))
        share = lambda v, s: s[np.searchsorted(v, grid, "right")]
        gap = np.abs(share(*reference) - share(values, shares))
        rows.append((side, float(gap.max()), float((gap * np.diff(grid, append=grid[-1] if until is None else until)).sum())))
    names, ks, w1 = zip(*rows) if rows else ((), (), ())
    return pa.table({"segment": pa.array([key[0].as_py()] * len(rows), pa.string()), "sample": pa.array(names, pa.string()),
                     "ks_d": pa.array(ks, pa.float64()), "w1": pa.array(w1, pa.float64())})


def numeric_stats(reference: DataFrame, current: DataFrame) -> DataFrame:
    """(segment, sample, ks_d, w1): the Kolmogorov-Smirnov distance and the
    Wasserstein-1 distance of each sample from its segment's reference, given
    (segment, value, n) and (segment, sample, value, n) with no null among them."""
    both = reference.select("segment", F.lit(None).cast("string").alias("sample"), "value", "n").unionByName(current)
    cuts = both.groupBy("segment").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10000).alias("cuts"))
    below = lambda c: c < F.col("value")
    points = materialize(both.join(cuts, "segment").withColumn("range", F.size(F.filter(F.array_distinct("cuts"), below))).drop("cuts"),
                         "drift_points")
    # one row per sample and range, also where the sample has no value in it
    order = Window.partitionBy("segment").orderBy("range")
    ranges = points.groupBy("segment", "range").agg(F.min("value").alias("low")).withColumn("until", F.lead("low").over(order)).drop("low")
    filled = points.groupBy("segment", "sample", "range").agg(F.sum("n").alias("n"))
    totals = filled.groupBy("segment", "sample").agg(F.sum("n").alias("total"), F.map_from_entries(
        F.collect_list(F.struct("range", "n"))).alias("by_range"))
    running = Window.partitionBy("segment", "sample").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(totals.join(ranges, "segment").select(
        "segment", "range", "sample", "total", "until",
        F.coalesce(F.sum(F.coalesce(F.try_element_at("by_range", "range"), F.lit(0))).over(running), F.lit(0)).alias("before")), "drift_ranges")
    found = points.groupBy("segment", "range").cogroup(starts.groupBy("segment", "range")).applyInArrow(
        _gaps, "segment string, sample string, ks_d double, w1 double")
    return found.groupBy("segment", "sample").agg(F.max("ks_d").alias("ks_d"), F.sum("w1").alias("w1"))


def categorical_stats(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Per segment, sample and column: Jensen-Shannon distance, chi-square
    statistic and degrees of freedom, two-proportion z statistic, and how many
    of the sample's values the reference lacks."""
    keys = ["segment", "column_name"]
    size = reference.groupBy(*keys).agg(F.sum("n_ref").alias("tot_ref"), F.count(F.lit(1)).alias("n_ref_values"))
    own = current.groupBy("sample", *keys).agg(F.sum("n_cur").alias("tot_cur"))
    c = current.join(reference, [*keys, "value"], "left").join(size, keys, "left").join(own, ["sample", *keys]).withColumn(
        "n_ref", F.coalesce("n_ref", F.lit(0)))
    p, q = F.try_divide("n_ref", "tot_ref"), F.try_divide("n_cur", "tot_cur")

    def rel(a):
        return F.when(a > 0, a * F.ln(F.try_divide(a, (p + q) / 2))).otherwise(F.lit(0.0))

    expected = F.col("n_ref") * F.try_divide("tot_cur", "tot_ref")
    g = c.groupBy("sample", *keys, "tot_ref", "n_ref_values", "tot_cur").agg(
        F.sum(rel(p) + rel(q)).alias("kl"), F.sum(F.when(expected > 0, F.pow(F.col("n_cur") - expected, 2) / expected)).alias("chi2"),
        F.count_if(F.col("n_ref") == 0).alias("unseen_values"), F.sum("n_ref").alias("shared"),
        F.min(F.struct("value", "n_ref", "n_cur")).alias("one"))
    absent = 1 - F.try_divide("shared", "tot_ref")
    n_values = F.coalesce("n_ref_values", F.lit(0)) + F.col("unseen_values")
    # with two values, either gives the same two-sided test
    pooled = F.try_divide(F.col("one.n_ref") + F.col("one.n_cur"), F.col("tot_ref") + F.col("tot_cur"))
    inv = F.try_divide(F.lit(1.0), F.col("tot_ref")) + F.try_divide(F.lit(1.0), F.col("tot_cur"))
    z = F.try_divide(F.try_divide("one.n_ref", "tot_ref") - F.try_divide("one.n_cur", "tot_cur"), F.sqrt(pooled * (1 - pooled) * inv))
    return g.select("sample", *keys, F.sqrt(F.greatest((F.col("kl") + absent * math.log(2)) / 2, F.lit(0.0))).alias("js"),
                    (F.coalesce("chi2", F.lit(0.0)) + absent * F.col("tot_cur")).alias("chi2"), (n_values - 1).alias("dof"), z.alias("z"),
                    "unseen_values", n_values.alias("n_values"))


def drift_scores(reference: DataFrame, current: DataFrame, segment: str, columns: Sequence[str],
                 numeric: Sequence[str], sample: str | None = None, large_n: int = 1000, max_categorical_distinct: int = 5,
                 score_threshold: float = 0.1, p_threshold: float = 0.05) -> DataFrame:
    """One row per column and segment with current rows: n_reference,
    n_current, method ('score' or 'p_value'), value and drifted.

    With ``sample``, a column of ``current``, each of its values is a sample of
    its own with its own rows.  Null values of a column are left out of its
    score; without any other, the score is null and nothing drifted.  Rows
    without a segment or a sample are left out."""
    sample_type = current.schema[sample].dataType if sample else None
    keys, named = ["segment", "column_name"], F.col(sample).cast("string") if sample else F.lit("")
    reference = reference.select(F.col(segment).alias("segment"), *columns).where("segment is not null")
    current = current.select(F.col(segment).alias("segment"), named.alias("sample"), *columns).dropna(subset=["segment", "sample"])
    ref = materialize(value_counts(reference, ["segment"], columns, "n_ref"), "drift_reference_counts")
    cur = materialize(value_counts(current, ["segment", "sample"], columns, "n_cur"), "drift_current_counts")
    nums = [c for c in columns if c in numeric]
    sizes = reference.groupBy("segment").agg(F.count(F.lit(1)).alias("n_reference"), *(F.stddev_pop(c).alias(f"std_{c}") for c in nums))
    distinct = ref.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct"))
    j = current.groupBy("segment", "sample").agg(F.count(F.lit(1)).alias("n_current")).join(sizes, "segment", "left").withColumn(
        "column_name", F.explode(F.array(*map(F.lit, columns)))).withColumn("n_reference", F.coalesce("n_reference", F.lit(0)))
    j = j.join(categorical_stats(ref, cur), ["sample", *keys], "left").join(distinct, keys, "left")
    ks_d = w1 = std = F.lit(None).cast("double")
    for c in nums:
        side = lambda df, n: df.where(F.col("column_name") == c).withColumn("value", F.col("value").cast("double")).withColumnRenamed(n, "n")
        found = numeric_stats(side(ref, "n_ref").drop("column_name"), side(cur, "n_cur").drop("column_name"))
        j = j.join(found.select("segment", "sample", F.col("ks_d").alias(f"ks_{c}"), F.col("w1").alias(f"w1_{c}")), ["segment", "sample"], "left")
        own = F.col("column_name") == c
        ks_d, w1, std = (F.when(own, F.col(f"{n}_{c}")).otherwise(rest) for n, rest in (("ks", ks_d), ("w1", w1), ("std", std)))
    is_num = F.col("column_name").isin(*nums) & (F.coalesce("n_distinct", F.lit(0)) > max_categorical_distinct)
    large = F.col("n_reference") > large_n
    en = F.try_divide(F.col("n_reference") * F.col("n_current"), F.col("n_reference") + F.col("n_current"))
    score = F.when(is_num, F.try_divide(w1, F.greatest(std, F.lit(0.001)))).otherwise(F.col("js"))
    kind = F.when(is_num, F.lit("ks")).when(F.col("n_values") <= 2, F.lit("z")).otherwise(F.lit("chi2"))
    stat = F.when(is_num, F.sqrt(en) * ks_d).when(F.col("n_values") <= 2, F.col("z")).otherwise(F.col("chi2"))
    pv = F.when(~is_num & (F.col("unseen_values") > 0), F.lit(0.0)).otherwise(p_value(kind, stat, F.col("dof")))
    value = F.when(large, score).otherwise(pv)
    drifted = F.coalesce(F.when(large, value >= score_threshold).otherwise(value < p_threshold), F.lit(False))
    samples = [F.col("sample").cast(sample_type).alias(sample)] if sample else []
    return j.select(F.col("segment").alias(segment), *samples, "column_name", "n_reference", "n_current",
                    F.when(large, F.lit("score")).otherwise(F.lit("p_value")).alias("method"),
                    value.alias("value"), drifted.alias("drifted"))


def drift_report(scores: DataFrame, segment: str) -> DataFrame:
    """Per segment: counts, drifted columns (sorted) and the dataset verdict
    (at least half of the columns drifted)."""
    g = scores.groupBy(segment).agg(
        F.first("n_reference").alias("n_reference"), F.first("n_current").alias("n_current"),
        F.count(F.lit(1)).cast("int").alias("n_columns"), F.count_if("drifted").cast("int").alias("n_drifted"),
        F.sort_array(F.collect_list(F.when(F.col("drifted"), F.col("column_name")))).alias("drifted_columns"))
    return g.select(segment, "n_reference", "n_current", "n_columns", "n_drifted", "drifted_columns",
                    (2 * F.col("n_drifted") >= F.col("n_columns")).alias("dataset_drifted"))
