"""Feature operators: leakage diagnostic, smoothed leave-one-out encoding,
lookup fit and apply, fold-safe encoding, category vocabularies, category
codes, one-hot indicators and unseen categories.

Group statistics are aggregates joined back on the group key, never
windows: the join keeps NULL keys out of every group (an equi-join does not
match NULL) and the aggregate combines map-side, so a hot group costs no
more than any other.  The fitted tables are one row per group and small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tasador.functions.columns import safe_div
from tasador.session import materialize


def group_sums(df: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    """Per group: ``__S`` (sum of x) and ``__n`` (count of x)."""
    return df.groupBy(*keys).agg(F.sum(x).alias("__S"), F.count(x).alias("__n"))


def _fitted(stats: DataFrame) -> DataFrame:
    """Statistics of one row per group, written first: Spark then sees how small
    they are and joins without shuffling all rows by a segment or district."""
    return materialize(stats, "fitted")


def segment_means(df: DataFrame, segment: str, x: str) -> DataFrame:
    return df.groupBy(segment).agg(F.avg(x).alias("__g"), F.count(F.lit(1)).alias("__seg_rows"))


def leakage_diagnostic(df: DataFrame, segment: str, group: str, x: str) -> DataFrame:
    """Adds ``group_mean`` S/n, ``loo_mean`` (S-x)/(n-1) (NULL for singletons)
    and ``gap_pct`` = |group_mean - loo_mean| / loo_mean * 100."""
    s = _fitted(group_sums(df, [segment, group], x))
    j = df.join(s, [segment, group], "left")
    gm = safe_div(F.col("__S"), F.col("__n"))
    loo = F.when(F.col("__n") > 1, safe_div(F.col("__S") - F.col(x), F.col("__n") - 1))
    gap = F.when(loo != 0, safe_div(F.abs(gm - loo), loo) * 100)
    return j.select(*df.columns, gm.alias("group_mean"), loo.alias("loo_mean"), gap.alias("gap_pct"))


def smoothed_loo_encode(df: DataFrame, segment: str, group: str, x: str, out: str, k: float = 10.0,
                        fit_on: DataFrame | None = None) -> DataFrame:
    """``out`` = (S - x + k*g) / (n - 1 + k), with S and n the group's sum and
    count of x and g the segment mean of x (the row included).  A singleton
    gets g.  Statistics come from ``fit_on`` (default: ``df`` itself), whose
    rows must include every row of ``df``."""
    base = fit_on if fit_on is not None else df
    s = _fitted(group_sums(base, [segment, group], x))
    g = _fitted(segment_means(base, segment, x).select(segment, "__g"))
    j = df.join(s, [segment, group], "left").join(g, segment, "left")
    enc = safe_div(F.col("__S") - F.col(x) + F.lit(float(k)) * F.col("__g"),
                   F.col("__n") - 1 + F.lit(float(k)))
    return j.select(*df.columns, enc.alias(out))


def target_lookup_fit(train: DataFrame, segment: str, group: str, x: str, k: float = 10.0,
                      group_out: str = "district") -> DataFrame:
    """Per (segment, group): n, segment_mean g and (S + k*g) / (n + k); plus a
    fallback row per segment with a NULL group, n = segment rows, value g."""
    s = group_sums(train, [segment, group], x).where(F.col(group).isNotNull())
    g = segment_means(train, segment, x)
    fitted = s.join(g, segment, "inner").select(
        segment, F.col(group).alias(group_out), F.col("__n").cast("bigint").alias("n"),
        F.col("__g").alias("segment_mean"),
        safe_div(F.col("__S") + F.lit(float(k)) * F.col("__g"), F.col("__n") + F.lit(float(k))).alias("encoded"))
    fallback = g.select(segment, F.lit(None).cast(T.StringType()).alias(group_out),
                        F.col("__seg_rows").cast("bigint").alias("n"), F.col("__g").alias("segment_mean"),
                        F.col("__g").alias("encoded"))
    return _fitted(fitted.unionByName(fallback))


def target_lookup_apply(df: DataFrame, lookup: DataFrame, segment: str, group: str, out: str = "encoded",
                        group_in_lookup: str = "district") -> DataFrame:
    """``out`` = the lookup value of (segment, group), else the segment's
    fallback, else NULL; ``unseen`` = the group had no lookup row."""
    fit = lookup.where(F.col(group_in_lookup).isNotNull()).select(
        F.col(segment).alias("__s1"), F.col(group_in_lookup).alias("__g1"), F.col("encoded").alias("__v1"))
    fb = lookup.where(F.col(group_in_lookup).isNull()).select(
        F.col(segment).alias("__s2"), F.col("encoded").alias("__v2"))
    j = (df.join(fit, (df[segment] == fit["__s1"]) & (df[group] == fit["__g1"]), "left")
         .join(fb, df[segment] == fb["__s2"], "left"))
    return j.select(*[df[c] for c in df.columns], F.coalesce("__v1", "__v2").alias(out),
                    F.col("__s1").isNull().alias("unseen"))


def category_vocabulary(df: DataFrame, segment: str, columns: dict[str, str]) -> DataFrame:
    """Per segment and column: every distinct non-NULL value and its code, the
    0-based position in code-point order.  ``columns`` maps the output column
    name to the input column."""
    stacked = df.select(segment, F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(src).alias("value")) for name, src in columns.items()
    ])).alias("r")).select(segment, "r.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy(segment, "column_name").orderBy(F.col("value").cast(T.BinaryType()))
    return stacked.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_with_vocabulary(df: DataFrame, vocab: DataFrame, keys: dict[str, str], column_name: str,
                           value_col: str, out: str) -> DataFrame:
    """``out`` = the vocabulary code of ``value_col`` (exact match), NULL if
    absent.  ``keys`` maps vocabulary key columns to columns of ``df``."""
    v = vocab.where(F.col("column_name") == column_name).select(
        *[F.col(k).alias(f"__vk_{k}") for k in keys], F.col("value").alias("__vv"), F.col("code").alias(out))
    cond = df[value_col] == v["__vv"]
    for k, c in keys.items():
        cond = cond & (df[c] == v[f"__vk_{k}"])
    return df.join(v, cond, "left").select(*[df[c] for c in df.columns], F.col(out))


def category_domains(df: DataFrame, columns: dict[str, str]) -> dict[str, list[str]]:
    """Distinct non-NULL values per column, in code-point order, as a fitted
    encoder of a model with one input per value."""
    rows = category_vocabulary(df.withColumn("__seg", F.lit(0)), "__seg", columns).groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("code", "value"))).alias("values")).collect()
    found = {r["column_name"]: [v["value"] for v in r["values"]] for r in rows}
    return {n: found.get(n, []) for n in columns}


def one_hot(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """0/1 indicator arrays in place of the input columns, one entry per value
    found in ``df``, in code-point order; a NULL value gives all zeros.

    The code of a value is joined, and its array built from that and the number
    of values, so no value passes through the driver."""
    vocab = _fitted(category_vocabulary(df.withColumn("__seg", F.lit(0)), "__seg", columns))
    sizes = {r["column_name"]: r["n"] for r in vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df.withColumn("__seg", F.lit(0))
    for name, source in columns.items():
        out = encode_with_vocabulary(out, vocab, {"__seg": "__seg"}, name, source, f"__code_{name}")
    arrays = [F.transform(F.sequence(F.lit(1), F.lit(sizes[n])), _is_code(f"__code_{n}")) if sizes.get(n) else F.array().cast("array<int>")
              for n in columns]
    return out.select(*(c for c in df.columns if c not in columns.values()), *(a.alias(n) for a, n in zip(arrays, columns)))


def _is_code(code: str):
    return lambda place: F.coalesce((F.col(code) == place - 1).cast("int"), F.lit(0))


def unseen_values(train: DataFrame, test: DataFrame, segment: str, columns: dict[str, str]) -> DataFrame:
    """Per segment and column: values in ``test`` absent from ``train``, with
    the number of test rows holding them (left anti join)."""
    def stack(df):
        return df.select(segment, F.explode(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(s).alias("value")) for n, s in columns.items()
        ])).alias("r")).select(segment, "r.*").where(F.col("value").isNotNull())
    te = stack(test).groupBy(segment, "column_name", "value").agg(F.count(F.lit(1)).alias("n_test_rows"))
    tr = stack(train).select(segment, "column_name", "value").distinct()
    return te.join(tr, [segment, "column_name", "value"], "left_anti").select(
        segment, "column_name", "value", F.col("n_test_rows").cast("bigint"))
