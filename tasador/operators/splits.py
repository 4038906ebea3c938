"""Reproducible dataset splits.

A row's side depends only on the seed and its id: each row gets the 60-bit
hash of ``seed:id`` and rows are ranked by (hash, id) inside their segment.
Exact sizes (ceil(0.2 n) test rows, equal folds) come from cut points on
that rank.

The rank is computed without a window over a whole segment (a two-valued
segment column would leave half of the data in one task): the top bits of
the hash split each segment into ``2**bucket_bits`` buckets of about equal
size, bucket counts are aggregated (a small table), their running totals give
each bucket's offset, and only the rank inside a bucket is a window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasador.functions.columns import HASH_BITS, seeded_hash, seeded_uniform


def seeded_rank(df: DataFrame, segment: str, id_col: str, seed: int, bucket_bits: int = 12,
                out: str = "__rank") -> DataFrame:
    """Adds ``out`` (0-based rank by seeded hash inside the segment) and ``__n``
    (the segment's row count)."""
    h = df.withColumn("__h", seeded_hash(seed, F.col(id_col))).withColumn(
        "__b", F.shiftright(F.col("__h"), HASH_BITS - bucket_bits))
    counts = h.groupBy(segment, "__b").agg(F.count(F.lit(1)).alias("__bn"))
    w = Window.partitionBy(segment).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        segment, "__b",
        F.coalesce(F.sum("__bn").over(w), F.lit(0)).alias("__off"),
        F.sum("__bn").over(Window.partitionBy(segment)).alias("__n"))
    inner = Window.partitionBy(segment, "__b").orderBy("__h", id_col)
    ranked = h.join(offsets, [segment, "__b"], "inner").withColumn(
        out, F.col("__off") + F.row_number().over(inner) - 1)
    return ranked.drop("__h", "__b", "__off")


def ceil_frac(n: Column, frac: float) -> Column:
    """ceil(frac * n) for a row count, exact for the usual decimal fractions."""
    num, den = _as_ratio(frac)
    return F.floor((n * num + (den - 1)) / den).cast("long")


def _as_ratio(frac: float) -> tuple[int, int]:
    den = 10 ** max(0, -int(math.floor(math.log10(frac))) + 6) if frac > 0 else 1
    num = round(frac * den)
    g = math.gcd(num, den)
    return num // g, den // g


def train_test_split(df: DataFrame, segment: str, id_col: str = "id", test_size: float = 0.2,
                     seed: int = 42, out: str = "split") -> DataFrame:
    """``out`` = 'test' for the ceil(test_size * n) lowest ranks of each segment."""
    r = seeded_rank(df, segment, id_col, seed)
    split = F.when(F.col("__rank") < ceil_frac(F.col("__n"), test_size), "test").otherwise("train")
    return r.withColumn(out, split).drop("__rank", "__n")


def three_way_split(df: DataFrame, segment: str, id_col: str = "id", holdout: float = 0.4,
                    test_of_holdout: float = 0.5, seed: int = 42, out: str = "split") -> DataFrame:
    """Hold out ceil(holdout*n) rows; the first ceil(0.5*h) of them are 'test',
    the rest 'validation'; the others 'train'."""
    r = seeded_rank(df, segment, id_col, seed)
    h = ceil_frac(F.col("__n"), holdout)
    t = ceil_frac(h, test_of_holdout)
    split = (F.when(F.col("__rank") < t, "test").when(F.col("__rank") < h, "validation").otherwise("train"))
    return r.withColumn(out, split).drop("__rank", "__n")


def kfold_assign(df: DataFrame, segment: str, id_col: str = "id", k: int = 5, seed: int = 42,
                 out: str = "fold") -> DataFrame:
    """fold = rank mod k: folds 0..(n mod k)-1 get floor(n/k)+1 rows, the rest floor(n/k)."""
    r = seeded_rank(df, segment, id_col, seed)
    return r.withColumn(out, F.pmod(F.col("__rank"), F.lit(k)).cast("int")).drop("__rank", "__n")


def approx_split(df: DataFrame, id_col: str = "id", test_prob: float = 0.2, seed: int = 42,
                 out: str = "split") -> DataFrame:
    """'test' with probability ``test_prob`` from the seeded draw of the id
    alone: no shuffle, and a row keeps its side when others come or go."""
    return df.withColumn(out, F.when(seeded_uniform(seed, F.col(id_col)) < test_prob, "test").otherwise("train"))


def out_of_time_split(df: DataFrame, ts: str, holdout_month: str, out: str = "split",
                      month_out: str = "month") -> DataFrame:
    """month = first day of the row's month; 'train' before the holdout month,
    'test' in it, 'neither' after it or without a date."""
    m = F.trunc(F.col(ts).cast("date"), "month")
    hold = F.to_date(F.lit(holdout_month))
    split = F.when(m < hold, "train").when(m == hold, "test").otherwise("neither")
    return df.withColumn(month_out, m).withColumn(out, split)


def split_sizes(df: DataFrame, by: Sequence[str], split: str = "split") -> DataFrame:
    return df.groupBy(*by, split).count()
