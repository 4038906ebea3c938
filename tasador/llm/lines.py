"""Removal of boilerplate lines that are spread over many sites.

How many distinct sites carry a line is estimated by a HyperLogLog sketch per
line hash; sketches merge in the aggregation, so no line's sites meet in one
task.  Only lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.session import materialize

#: Sketch precision; the estimate's standard error is 1.04 / sqrt(2 ** PRECISION).
PRECISION = 12


def _exploded(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row (id, body, pos, line, site) per line that isn't blank.

    ``line`` is a 96-bit hash of the trimmed line.  A row is known by its id and
    a hash of its whole text, so rows that repeat an id don't mix.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), F.col(site_col).alias("site"),
                        F.posexplode(F.split(text_col, "\n")).alias("pos", "raw"))
    lines = lines.withColumn("raw", F.trim(F.regexp_replace("raw", r"\s+$", ""))).where("raw <> ''")
    return lines.select("id", "body", "site", "pos", F.struct(F.xxhash64("raw").alias("h"), F.hash("raw").alias("g")).alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines carried by at least ``min_sites`` distinct sites, with the place
    (id, body, pos) of their first occurrence: (line, first).  Null sites don't
    count."""
    error = max(1.0, 3 * 1.04 / 2 ** (PRECISION / 2) * min_sites)
    spread = materialize(
        lines.groupBy("line").agg(F.count("site").alias("n"), F.min(F.struct("id", "body", "pos")).alias("first"),
                                  F.hll_sketch_agg("site", PRECISION).alias("sketch"))
        .where(F.col("n") >= min_sites)
        .select("line", "first", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites - error), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + error)
    exact = (lines.join(near.select("line"), "line").groupBy("line").agg(F.countDistinct("site").alias("exact"))
             .where(F.col("exact") >= min_sites))
    return spread.where(F.col("sites") > min_sites + error).select("line", "first").union(
        near.join(exact, "line", "left_semi").select("line", "first"))


def drop_boilerplate(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     site_col: str = "source") -> DataFrame:
    """``docs`` with widespread lines cut from ``text_col``, and their number in
    a new column ``lines_removed``.

    A line keeps its first occurrence (by id), so nothing is lost from the
    corpus, and every document keeps its row, even if its text gets empty.
    Lines are compared without surrounding blanks; blank lines stay.  Null
    texts stay null; null and repeated ids are handled row by row.  All other
    columns pass through, whatever their names.
    """
    lines = materialize(_exploded(docs, id_col, text_col, site_col), "lines")
    wide = widespread_lines(lines, min_sites)
    here = F.struct("id", "body", "pos")
    flags = (lines.join(wide, "line").where(~here.eqNullSafe(F.col("first")))
             .groupBy("id", "body").agg(F.collect_set("pos").alias("cut")))
    flags = flags.select(F.struct("id", "body").alias("_row"), F.array_sort("cut").alias("_cut"))
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"))
    names = docs.columns
    joined = docs.select(F.struct(*names).alias("_doc"), row.alias("_row")).join(flags, "_row", "left")
    text, cut = F.col("_doc").getField(text_col), F.col("_cut")
    return joined.select(*(F.when(cut.isNull(), text).otherwise(without_lines(text, cut)).alias(c) if c == text_col
                           else F.col("_doc").getField(c).alias(c) for c in names),
                         F.coalesce(F.size(F.when(cut.isNotNull(), cut)), F.lit(0)).alias("lines_removed"))


def without_lines(text, cut):
    """The text without the lines at the ascending places ``cut``."""
    parts = F.split(text, "\n")
    # the stretches between cut lines: each starts after one cut and ends before the next
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda x: x + 1))
    ends = F.concat(cut, F.array(F.size(parts)))
    return F.array_join(F.flatten(F.zip_with(starts, ends, lambda i, j: F.slice(parts, i + 1, j - i))), "\n")
