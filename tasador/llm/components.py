"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to its smallest one, then
    every node's smaller neighbours are.  Both keep the components and bring
    the links closer to stars around the smallest node."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    large = (both.where("b > a").join(low, F.col("a") == F.col("n"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    low = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
    joined = large.join(low, F.col("a") == F.col("n"))
    rest = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(low.select(F.col("n").alias("a"), F.col("low").alias("b"))).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from each linked id: (node, component).

    ``links`` holds pairs of ids in any order; repeated links, loops and links
    with a null end change nothing.  Ids without a link to another id are not
    returned.  Each pass aggregates and joins on ids, so a node with very many
    links is pre-aggregated and split like any skewed key; the number of passes
    grows with the logarithm of the longest chain.  Every pass is written to
    the shared folder, so a lost executor costs no earlier pass.
    """
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    links = materialize(links, "components")
    before = _fingerprint(links)
    while before[0]:
        links = materialize(_star(links), "components")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
