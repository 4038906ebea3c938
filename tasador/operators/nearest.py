"""The items nearest to a value, per group, without pairing a group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasador.operators.ordered import ordered_prefix
from tasador.session import materialize


def nearest_items(queries: DataFrame, items: DataFrame, by: Sequence[str], axis: str, item: str, k: int) -> DataFrame:
    """(``by``, ``axis``, ``nearest``) for each distinct query that has items: the
    ``k`` items of its group with the smallest distance on the numeric column
    ``axis``, each a struct of ``distance`` and ``item``.

    Equally near items stand in the order of ``item``, a struct.  Rows with a
    null in ``by`` or ``axis`` take no part.

    The distinct values of a group are numbered in ascending order from running
    counts, so no task holds a group.  Each value keeps its first ``k`` items; the
    nearest then lie on the ``k`` numbers to either side of the query's place, a
    plain join on the number.
    """
    by, at = list(by), [*by, axis]
    first = items.dropna(subset=at).withColumn("__n", F.row_number().over(Window.partitionBy(*at).orderBy(item))).where(F.col("__n") <= k)
    stops = first.groupBy(*at).agg(F.collect_list(item).alias("items")).withColumns({"stop": F.lit(1), "asked": F.lit(False)})
    asked = queries.dropna(subset=at).select(*at).distinct().withColumns({"stop": F.lit(0), "asked": F.lit(True)})
    points = materialize(stops.unionByName(asked, allowMissingColumns=True).groupBy(*at).agg(
        F.first("items", ignorenulls=True).alias("items"), F.max("stop").alias("stop"), F.max("asked").alias("asked")), "axis_points")
    placed = materialize(ordered_prefix(points, by, axis, ["stop"]), "axis_places")
    number = F.explode(F.sequence(F.col("cum_stop") - (k - 1), F.col("cum_stop") + k)).alias("number")
    near = placed.where("asked").select(*at, number).join(
        placed.where("stop = 1").select(*by, F.col("cum_stop").alias("number"), F.col(axis).alias("value"), "items"), [*by, "number"])
    distance = F.abs(F.col("value") - F.col(axis))
    found = F.transform("items", lambda x: F.struct(distance.alias("distance"), x.alias("item")))
    return near.groupBy(*at).agg(F.slice(F.array_sort(F.flatten(F.collect_list(found))), 1, k).alias("nearest"))
