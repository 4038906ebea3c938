"""The nearest of many sites on the globe, without pairing queries and sites.

Places are points on the unit sphere, and space is cut into cubes, each into
smaller ones.  A query starts with the whole of space and goes down step by step
to the cubes inside that hold sites, dropping those whose nearest point is farther
than a known site of another.  Few cubes remain at each step, whatever
the number of sites, and the sites of the last ones are compared exactly.

All queries share the few large cubes of the first steps.  The cubes of a step are
written before they are joined, so that Spark sees how small these tables are and
sends them to the queries, instead of all queries to the task of one cube.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.session import materialize

EARTH_KM = 6371.0
#: Binary digits of a cube's place on each axis, in the end (6 m) and by step.
DIGITS, STEP = 21, 3
#: Room for rounding when cubes are dropped, in earth radii (6 micrometres).
SLACK = 1e-12
AXES = "x", "y", "z"


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of places in degrees; exactly 0 for equal ones."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(places: DataFrame, lat: str, lon: str) -> DataFrame:
    a, b = F.radians(lat), F.radians(lon)
    return places.withColumns({"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)})


def _nearest_point(cube: str, digits: int) -> Column:
    """Distance from a row's point to the nearest point of a cube."""
    edge = 2.0 ** (1 - digits)
    near = F.lit(0.0)
    for axis in AXES:
        low = F.col(f"{cube}.{axis}") * edge - 1
        near += F.pow(F.greatest(low - F.col(axis), F.col(axis) - (low + edge), F.lit(0.0)), 2)
    return F.sqrt(near)


def _distance(site: str) -> Column:
    """Straight distance from a row's point to a site."""
    return F.sqrt(sum((F.pow(F.col(f"{site}.{axis}") - F.col(axis), 2) for axis in AXES), F.lit(0.0)))


def nearest_site(queries: DataFrame, sites: DataFrame, lat: str, lon: str, label: str) -> DataFrame:
    """(``lat``, ``lon``, ``label``, ``distance_km``) for each distinct place of
    ``queries``: the label of the nearest site, at any distance.

    Of equally near labels the smallest wins.  Distances that differ by less than
    a micrometre count as equal.  Places or labels that are null take no part;
    without sites the result is empty.
    """
    known = sites.dropna(subset=[lat, lon, label]).groupBy(lat, lon).agg(F.min(label).alias(label))
    index = lambda axis: F.least(F.floor((F.col(axis) + 1) * 2.0 ** (DIGITS - 1)), F.lit(2**DIGITS - 1)).cast("int").alias(axis)
    known = materialize(_on_sphere(known, lat, lon).select(
        lat, lon, label, F.struct(*AXES).alias("site"), F.struct(*map(index, AXES)).alias("cube")), "sites")
    at = lambda digits: F.struct(*(F.shiftright(f"cube.{axis}", DIGITS - digits).alias(axis) for axis in AXES))

    points = [lat, lon, *AXES]
    left = _on_sphere(queries.dropna(subset=[lat, lon]).select(lat, lon).distinct(), lat, lon).withColumns({
        "cubes": F.array(F.struct(*(F.lit(0).alias(axis) for axis in AXES))), "bound": F.lit(2.0)})
    for digits in range(STEP, DIGITS + 1, STEP):
        # the least site of a cube is also that of a cube inside, so bounds never grow
        inner = known.groupBy(at(digits - STEP).alias("outer"), at(digits).alias("cube")).agg(F.min("site").alias("site"))
        inside = materialize(inner.groupBy("outer").agg(F.collect_list(F.struct("cube", "site")).alias("inner")), "site_cubes")
        reached = left.select(*points, "bound", F.explode("cubes").alias("outer")).join(inside, "outer").select(
            *points, "bound", F.inline("inner")).withColumn("near", _nearest_point("cube", digits))
        best = reached.where(F.col("near") <= F.col("bound") + SLACK).groupBy(*points).agg(
            F.min(_distance("site")).alias("bound"), F.collect_list(F.struct("near", "cube")).alias("found"))
        kept = F.filter("found", lambda c: c["near"] <= F.col("bound") + SLACK)
        left = materialize(best.select(*points, "bound", F.transform(kept, lambda c: c["cube"]).alias("cubes")), "near_cubes")

    there = known.select("cube", F.col(lat).alias("site_lat"), F.col(lon).alias("site_lon"), label)
    distance = great_circle_km(F.col(lat), F.col(lon), F.col("site_lat"), F.col("site_lon"))
    compared = left.select(lat, lon, F.explode("cubes").alias("cube")).join(there, "cube").withColumn("distance_km", distance)
    first = F.min(F.struct(F.round("distance_km", 9), label, "distance_km"))
    return compared.groupBy(lat, lon).agg(first.alias("first")).select(lat, lon, f"first.{label}", "first.distance_km")
