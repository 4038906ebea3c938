"""Jobs that stand beside a served price: the listings it can be compared with,
and what each input adds to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import attribution as A
from tasador.operators import scoring as SC
from tasador.operators.nearest import nearest_items
from tasador.plans import preset as P
from tasador.plans.features import build_feature_table
from tasador.plans.serving import TREE_FEATURES, ServedModels, distinct_requests
from tasador.session import materialize


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.validate(distinct_requests(spark, data_dir)).where("accepted").withColumnRenamed("request_id", "id")


def _median(values: Column) -> Column:
    """Median of an array without nulls; null for an empty one."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def comparable_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clean listings nearest in surface to each accepted request, of
    its segment, property type and district, and the price they suggest.

    Districts are compared without case and outer spaces.  Of equally near
    listings, later ones come first.  Requests without comparable listings get
    an empty list and no price."""
    group = [P.SEGMENT, "property_type", "place"]
    place = lambda c: F.lower(F.trim(c)).alias("place")
    requests = materialize(_accepted(spark, data_dir).select("id", P.SEGMENT, "property_type", place("district"), "surface"), "accepted_requests")
    newest = F.coalesce(-F.unix_date("created_on"), F.lit(2**31 - 1)).alias("newest")
    listings = P.clean(spark, data_dir).select(
        P.SEGMENT, "property_type", place(P.DISTRICT), "surface",
        F.struct(newest, "id", (F.col("price_usd") / F.col("surface")).alias("unit_price")).alias("listing"))
    nearest = nearest_items(requests, listings, group, "surface", "listing", k)
    counts = listings.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    median = _median(F.col("nearest.item.unit_price"))
    return requests.join(counts, group, "left").join(nearest, [*group, "surface"], "left").select(
        "id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_comparable"),
        F.coalesce("nearest.item.id", F.array().cast("array<string>")).alias("nearest_ids"),
        median.alias("median_price_per_m2"), (F.col("surface") * median).alias("suggested_price_usd"))


def explain_request_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far district, surface and property type move each served log-price
    away from the mean over the segment's listings (Shapley values)."""
    served = ServedModels(spark, data_dir)
    nodes: dict[A.Model, list[dict]] = {}
    for n in served.nodes:
        nodes.setdefault((n["model_name"], n["version"]), []).append(n)
    models = {model: A.leaves_of(own, list(TREE_FEATURES)) for model, own in nodes.items()}
    listings = build_feature_table(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    effects = A.input_effects(served.encode(_accepted(spark, data_dir)), served.encode(listings), models, TREE_FEATURES,
                              ["id", P.SEGMENT, "version"])
    return effects.select("id", P.SEGMENT, F.col("version").alias("model_version"), F.col("base").alias("base_log_price"),
                          F.col("score").alias("log_prediction"), *[f"{name}_effect" for name in TREE_FEATURES])
