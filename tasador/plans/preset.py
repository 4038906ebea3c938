"""The listing-price preset: column names and constants of the listings
pipeline, and the cleaning chain every later job starts from.

Operators take column names as arguments; only this module knows that the
segment is ``operation_type``, the district is ``l4`` and so on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import cleaning as C
from tasador.session import materialize
from tasador.sources.listings import read_listings

# Department kept by the scope filter (exact match on l2).
SCOPE_COLUMN = "l2"
SCOPE_VALUE = "Sillar"

# Columns that make two postings the same content (a repost): everything
# but id, the three dates and l6.
CONTENT_KEY = (
    "lat", "lon", "l1", "l2", "l3", "l4", "l5", "rooms", "bedrooms", "bathrooms",
    "surface_total", "surface_covered", "price", "currency", "price_period", "title", "description",
    "property_type", "operation_type",
)

# Price multipliers to USD; other currencies get no USD price.
PEN_PER_USD = 3.5
USD_RATES = {"USD": 1.0, "PEN": 1 / PEN_PER_USD}

SEGMENT = "operation_type"
DISTRICT = "l4"
PRICE_TRIM = (0.01, 0.99)
MIN_SURFACE = 10.0
SMOOTHING_K = 10

# The modelled segments and the registered model of each.
MODEL_NAMES = {"Venta": "listing-price-venta", "Alquiler": "listing-price-alquiler"}
SEGMENTS = tuple(MODEL_NAMES)

HOLDOUT_MONTH = "2020-02-01"
SPLIT_SEED = 42


@dataclass
class CleanStages:
    """The frame leaving each cleaning stage, plus the fitted statistics."""

    raw: DataFrame
    scope: DataFrame
    dedup: DataFrame
    complete: DataFrame
    currency: DataFrame
    bounds: DataFrame
    price_trim: DataFrame
    surface_floor: DataFrame
    centroids: DataFrame
    geo_impute: DataFrame


def converted(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated rows after completion, and after conversion to USD: what
    price bounds are fitted on."""
    surfaced = C.coalesce_columns(rows, "surface", ["surface_total", "surface_covered"])
    complete = C.drop_incomplete(surfaced, ["price", "surface", DISTRICT])
    return complete, C.normalize_currency(complete, "price", "currency", "price_usd", USD_RATES)


def deduplicated(raw: DataFrame) -> DataFrame:
    """The scope's listings without reposts."""
    return C.dedup_keep_earliest(C.filter_scope(raw, SCOPE_COLUMN, SCOPE_VALUE), CONTENT_KEY, "created_on", "id")


def clean_stages(raw: DataFrame, known: DataFrame | None = None, bounds: DataFrame | None = None) -> CleanStages:
    """Run the cleaning chain on raw listings (NaN already read as NULL).

    Order matters: quantiles are fitted after dedup and conversion and before
    the surface floor; imputation comes last.  For a batch of new listings,
    ``known`` has the ``content`` of listings that aren't new, and ``bounds``
    the price bounds fitted earlier.
    """
    scope = C.filter_scope(raw, SCOPE_COLUMN, SCOPE_VALUE)
    # The deduplicated rows feed the trim bounds, the centroids and the
    # cleaned rows; each branch prunes columns differently, so Spark would
    # scan and shuffle the raw table once per branch.  A checkpoint in the
    # shared folder makes it one scan and one shuffle.
    dedup = deduplicated(raw)
    if known is not None:
        dedup = dedup.join(known.select("content"), "content", "left_anti").select(*dedup.columns)
    dedup = materialize(dedup)
    complete, currency = converted(dedup)
    # The fitted bounds (one row per segment) are read by the trim and, through
    # it, by the centroid fit; they are computed once and kept as a table.
    if bounds is None:
        bounds = materialize(C.fit_group_quantile_bounds(currency, SEGMENT, "price_usd", *PRICE_TRIM), "price_bounds")
    trimmed = C.trim_group_quantiles(currency, bounds, SEGMENT, "price_usd")
    floored = C.filter_min_value(trimmed, "surface", MIN_SURFACE)
    centroids = materialize(C.fit_group_means(floored, DISTRICT, ["lat", "lon"]), "centroids")
    imputed = C.impute_group_mean(floored, centroids, DISTRICT, ["lat", "lon"])
    return CleanStages(raw, scope, dedup, complete, currency, bounds, trimmed, floored, centroids, imputed)


def stages_passed(stages: CleanStages) -> DataFrame:
    """The deduplicated rows with how many of the four filters after it each
    passes, and the coordinates that imputation leaves it."""
    rows = C.coalesce_columns(stages.dedup, "surface", ["surface_total", "surface_covered"]).withColumn(
        "price_usd", F.col("price") * C.currency_rate("currency", USD_RATES))
    rows = rows.join(stages.bounds.select(SEGMENT, "p_low", "p_high"), SEGMENT, "left")
    rows = C.impute_group_mean(rows.withColumns({"own_lat": F.col("lat"), "own_lon": F.col("lon")}), stages.centroids, DISTRICT, ["lat", "lon"])
    filters = [F.col("price").isNotNull() & F.col("surface").isNotNull() & F.col(DISTRICT).isNotNull(), F.col("currency").isNotNull(),
               F.col("price_usd").between(F.col("p_low"), F.col("p_high")), F.col("surface") >= MIN_SURFACE]
    failed = [F.when(~F.coalesce(f, F.lit(False)), F.lit(i)) for i, f in enumerate(filters)]
    return rows.withColumn("passed", F.coalesce(*failed, F.lit(len(filters))))


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings: raw columns plus ``surface`` and ``price_usd``, stored as
    a table, so that the statistics fitted on it don't run the cleaning again."""
    return materialize(clean_stages(raw_listings(spark, data_dir)).geo_impute, "clean_listings")


def unit_price(df: DataFrame, out: str = "x") -> DataFrame:
    """Price per m2 of a listing."""
    return df.withColumn(out, F.try_divide(F.col("price_usd"), F.col("surface")))
