"""Feature jobs: the feature table, leakage diagnostic, lookup encodings,
vocabularies, one-hot indicators and unseen categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import features as FE
from tasador.operators import splits as SP
from tasador.plans import preset as P
from tasador.session import materialize

CATEGORY_COLUMNS = {"district": P.DISTRICT, "property_type": "property_type"}


def feature_rows(clean: DataFrame) -> DataFrame:
    """The feature table from clean listings (one row per listing)."""
    x = P.unit_price(clean)
    enc = FE.smoothed_loo_encode(x, P.SEGMENT, P.DISTRICT, "x", "district_avg_price_per_m2", P.SMOOTHING_K)
    return enc.select(
        "id", F.col("created_on").cast("timestamp_ntz").alias("created_on"),
        F.col(P.DISTRICT).alias("district"), "surface", "property_type", P.SEGMENT,
        "district_avg_price_per_m2", "price_usd")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """District, surface, types, smoothed leave-one-out price per m2 and the
    label, stored as a table."""
    return materialize(feature_rows(P.clean(spark, data_dir)), "feature_table")


def leakage_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a plain district mean leaks each row's own price."""
    x = P.unit_price(P.clean(spark, data_dir))
    d = FE.leakage_diagnostic(x, P.SEGMENT, P.DISTRICT, "x")
    return d.select("id", P.SEGMENT, F.col(P.DISTRICT).alias("district"), "x", "group_mean", "loo_mean", "gap_pct")


def out_of_time(clean: DataFrame, holdout: str = P.HOLDOUT_MONTH) -> DataFrame:
    return SP.out_of_time_split(clean, "created_on", holdout)


def _oot_frames(spark: SparkSession, data_dir: str):
    s = out_of_time(P.unit_price(P.clean(spark, data_dir)))
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def lookup_fit(train: DataFrame) -> DataFrame:
    return FE.target_lookup_fit(train, P.SEGMENT, P.DISTRICT, "x", P.SMOOTHING_K)


def target_lookup_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed district price-per-m2 lookup fitted on the training months."""
    train, _ = _oot_frames(spark, data_dir)
    return lookup_fit(train)


def target_lookup_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout month's listings encoded with the training-month lookup."""
    train, test = _oot_frames(spark, data_dir)
    applied = FE.target_lookup_apply(test, lookup_fit(train), P.SEGMENT, P.DISTRICT)
    return applied.select("id", P.SEGMENT, F.col(P.DISTRICT).alias("district"), "encoded", "unseen")


def fold_safe(train: DataFrame, test: DataFrame, out: str = "encoded") -> tuple[DataFrame, DataFrame]:
    """Train rows by smoothed leave-one-out over train; test rows by the lookup
    fitted on train only."""
    tr = FE.smoothed_loo_encode(train, P.SEGMENT, P.DISTRICT, "x", out, P.SMOOTHING_K)
    te = FE.target_lookup_apply(test, lookup_fit(train), P.SEGMENT, P.DISTRICT, out).drop("unseen")
    return tr, te


def fold_safe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage-free encoding of the out-of-time train and test rows."""
    train, test = _oot_frames(spark, data_dir)
    tr, te = fold_safe(train, test)
    cols = ["id", "split", P.SEGMENT, F.col(P.DISTRICT).alias("district"), "encoded"]
    return tr.select(*cols).unionByName(te.select(*cols))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct training values per segment and category column, with codes."""
    train, _ = _oot_frames(spark, data_dir)
    train = train.where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    return FE.category_vocabulary(train, P.SEGMENT, CATEGORY_COLUMNS).select(
        P.SEGMENT, "column_name", "value", "code")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of the holdout month absent from the training months."""
    train, test = _oot_frames(spark, data_dir)
    return FE.unseen_values(train, test, P.SEGMENT, CATEGORY_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per district and property type, domain from all rows."""
    from tasador.plans.store import training_rows
    rows = training_rows(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    cols = {"district_onehot": "district", "property_type_onehot": "property_type"}
    return FE.one_hot(rows.select("id", "district", "property_type"), cols)
