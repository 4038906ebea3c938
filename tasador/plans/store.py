"""Feature-store jobs: publishing, constraints, the catalog, the online
snapshot, point-in-time training frames and retrieval checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.operators import retrieval as R
from tasador.operators import tables as TB
from tasador.plans import preset as P
from tasador.plans.features import build_feature_table
from tasador.session import run_folder
from tasador.sources.schemas import CATALOG_COLUMNS, CATALOG_STORED, FEATURES, PREDICTION_LOG
from tasador.sources.tables import read_snapshot, read_table, write_snapshot

FEATURE_COLUMNS = ("district", "surface", "property_type", "operation_type", "district_avg_price_per_m2")

# The listing feature view: keyed by id, event time created_on, no expiry.
LISTING_FEATURES = R.FeatureView(
    name="listing_features", entity="id", event_time="created_on",
    features={"district": T.StringType(), "surface": T.DoubleType(), "property_type": T.StringType(),
              "operation_type": T.StringType(), "district_avg_price_per_m2": T.DoubleType()},
    ttl=None)


def publish(features: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Write the constraint-passing rows as the table's next snapshot and the
    violating rows, with a reason, to its quarantine; the new snapshot
    replaces the old one all at once.  Returns (published, quarantined)."""
    valid, bad = TB.split_violations(features, ["id"], features.columns)
    spark = features.sparkSession
    path = write_snapshot(valid, table)
    qpath = write_snapshot(bad, f"{table}_quarantine")
    return spark.read.parquet(path), spark.read.parquet(qpath)


def publish_features(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replace the stored feature table with the newly built rows."""
    table = table or f"{run_folder(spark, 'features')}/features"
    published, _ = publish(build_feature_table(spark, data_dir), table)
    return published.select(*FEATURES.names)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and not-null violations of the feature table and the prediction log."""
    feats = build_feature_table(spark, data_dir)
    log = read_table(spark, data_dir, "prediction_log")
    return (TB.constraint_report(feats, "features", ["id"], FEATURES.names)
            .unionByName(TB.constraint_report(log, "prediction_log", ["id"], PREDICTION_LOG.names)))


def parse_catalog_source(src: DataFrame) -> DataFrame:
    """Type the all-text catalog file; fail on duplicate names, NULL fields or
    values that do not parse."""
    typed = src.select(
        *[F.col(c) for c in CATALOG_COLUMNS[:7]],
        F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd")).cast("date").alias("created_at"),
        F.col("version").try_cast(T.IntegerType()).alias("version"),
        F.col("created_at").alias("__raw_date"), F.col("version").alias("__raw_version"))
    bad_date = F.col("created_at").isNull() | ~F.col("__raw_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    bad_version = F.col("version").isNull() | ~F.col("__raw_version").rlike(r"^[+-]?\d+$")
    nulls = None
    for c in CATALOG_COLUMNS[:7]:
        nulls = F.col(c).isNull() if nulls is None else nulls | F.col(c).isNull()
    check = typed.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("names"),
        F.count_if(nulls | bad_date | bad_version).alias("bad")).collect()[0]
    if check["rows"] != check["names"]:
        raise ValueError("catalog source has a name more than once")
    if check["bad"]:
        raise ValueError(f"catalog source has {check['bad']} rows with missing or unparsable fields")
    return typed.select(*CATALOG_COLUMNS)


def upsert_feature_catalog(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the catalog file into the stored catalog (insert new names,
    overwrite known ones, keep the rest) and write it as one snapshot."""
    table = table or f"{run_folder(spark, 'catalog')}/catalog"
    stored = read_snapshot(spark, table, CATALOG_STORED)
    if stored is None:
        stored = read_table(spark, data_dir, "catalog_stored")
    src = parse_catalog_source(read_table(spark, data_dir, "catalog_source"))
    merged = TB.keyed_upsert(stored.select(*CATALOG_COLUMNS), src, ["name"])
    path = write_snapshot(merged, table)
    return spark.read.schema(CATALOG_STORED).parquet(path)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature catalog ordered by name."""
    return read_table(spark, data_dir, "catalog_stored").orderBy(F.col("name").cast("binary"))


SNAPSHOT_COLUMNS = ("id", *FEATURE_COLUMNS, "event_timestamp")


def materialize(features: DataFrame, table: str, start=None, end=None) -> DataFrame:
    """Write each id's latest feature row within [start, end] to the online
    snapshot table, keeping a stored row unless the new one is at least as new."""
    spark = features.sparkSession
    view = LISTING_FEATURES.select(features)
    latest = R.latest_per_key(view, "id", "created_on", start, end).withColumnRenamed(
        "created_on", "event_timestamp").select(*SNAPSHOT_COLUMNS)
    current = read_snapshot(spark, table)
    merged = R.merge_newer(current, latest, "id", "event_timestamp")
    path = write_snapshot(merged, table)
    return spark.read.parquet(path)


def materialize_online_features(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                                end: dt.datetime | None = None, table: str | None = None) -> DataFrame:
    """Materialize the feature table into a fresh online snapshot (default
    range: the earliest to the latest event time, inclusive)."""
    table = table or f"{run_folder(spark, 'online')}/online_features"
    return materialize(build_feature_table(spark, data_dir), table, start, end)


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online features for every distinct raw listing id; unknown ids get NULLs."""
    snapshot = materialize_online_features(spark, data_dir)
    keys = P.raw_listings(spark, data_dir).select("id")
    return R.bulk_lookup(keys, snapshot, "id").select(*SNAPSHOT_COLUMNS)


def training_rows(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Entity rows (id, event time, label) joined point-in-time to the feature view."""
    feats = features if features is not None else build_feature_table(spark, data_dir)
    entities = feats.select("id", F.col("created_on").alias("event_timestamp"), "price_usd")
    view = LISTING_FEATURES.select(feats)
    joined = R.point_in_time_join(entities, view, "id", "event_timestamp", "created_on", list(FEATURE_COLUMNS),
                                  ttl=LISTING_FEATURES.ttl)
    return joined.select("id", "price_usd", *FEATURE_COLUMNS)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point-in-time training frame, event time dropped."""
    return training_rows(spark, data_dir)


def feature_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source feature values against those the point-in-time join returned."""
    feats = build_feature_table(spark, data_dir)
    return R.reconcile(feats, training_rows(spark, data_dir, feats), "id", list(FEATURE_COLUMNS))
