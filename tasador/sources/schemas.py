"""Declared schemas of the stored tables.

Every table is read with its declared schema, never an inferred one, so a
column that drifts in type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, L, I, B = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTINGS_RAW = _schema(
    ("id", S), ("ad_type", S), ("start_date", DT), ("end_date", DT), ("created_on", DT),
    ("lat", D), ("lon", D),
    ("l1", S), ("l2", S), ("l3", S), ("l4", S), ("l5", S), ("l6", S),
    ("rooms", D), ("bedrooms", D), ("bathrooms", D),
    ("surface_total", D), ("surface_covered", D), ("price", D),
    ("currency", S), ("price_period", S), ("title", S), ("description", S),
    ("property_type", S), ("operation_type", S),
)

PREDICTION_REQUESTS = _schema(("request_id", L), ("received_at", TS), ("body", S))

PREDICTION_LOG = _schema(
    ("id", L), ("requested_at", TS), ("operation_type", S), ("district", S), ("surface", D),
    ("property_type", S), ("predicted_price_usd", D), ("model_version", S), ("latency_ms", D),
)

HTTP_REQUESTS = _schema(
    ("event_id", L), ("ts", TS), ("method", S), ("route", S), ("status_code", I), ("duration_s", D),
)

RUN_METRICS = (
    "train_r2", "train_mape_pct", "test_r2", "test_rmse", "test_mae", "test_mape_pct",
    "naive_mean_mape_pct", "r2_gap",
)

MODEL_RUNS = _schema(
    ("run_id", S), ("experiment", S), ("model_name", S), ("started_at", TS), ("ended_at", TS),
    ("status", S), ("params", S), *[(m, D) for m in RUN_METRICS],
)

MODEL_VERSIONS = _schema(
    ("model_name", S), ("version", S), ("run_id", S), ("created_at", TS), ("status", S),
)

SERVED_VOCAB = _schema(
    ("model_name", S), ("version", S), ("column_name", S), ("value", S), ("code", I),
)

SERVED_TREES = _schema(
    ("model_name", S), ("version", S), ("tree", I), ("node", I), ("feature", S), ("threshold", D),
    ("left_codes", T.ArrayType(I)), ("left_child", I), ("right_child", I),
    ("missing_left", B), ("leaf_value", D),
)

CATALOG_COLUMNS = (
    "name", "description", "dtype", "source_columns", "transformation", "feature_view", "owner",
    "created_at", "version",
)

CATALOG_STORED = _schema(*[(c, S) for c in CATALOG_COLUMNS[:7]], ("created_at", DT), ("version", I))

CATALOG_SOURCE = _schema(*[(c, S) for c in CATALOG_COLUMNS])

FEATURES = _schema(
    ("id", S), ("created_on", TS), ("district", S), ("surface", D), ("property_type", S),
    ("operation_type", S), ("district_avg_price_per_m2", D), ("price_usd", D),
)

TABLES: dict[str, T.StructType] = {
    "listings_raw": LISTINGS_RAW,
    "prediction_requests": PREDICTION_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "http_requests": HTTP_REQUESTS,
    "model_runs": MODEL_RUNS,
    "model_versions": MODEL_VERSIONS,
    "served_vocab": SERVED_VOCAB,
    "served_trees": SERVED_TREES,
    "catalog_stored": CATALOG_STORED,
    "catalog_source": CATALOG_SOURCE,
}


def double_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
