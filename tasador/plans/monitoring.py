"""Monitoring jobs: request metrics, the prediction log, the model registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tasador.functions.columns import week_start
from tasador.operators import monitoring as MO
from tasador.operators import scoring as SC
from tasador.plans import preset as P
from tasador.session import materialize, run_folder
from tasador.sources.schemas import RUN_METRICS
from tasador.sources.tables import path_exists, read_table, write_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.request_events(read_table(spark, data_dir, "http_requests"))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per method, route and status code."""
    return MO.request_counts(_events(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p95 and p99 request latency per hour and label set."""
    return MO.latency_percentiles(_events(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative request-duration histogram per label set."""
    return MO.latency_histogram(_events(spark, data_dir))


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, request count and mean latency per label set."""
    e = _events(spark, data_dir)
    return MO.request_summary(MO.request_counts(e), MO.latency_histogram(e))


def recent_predictions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The newest n prediction-log rows, newest first."""
    log = read_table(spark, data_dir, "prediction_log")
    return log.orderBy(F.desc("requested_at"), F.desc("id")).limit(n)


def _version_int(c: str = "version"):
    return F.col(c).try_cast(T.LongType())


def _registered(spark: SparkSession, data_dir: str, registry: str | None, name: str) -> DataFrame:
    """A stored registry table, with what training has since added to a registry."""
    stored, own = read_table(spark, data_dir, name), f"{registry}/{name}"
    return stored.unionByName(spark.read.parquet(own)) if registry and path_exists(spark, own) else stored


def latest_model_summary(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Each registered model's latest version and the metrics of its run."""
    versions, runs = (_registered(spark, data_dir, registry, t) for t in ("model_versions", "model_runs"))
    latest = versions.groupBy("model_name").agg(
        F.max_by(F.struct("version", "run_id", "created_at"), _version_int()).alias("v"))
    latest = latest.select("model_name", F.col("v.version").alias("latest_version"), F.col("v.run_id").alias("run_id"),
                           F.col("v.created_at").alias("created_at"))
    return latest.join(runs.select("run_id", *RUN_METRICS), "run_id", "left").select(
        "model_name", "latest_version", "run_id", "created_at", *RUN_METRICS)


def run_history(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Every training run with its parameters, metrics and produced version."""
    versions, runs = (_registered(spark, data_dir, registry, t) for t in ("model_versions", "model_runs"))
    versions = versions.select("run_id", "version").dropDuplicates(["run_id"])
    return runs.join(versions, "run_id", "left").select(
        "run_id", "model_name", "started_at", "status", "params", "version", *RUN_METRICS)


def version_live_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged prediction, the registry version newest at request time."""
    log = read_table(spark, data_dir, "prediction_log")
    versions = read_table(spark, data_dir, "model_versions")
    log = log.withColumn("model_name", SC.model_for_segment(F.col(P.SEGMENT), P.MODEL_NAMES))
    # One registry row per (model, time): ties at the same instant go to the larger version.
    reg = versions.groupBy("model_name", "created_at").agg(
        F.max_by(F.col("version"), _version_int()).alias("live_version"))
    # Non-overlapping [created_at, next created_at) intervals per model: each
    # log row matches exactly one, no pairs are formed.  They are written first,
    # so that Spark knows how small they are when it plans the join.
    w = Window.partitionBy("model_name").orderBy("created_at")
    iv = materialize(reg.select("model_name", "live_version", F.col("created_at").alias("live_since"),
                                F.lead("created_at").over(w).alias("__until")), "live_versions")
    cond = ((log["model_name"] == iv["model_name"]) & (log["requested_at"] >= iv["live_since"])
            & (iv["__until"].isNull() | (log["requested_at"] < iv["__until"])))
    j = log.join(iv, cond, "left").select(log["*"], "live_version", "live_since")
    matches = F.when(F.col("live_version").isNotNull(), _version_int("model_version") == _version_int("live_version"))
    return j.select("id", "requested_at", "model_name", F.col("model_version").alias("logged_version"),
                    "live_version", "live_since", matches.alias("matches"))


DRIFT_COLUMNS = ("surface", "district", "property_type")


def _drift_inputs(spark: SparkSession, data_dir: str):
    from tasador.plans.features import build_feature_table
    ref = build_feature_table(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    cur = read_table(spark, data_dir, "prediction_log").where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    cols = [P.SEGMENT, *DRIFT_COLUMNS]
    # Each column's statistics branch reads both sides several times; the
    # four projected columns are written once instead of recomputing the
    # cleaning chain per branch.
    return materialize(ref.select(*cols), "drift_reference"), materialize(cur.select(*cols), "drift_current")


def drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of served requests against the training features, per segment and column."""
    from tasador.operators import drift as DR
    ref, cur = _drift_inputs(spark, data_dir)
    return DR.drift_scores(ref, cur, P.SEGMENT, DRIFT_COLUMNS, numeric=["surface"])


def drift_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each week's served requests against the training features, and
    the week in which a segment first drifted."""
    from tasador.operators import drift as DR
    from tasador.plans.features import build_feature_table
    of_models = F.col(P.SEGMENT).isin(*P.SEGMENTS)
    log = read_table(spark, data_dir, "prediction_log").where(of_models).withColumn("week", week_start("requested_at"))
    scores = materialize(DR.drift_scores(build_feature_table(spark, data_dir).where(of_models), log, P.SEGMENT, DRIFT_COLUMNS,
                                         numeric=["surface"], sample="week"), "weekly_drift")
    weeks = scores.groupBy(P.SEGMENT, "week").agg((F.count_if("drifted") >= 2).alias("week_drifted"))
    first = weeks.where("week_drifted").groupBy(P.SEGMENT).agg(F.min("week").alias("first_drift_week"))
    return scores.join(weeks, [P.SEGMENT, "week"]).join(first, P.SEGMENT, "left").select(
        P.SEGMENT, "week", "column_name", "n_reference", "n_current", "method", "value", "drifted", "week_drifted", "first_drift_week")


def drift_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-segment drift verdicts, written as a report table and read from it."""
    from tasador.operators import drift as DR
    report = DR.drift_report(drift_scores(spark, data_dir), P.SEGMENT)
    return write_table(report, out or f"{run_folder(spark, 'drift_report')}/report.parquet")


def serve_and_monitor(spark: SparkSession, data_dir: str, log_table: str | None = None) -> DataFrame:
    """Score new requests into the prediction log and compare the whole log
    with the training features, per segment.

    Without ``log_table`` the stored log is first copied to a folder of this
    run.  A second run on the same log appends nothing."""
    from tasador.operators import drift as DR
    from tasador.plans.features import build_feature_table
    from tasador.plans.serving import append_to_log, score_requests
    if log_table is None:
        log_table = f"{run_folder(spark, 'prediction_log')}/prediction_log"
        append_to_log(read_table(spark, data_dir, "prediction_log"), log_table)
    count = lambda df, name: df.groupBy(P.SEGMENT).agg(F.count(F.lit(1)).alias(name))
    stored = materialize(count(spark.read.parquet(log_table), "n_stored"), "stored_counts")
    added = count(score_requests(spark, data_dir, log_table), "n_appended")
    columns = [P.SEGMENT, *DRIFT_COLUMNS]
    reference = build_feature_table(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS)).select(*columns)
    current = materialize(spark.read.parquet(log_table).where(F.col(P.SEGMENT).isin(*P.SEGMENTS)).select(*columns), "drift_current")
    report = DR.drift_report(DR.drift_scores(reference, current, P.SEGMENT, DRIFT_COLUMNS, numeric=["surface"]), P.SEGMENT)
    found = report.join(stored, P.SEGMENT, "left").join(added, P.SEGMENT, "left")
    n = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return write_table(found.select(P.SEGMENT, "n_reference", n("n_stored"), n("n_appended"), "n_current", "n_drifted",
                                    "drifted_columns", "dataset_drifted"), f"{run_folder(spark, 'drift_report')}/report.parquet")


def served_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the served predictions lie from the asked prices, per segment
    and listing month."""
    from tasador.operators.ordered import group_quantiles, join_on_keys
    from tasador.plans.features import build_feature_table
    from tasador.plans.serving import ServedModels
    rows = build_feature_table(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    y, p = F.col("price_usd"), F.col("predicted_price_usd")
    keys = [P.SEGMENT, "month"]
    scored = materialize(ServedModels(spark, data_dir).score(rows).select(
        P.SEGMENT, F.trunc("created_on", "month").alias("month"), "version", (y - p).alias("off"), F.abs(y).alias("size"),
        F.when(y > 0, p / y).alias("ratio")), "served_errors")
    errors = scored.groupBy(*keys).agg(
        F.max("version").alias("model_version"), F.count(F.lit(1)).alias("n"), F.avg(F.abs("off")).alias("mae"),
        F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("rmse"),
        (F.avg(F.abs("off") / F.greatest("size", F.lit(2.220446049250313e-16))) * 100).alias("mape_pct"))
    ratio = group_quantiles(scored, keys, "ratio", [0.5]).select(*keys, F.col("q0").alias("median_ratio"))
    return join_on_keys(errors, ratio, keys, "left")


def market_by_month(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2019, 1, 1), last: dt.date = dt.date(2020, 6, 1)) -> DataFrame:
    """Listings online, new and ended per segment, district and month, with
    their median price per m2 and time online.

    A listing counts in every month from its start to its end, within the
    months asked for, so a row becomes one narrow row per month at most."""
    from tasador.operators.ordered import group_quantiles, join_on_keys
    keys = [P.SEGMENT, "district", "month"]
    start, end = (F.trunc(c, "month") for c in ("start_date", "end_date"))
    low, high = F.greatest(start, F.lit(first)), F.least(end, F.lit(last))
    rows = P.unit_price(P.clean(spark, data_dir)).where("start_date <= end_date").where(low <= high).select(
        P.SEGMENT, F.col(P.DISTRICT).alias("district"), "x", start.alias("start"), end.alias("end"),
        (F.datediff("end_date", "start_date") + 1).cast("double").alias("days"),
        F.explode(F.sequence(low, high, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    ended = F.col("end") == F.col("month")
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_online"), F.count_if(F.col("start") == F.col("month")).alias("n_new"),
                                     F.count_if(ended).alias("n_ended"))
    median = lambda df, value, out: group_quantiles(df, keys, value, [0.5]).select(*keys, F.col("q0").alias(out))
    found = join_on_keys(counts, median(rows, "x", "median_price_per_m2"), keys, "left")
    return join_on_keys(found, median(rows.where(ended), "days", "median_days_online"), keys, "left")
