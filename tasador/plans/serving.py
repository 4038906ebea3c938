"""Serving jobs: validate and score requests with the served tree tables,
append them to the prediction log, rescore the log and encode inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions import trees as TR
from tasador.operators import scoring as SC
from tasador.operators.ordered import group_quantiles
from tasador.plans import preset as P
from tasador.plans.features import build_feature_table
from tasador.session import materialize, run_folder
from tasador.sources.schemas import PREDICTION_LOG
from tasador.sources.tables import committed_folders, path_exists, read_table

CODE_COLUMNS = {"district_code": "district", "property_type_code": "property_type"}
TREE_FEATURES = {"district": "district_code", "surface": "surface", "property_type": "property_type_code"}


def current_release(spark: SparkSession, served: str) -> str | None:
    """The newest complete release of published models, if there is any."""
    return max(committed_folders(spark, served), default=None)


class ServedModels:
    """The served ensembles and vocabularies, resolved once: each model at its
    numerically greatest version in the tree table."""

    def __init__(self, spark: SparkSession, data_dir: str, all_versions: bool = False, frozen: bool = False):
        self.trees = trees = read_table(spark, data_dir, "served_trees")
        self.vocab = read_table(spark, data_dir, "served_vocab")
        self.latest = SC.latest_versions(trees)
        chosen = trees if all_versions else trees.join(self.latest, ["model_name", "version"], "left_semi")
        self.nodes = TR.collect_nodes(chosen)
        if frozen:
            # Fixed at start: later changes to the stored tables do not reach a
            # running stream (the trees are already literals in the expression).
            self.latest = materialize(self.latest)
            self.vocab = materialize(self.vocab.join(self.latest, ["model_name", "version"], "left_semi"))

    def encode(self, df: DataFrame, with_versions: bool = True) -> DataFrame:
        """Route rows by segment; adds model_name, version and the codes."""
        routed = df.withColumn("model_name", SC.model_for_segment(F.col(P.SEGMENT), P.MODEL_NAMES))
        if with_versions:
            routed = routed.join(self.latest, "model_name", "left")
        return SC.attach_codes(routed, self.vocab, CODE_COLUMNS)

    def score(self, df: DataFrame, with_versions: bool = True) -> DataFrame:
        """Encoded rows with ``log_prediction`` and ``predicted_price_usd``."""
        scored = SC.score_with_nodes(self.encode(df, with_versions), self.nodes, TREE_FEATURES)
        return scored.withColumn("predicted_price_usd", F.exp("log_prediction"))


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted requests, redelivered copies collapsed (copies share request_id)."""
    return read_table(spark, data_dir, "prediction_requests").dropDuplicates(["request_id"])


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each request by the endpoint's schema, with a reason."""
    v = SC.validate(distinct_requests(spark, data_dir))
    return v.select("request_id", "received_at", "accepted", "reason")


def to_log_rows(scored: DataFrame, latency_ms: F.Column | None = None) -> DataFrame:
    """Scored accepted requests in the prediction-log layout.

    Spark scores a whole batch at once, so there is no per-request model
    latency; the logged value is 0 unless a latency column is given."""
    lat = latency_ms if latency_ms is not None else F.lit(0.0)
    return scored.select(
        F.col("request_id").alias("id"), F.col("received_at").alias("requested_at"), P.SEGMENT, "district",
        "surface", "property_type", "predicted_price_usd", F.col("version").alias("model_version"),
        lat.cast(T.DoubleType()).alias("latency_ms"))


def score_accepted(requests: DataFrame, models: ServedModels) -> DataFrame:
    v = SC.validate(requests).where(F.col("accepted"))
    return to_log_rows(models.score(v))


def append_to_log(rows: DataFrame, log_table: str) -> DataFrame:
    """Append the rows whose id the prediction log doesn't hold yet, and return
    them.

    Ids are compared with the whole log, of which only that column is read and,
    as ids follow time, few files have any in the rows' range.  The log is
    partitioned by request date.  Rows are dealt out by date before they are
    written, large dates over several tasks, so that each date gets few files."""
    spark = rows.sparkSession
    rows = rows.withColumn("request_date", F.to_date("requested_at"))
    if path_exists(spark, log_table):
        low, high = rows.agg(F.min("id"), F.max("id")).first()
        known = spark.read.parquet(log_table).select("id").where(F.col("id").between(low, high))
        rows = rows.join(known, "id", "left_anti")
    new = materialize(rows, "scored_requests")
    new.hint("rebalance", "request_date").write.mode("append").partitionBy("request_date").parquet(log_table)
    return new.select(*PREDICTION_LOG.names)


def score_requests(spark: SparkSession, data_dir: str, log_table: str | None = None) -> DataFrame:
    """Score accepted requests with the served models and append them to the
    prediction log; returns the appended rows, none where a run is repeated."""
    log_table = log_table or f"{run_folder(spark, 'prediction_log')}/prediction_log"
    rows = score_accepted(distinct_requests(spark, data_dir), ServedModels(spark, data_dir))
    return append_to_log(rows, log_table)


def batch_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every modelled feature-table listing from the served node tables."""
    feats = build_feature_table(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    scored = ServedModels(spark, data_dir).score(feats)
    return scored.select("id", P.SEGMENT, F.col("version").alias("model_version"), "log_prediction",
                         "predicted_price_usd")


def rescore_prediction_log(spark: SparkSession, data_dir: str, tol: float = 1e-3) -> DataFrame:
    """Rescore logged predictions with the served ensemble of the logged
    version and report parity per segment and version."""
    models = ServedModels(spark, data_dir, all_versions=True)
    log = read_table(spark, data_dir, "prediction_log").withColumn("version", F.col("model_version"))
    scored = models.score(log, with_versions=False)
    a, b = F.col("log_prediction"), F.ln(F.col("predicted_price_usd"))
    diff = F.abs(a - b)
    g = scored.groupBy(P.SEGMENT, "model_version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(a).alias("n_rescored"),
        F.max(F.when(a.isNotNull(), diff)).alias("max_abs_diff"),
        F.bool_and(F.when(a.isNotNull(), diff <= F.lit(tol) + F.lit(tol) * F.abs(b))).alias("within_tol"))
    return g.select(P.SEGMENT, "model_version", F.col("n_rows").cast("bigint"), F.col("n_rescored").cast("bigint"),
                    "max_abs_diff", F.when(F.col("n_rescored") > 0, F.col("within_tol")).alias("within_tol"))


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests as the served model's input vector."""
    log = read_table(spark, data_dir, "prediction_log")
    vocab = read_table(spark, data_dir, "served_vocab")
    routed = log.withColumn("model_name", SC.model_for_segment(F.col(P.SEGMENT), P.MODEL_NAMES)).join(
        SC.latest_versions(vocab), "model_name", "left")
    coded = SC.attach_codes(routed, vocab, CODE_COLUMNS)
    return coded.select("id", F.col("district_code").cast("int"), F.col("property_type_code").cast("int"),
                        SC.feature_vector("district_code", "surface", "property_type_code").alias("features"))


def unseen_in_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of logged predictions with a district or property type the
    served vocabulary does not know, per segment."""
    log = read_table(spark, data_dir, "prediction_log")
    vocab = read_table(spark, data_dir, "served_vocab")
    routed = log.withColumn("model_name", SC.model_for_segment(F.col(P.SEGMENT), P.MODEL_NAMES)).join(
        SC.latest_versions(vocab), "model_name", "left")
    coded = SC.attach_codes(routed, vocab, CODE_COLUMNS)
    ud, up = F.col("district_code").isNull(), F.col("property_type_code").isNull()
    g = coded.groupBy(P.SEGMENT, F.date_trunc("week", "requested_at").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(ud).alias("unseen_district"),
        F.count_if(up).alias("unseen_property_type"), F.count_if(ud | up).alias("__either"))
    return g.select(P.SEGMENT, "week", F.col("n_rows").cast("bigint"), F.col("unseen_district").cast("bigint"),
                    F.col("unseen_property_type").cast("bigint"),
                    (F.col("__either") / F.col("n_rows")).alias("unseen_share"))


def price_ranges(spark: SparkSession, data_dir: str, low: float = 0.1, high: float = 0.9, least: int = 20) -> DataFrame:
    """A price range for every accepted request, besides the served estimate.

    The range comes from how far asked prices lie from the estimates of the
    listings of the same segment and property type or, where these are fewer
    than ``least``, of the whole segment."""
    models = ServedModels(spark, data_dir)
    listings = build_feature_table(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    off = materialize(models.score(listings).select(
        P.SEGMENT, "property_type", F.try_divide("price_usd", "predicted_price_usd").alias("u")).where("u is not null"), "price_errors")
    quantiles = lambda df, keys, name: group_quantiles(df, keys, "u", [low, high]).select(
        *keys, F.struct("n", F.col("q0").alias("low"), F.col("q1").alias("high")).alias(name))
    own = quantiles(off.where("property_type is not null"), [P.SEGMENT, "property_type"], "own")
    scored = score_accepted(distinct_requests(spark, data_dir), models)
    joined = scored.join(own, [P.SEGMENT, "property_type"], "left").join(quantiles(off, [P.SEGMENT], "whole"), P.SEGMENT, "left")
    used = F.when(F.col("own.n") >= least, F.col("own")).otherwise(F.col("whole"))
    return joined.withColumn("used", used).select(
        "id", P.SEGMENT, "property_type", "predicted_price_usd", F.coalesce("used.n", F.lit(0)).cast("bigint").alias("n_calibration"),
        (F.col("predicted_price_usd") * F.col("used.low")).alias("low_usd"), (F.col("predicted_price_usd") * F.col("used.high")).alias("high_usd"))
