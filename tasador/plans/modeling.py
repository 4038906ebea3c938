"""Model jobs: formula-prediction metrics, per-segment boosted-tree training,
export to node tables, persistence, variant comparison, grid search,
cross-validation, out-of-time evaluation and feature ablation.

Each fit is a distributed MLlib job; independent fits (configs, folds,
seeds) are submitted from a small thread pool so Spark runs them side by
side.  The modelling frame is checkpointed first, so the cleaning chain runs
once per job however many models read it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tasador.operators import evaluation as EV
from tasador.operators import features as FE
from tasador.operators import splits as SP
from tasador.operators import training as TN
from tasador.plans import preset as P
from tasador.plans.cleaning import merge_new_listings
from tasador.plans.features import feature_rows, fold_safe, out_of_time
from tasador.plans.serving import ServedModels, append_to_log, current_release, distinct_requests, score_accepted
from tasador.plans.store import materialize as materialize_features
from tasador.session import materialize, run_folder
from tasador.sources.schemas import RUN_METRICS
from tasador.sources.tables import commit_folder, path_exists, read_table, table_path

FIT_THREADS = 8

# Settings of the registered models.
DEFAULT_PARAMS = TN.TreeParams(max_depth=2, min_child_weight=20)
BASE_SPEC = TN.ModelSpec()
WITH_AVG = replace(BASE_SPEC, numeric=("surface", "district_avg_price_per_m2"),
                   order=("district", "surface", "property_type", "district_avg_price_per_m2"))


def _parallel(fn, items, threads: int = FIT_THREADS):
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ----- formula prediction (no trainer) ------------------------------------------------

def _fold_safe_rows(clean: DataFrame) -> DataFrame:
    """Out-of-time train and test rows with the fold-safe encoded price."""
    s = out_of_time(P.unit_price(clean))
    tr, te = fold_safe(s.where(F.col("split") == "train"), s.where(F.col("split") == "test"))
    return tr.unionByName(te)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the formula prediction surface x encoded price on the holdout month."""
    return formula_metrics(P.clean(spark, data_dir))


def formula_metrics(clean: DataFrame) -> DataFrame:
    rows = _fold_safe_rows(clean).where(F.col("split") == "test").withColumn(
        "yhat", F.col("surface") * F.col("encoded"))
    scored = rows.where(F.col("yhat").isNotNull())
    skipped = rows.groupBy(P.SEGMENT).agg(F.count_if(F.col("yhat").isNull()).alias("n_skipped"))
    m = EV.regression_metrics(scored, [P.SEGMENT], "price_usd", "yhat")
    return skipped.join(m, P.SEGMENT, "left").select(
        P.SEGMENT, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("n_skipped").cast("bigint"),
        "r2", "rmse", "mae", "mape_pct")


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of predicting the segment's train mean on the holdout month."""
    clean = P.clean(spark, data_dir)
    s = out_of_time(clean)
    # one row per segment, written so that Spark joins it without a shuffle on the segment
    means = materialize(s.where(F.col("split") == "train").groupBy(P.SEGMENT).agg(F.avg("price_usd").alias("train_mean")), "train_means")
    test = s.where(F.col("split") == "test").join(means, P.SEGMENT, "inner")
    m = EV.regression_metrics(test.withColumn("yhat", F.col("train_mean")), [P.SEGMENT], "price_usd", "yhat")
    m = m.join(means, P.SEGMENT)
    f = formula_metrics(clean).select(
        P.SEGMENT, F.col("mape_pct").alias("__f_mape"), F.col("r2").alias("__f_r2"))
    j = m.join(f, P.SEGMENT, "left")
    ratio = F.when(F.col("__f_mape") != 0, F.col("mape_pct") / F.col("__f_mape"))
    return j.select(P.SEGMENT, F.col("n").alias("n_test"), "train_mean", "r2", "rmse", "mae", "mape_pct",
                    ratio.alias("mape_ratio"), F.coalesce(F.col("__f_r2") > F.col("r2"), F.lit(False)).alias("beats_naive"))


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-minus-test R2 and test-minus-train MAPE of the formula prediction."""
    rows = _fold_safe_rows(P.clean(spark, data_dir)).withColumn("yhat", F.col("surface") * F.col("encoded")).where(
        F.col("yhat").isNotNull())
    m = EV.regression_metrics(rows, [P.SEGMENT, "split"], "price_usd", "yhat")
    g = m.groupBy(P.SEGMENT).agg(
        F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("r2_train"),
        F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("r2_test"),
        F.max(F.when(F.col("split") == "train", F.col("mape_pct"))).alias("mape_train"),
        F.max(F.when(F.col("split") == "test", F.col("mape_pct"))).alias("mape_test"))
    g = g.where(F.col("r2_train").isNotNull() & F.col("r2_test").isNotNull())
    return g.select(P.SEGMENT, "r2_train", "r2_test", (F.col("r2_train") - F.col("r2_test")).alias("r2_gap"),
                    "mape_train", "mape_test", (F.col("mape_test") - F.col("mape_train")).alias("mape_gap_pts"))


# ----- trained models -------------------------------------------------------------------

def modelling_rows(spark: SparkSession, data_dir: str, seed: int = P.SPLIT_SEED) -> DataFrame:
    """Training-frame rows of the modelled segments with their 80/20 split, checkpointed."""
    from tasador.plans.store import training_rows
    rows = training_rows(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    return materialize(SP.train_test_split(rows, P.SEGMENT, "id", 0.2, seed))


def _score_split(model: TN.SegmentModel, rows: DataFrame) -> DataFrame:
    return model.predict(rows.where(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0)))


def _segment_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    return EV.regression_metrics(scored, by, "price_usd", "yhat")


def _fit_segments(rows: DataFrame, spec=BASE_SPEC, params=DEFAULT_PARAMS, split_col="split",
                  train_value="train"):
    def fit(seg):
        train = rows.where((F.col(P.SEGMENT) == seg) & (F.col(split_col) == train_value))
        return seg, TN.fit_segment_model(train, spec, params)
    return dict(_parallel(fit, list(P.SEGMENTS)))


def _next_versions(spark: SparkSession, data_dir: str, registry: str | None = None) -> dict[str, str]:
    """One more than the greatest version of each model, in the stored table
    and in the registry that is written to."""
    versions = read_table(spark, data_dir, "model_versions").select("model_name", "version")
    own = f"{registry}/model_versions"
    if registry and path_exists(spark, own):
        versions = versions.union(spark.read.parquet(own).select("model_name", "version"))
    top = {r["model_name"]: r["v"] for r in versions.groupBy("model_name").agg(
        F.max(F.col("version").try_cast(T.LongType())).alias("v")).collect()}
    return {name: str(int(top.get(name) or 0) + 1) for name in P.MODEL_NAMES.values()}


def _train_and_score(spark: SparkSession, data_dir: str):
    rows = modelling_rows(spark, data_dir)
    models = _fit_segments(rows)
    scored = _union([_score_split(models[s], rows.where(F.col(P.SEGMENT) == s)) for s in P.SEGMENTS])
    return rows, models, scored


def _run_metrics(rows: DataFrame, scored: DataFrame) -> DataFrame:
    """The eight run metrics per segment, plus n_train and n_test."""
    m = _segment_metrics(scored, [P.SEGMENT, "split"])
    train_mean = rows.where(F.col("split") == "train").groupBy(P.SEGMENT).agg(F.avg("price_usd").alias("__m"))
    naive = scored.where(F.col("split") == "test").join(train_mean, P.SEGMENT).withColumn("__naive", F.col("__m"))
    nm = EV.regression_metrics(naive, [P.SEGMENT], "price_usd", "__naive").select(
        P.SEGMENT, F.col("mape_pct").alias("naive_mean_mape_pct"))
    sizes = rows.groupBy(P.SEGMENT).agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                        F.count_if(F.col("split") == "test").alias("n_test"))
    piv = m.groupBy(P.SEGMENT).agg(
        *[F.max(F.when(F.col("split") == s, F.col(c))).alias(f"{s}_{c}")
          for s in ("train", "test") for c in ("r2", "rmse", "mae", "mape_pct")])
    return sizes.join(piv, P.SEGMENT).join(nm, P.SEGMENT, "left").select(
        P.SEGMENT, F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
        F.col("train_r2"), F.col("train_mape_pct"), F.col("test_r2"), F.col("test_rmse"), F.col("test_mae"),
        F.col("test_mape_pct"), "naive_mean_mape_pct", (F.col("train_r2") - F.col("test_r2")).alias("r2_gap"))


def register(spark: SparkSession, models: dict[str, TN.SegmentModel], metrics: DataFrame, versions: dict[str, str],
             registry: str) -> DataFrame:
    """Save each model with its vocabulary, log its run, and register it as a
    new version.  Returns the metrics by model and version."""
    name, version = (F.create_map(*[F.lit(x) for s, n in P.MODEL_NAMES.items() for x in (s, of(n))]) for of in (str, versions.get))
    out = materialize(metrics.select(F.try_element_at(name, F.col(P.SEGMENT)).alias("model_name"),
                                     F.try_element_at(version, F.col(P.SEGMENT)).alias("version"),
                                     *[c for c in metrics.columns if c != P.SEGMENT]))
    for seg, model in models.items():
        n = P.MODEL_NAMES[seg]
        TN.save_segment_model(model, f"{registry}/models/{n}/{versions[n]}", n, versions[n])
    runs = log_runs(out, registry)
    (out.select("model_name", "version").join(runs.select("model_name", "run_id", "ended_at"), "model_name")
     .select("model_name", "version", "run_id", F.col("ended_at").alias("created_at"), F.lit("READY").alias("status"))
     .write.mode("append").parquet(f"{registry}/model_versions"))
    return out


def log_runs(metrics: DataFrame, registry: str) -> DataFrame:
    """Append one finished run per model to the registry's runs and return them."""
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    run_ids = F.create_map(*[F.lit(x) for n in P.MODEL_NAMES.values() for x in (n, uuid.uuid4().hex)])
    runs = metrics.select(
        F.try_element_at(run_ids, F.col("model_name")).alias("run_id"), F.lit("listing-price").alias("experiment"), "model_name",
        now.alias("started_at"), now.alias("ended_at"), F.lit("FINISHED").alias("status"),
        F.lit(DEFAULT_PARAMS.to_json()).alias("params"), *RUN_METRICS)
    runs.write.mode("append").parquet(f"{registry}/model_runs")
    return runs


def train_segment_models(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Train one model per segment, evaluate on the held-out 20%, and register
    model, vocabulary, run metrics and a new version."""
    registry = registry or run_folder(spark, "registry")
    rows, models, scored = _train_and_score(spark, data_dir)
    return register(spark, models, _run_metrics(rows, scored), _next_versions(spark, data_dir, registry), registry)


def publish_models(spark: SparkSession, models: dict[str, TN.SegmentModel], versions: dict[str, str], test: DataFrame, served: str,
                   tol: float = 1e-3, keep: DataFrame | None = None, keep_vocab: DataFrame | None = None) -> DataFrame:
    """Publish models as node and vocabulary tables in a new release below
    ``served``, which ``serving.current_release`` finds once it is complete.

    Before that, ``test`` rows are scored from the tables alone.  Where they
    disagree with the trainer (on the log scale), or anything else fails, the
    old release stays in use.  ``keep`` and ``keep_vocab`` are tables of other
    models to serve on.  Returns one row per model: how well both agree."""
    release = f"{served}/release-{time.time_ns():020d}"
    nodes, vocab, results = [], [], []
    for seg, model in models.items():
        name, version = P.MODEL_NAMES[seg], versions[P.MODEL_NAMES[seg]]
        nodes.append(TN.export_nodes(spark, model, f"{release}/trainer/{name}", name, version))
        vocab.append(model.vocab.select(F.lit(name).alias("model_name"), F.lit(version).alias("version"), "column_name", "value", "code"))
    nodes, vocab = _union(nodes + ([keep] if keep else [])), _union(vocab + ([keep_vocab] if keep_vocab else []))
    nodes.coalesce(1).write.parquet(table_path(release, "served_trees"))
    vocab.coalesce(1).write.parquet(table_path(release, "served_vocab"))
    published = ServedModels(spark, release)
    for seg, model in models.items():
        name = P.MODEL_NAMES[seg]
        trained = F.col("trained")
        diff = F.abs(F.col("log_prediction") - trained)
        r = published.score(model.predict(test.where(F.col(P.SEGMENT) == seg)).withColumnRenamed("log_prediction", "trained")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.max(diff).alias("max_abs_diff"),
            F.coalesce(F.bool_and(F.coalesce(diff <= tol + tol * F.abs(trained), F.lit(False))), F.lit(True)).alias("within_tol")).first()
        if not r["within_tol"]:
            raise RuntimeError(f"node table of {name} {versions[name]} differs from the trainer by {r['max_abs_diff']}")
        results.append((name, versions[name], r["n_rows"], r["max_abs_diff"], r["within_tol"]))
    commit_folder(spark, release)
    return spark.createDataFrame(results, "model_name string, version string, n_rows bigint, max_abs_diff double, within_tol boolean")


def export_portable_models(spark: SparkSession, data_dir: str, out: str | None = None, tol: float = 1e-3) -> DataFrame:
    """Publish each trained model as node and vocabulary tables that serving
    reads, checked against the trainer on the test rows."""
    rows, models, _ = _train_and_score(spark, data_dir)
    test = rows.where((F.col("split") == "test") & (F.col("price_usd") > 0))
    return publish_models(spark, models, _next_versions(spark, data_dir), test, out or run_folder(spark, "served_models"), tol)


def retrain_and_serve(spark: SparkSession, data_dir: str, registry: str | None = None, served: str | None = None,
                      log_table: str | None = None) -> DataFrame:
    """Train and register both models, publish them, and score the accepted
    requests with what was published.  Returns the rows added to the log."""
    registry, served = registry or run_folder(spark, "registry"), served or run_folder(spark, "served_models")
    rows, models, scored = _train_and_score(spark, data_dir)
    versions = _next_versions(spark, data_dir, registry)
    register(spark, models, _run_metrics(rows, scored), versions, registry)
    publish_models(spark, models, versions, rows.where((F.col("split") == "test") & (F.col("price_usd") > 0)), served)
    requests = score_accepted(distinct_requests(spark, data_dir), ServedModels(spark, current_release(spark, served)))
    return append_to_log(requests, log_table or f"{run_folder(spark, 'prediction_log')}/prediction_log")


BATCH_START, TEST_START = dt.date(2020, 6, 1), dt.date(2020, 6, 16)


def retrain_on_new_listings(spark: SparkSession, data_dir: str, table: str | None = None, registry: str | None = None,
                            served: str | None = None, online: str | None = None) -> DataFrame:
    """Merge the newest listings, train a candidate per segment on all but the
    test days, and publish it only where it beats the served model on them.

    The merged table, the online features, the registry's runs and versions,
    and the served release are updated where they are stored.  A release has
    the promoted models and, for the other segments, those served before."""
    registry, served = registry or run_folder(spark, "registry"), served or run_folder(spark, "served_models")
    merged = merge_new_listings(spark, data_dir, BATCH_START, table)
    materialize_features(materialize(feature_rows(merged), "feature_table"), online or f"{run_folder(spark, 'online')}/online_features")
    rows = merged.where(F.col(P.SEGMENT).isin(*P.SEGMENTS) & (F.col("price_usd") > 0)).select(
        "id", P.SEGMENT, F.col(P.DISTRICT).alias("district"), "surface", "property_type", "price_usd",
        F.when(F.col("created_on") >= F.lit(TEST_START), "test").otherwise("train").alias("split"))
    rows = materialize(rows, "candidate_rows")
    counts = {(r[0], r[1]): r["count"] for r in rows.groupBy(P.SEGMENT, "split").count().collect()}
    trained = [s for s in P.SEGMENTS if counts.get((s, "train"))]
    models = dict(_parallel(lambda s: (s, TN.fit_segment_model(
        rows.where((F.col(P.SEGMENT) == s) & (F.col("split") == "train")), BASE_SPEC, DEFAULT_PARAMS)), trained))
    live = ServedModels(spark, current_release(spark, served) or data_dir)
    mape = lambda df, y: {r[P.SEGMENT]: r["mape_pct"] for r in EV.regression_metrics(df, [P.SEGMENT], "price_usd", y).collect()}
    old = mape(live.score(rows.where("split = 'test'")).where("predicted_price_usd is not null"), "predicted_price_usd")
    scored = materialize(_union([models[s].predict(rows.where(F.col(P.SEGMENT) == s)).select(
        P.SEGMENT, "split", "price_usd", "yhat") for s in trained]), "candidate_scores") if trained else None
    new = mape(scored.where("split = 'test'"), "yhat") if trained else {}
    better = [s for s in trained if None not in (old.get(s), new.get(s)) and new[s] < old[s]]
    current = {r["model_name"]: r["version"] for r in live.latest.collect()}
    versions = _next_versions(spark, data_dir, registry)
    if trained:
        metrics = materialize(_run_metrics(rows, scored), "candidate_metrics")
        won = F.col(P.SEGMENT).isin(*better)
        register(spark, {s: models[s] for s in better}, metrics.where(won), versions, registry)
        names = F.create_map(*[F.lit(x) for pair in P.MODEL_NAMES.items() for x in pair])
        log_runs(metrics.where(~won).withColumn("model_name", F.try_element_at(names, F.col(P.SEGMENT))), registry)
    if better:
        others = ~F.col("model_name").isin(*(P.MODEL_NAMES[s] for s in better))
        tables = [live.trees.where(others), live.vocab.where(others)]
        publish_models(spark, {s: models[s] for s in better}, versions, rows.where("split = 'test'"), served, keep=tables[0], keep_vocab=tables[1])
    result = [(s, counts[s, "train"], counts.get((s, "test"), 0), current.get(P.MODEL_NAMES[s]), old.get(s), new.get(s), s in better,
               (versions if s in better else current).get(P.MODEL_NAMES[s])) for s in trained]
    return spark.createDataFrame(result, f"{P.SEGMENT} string, n_train bigint, n_test bigint, served_version string, served_mape_pct double, "
                                         "candidate_mape_pct double, promoted boolean, live_version string")


def model_save_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Save each model with vocabulary and version, reload it by segment and
    compare its predictions and vocabulary with the original."""
    out = out or run_folder(spark, "saved_models")
    rows, models, scored = _train_and_score(spark, data_dir)
    versions = _next_versions(spark, data_dir)
    results = []
    for seg, model in models.items():
        mname, ver = P.MODEL_NAMES[seg], versions[P.MODEL_NAMES[seg]]
        path = f"{out}/{seg}"
        TN.save_segment_model(model, path, mname, ver)
        loaded, lname, lver = TN.load_segment_model(spark, path)
        test = rows.where((F.col(P.SEGMENT) == seg) & (F.col("split") == "test"))
        a = model.predict(test).select("id", F.col("log_prediction").alias("__a"))
        b = loaded.predict(test).select("id", F.col("log_prediction").alias("__b"))
        d = a.join(b, "id").agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("__a") - F.col("__b"))).alias("m")).first()
        va = model.vocab.select("column_name", "value", "code")
        vb = loaded.vocab.select("column_name", "value", "code")
        same = va.exceptAll(vb).count() == 0 and vb.exceptAll(va).count() == 0
        results.append((lname, lver, int(d["n"]), float(d["m"] or 0.0), bool(same)))
    return spark.createDataFrame(results, "model_name string, version string, n_rows bigint, "
                                          "max_abs_diff double, same_vocabulary boolean")


def _metrics_rows(scored: DataFrame, by: list[str]) -> DataFrame:
    return _segment_metrics(scored, by)


def compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native vs one-hot, per-segment vs unified, log vs raw target, one split."""
    rows = modelling_rows(spark, data_dir)
    domains = FE.category_domains(rows, {"district": "district", "property_type": "property_type",
                                         "operation_type": P.SEGMENT})
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    jobs = []
    for enc in ("native", "one_hot"):
        for log_target in (True, False):
            for seg in P.SEGMENTS:
                jobs.append((enc, "per_segment", log_target, seg))
            jobs.append((enc, "unified", log_target, None))

    def fit(job):
        enc, scope, log_target, seg = job
        spec = replace(WITH_AVG, encoding=enc, log_target=log_target)
        if scope == "unified":
            spec = replace(spec, categorical=spec.categorical + (P.SEGMENT,), order=spec.order + (P.SEGMENT,))
            tr, te = train, test
        else:
            tr, te = train.where(F.col(P.SEGMENT) == seg), test.where(F.col(P.SEGMENT) == seg)
        model = TN.fit_segment_model(tr, spec, DEFAULT_PARAMS, domains)
        s = model.predict(te.where(F.col("price_usd") > 0))
        return s.select(F.lit(enc).alias("encoding"), F.lit(scope).alias("scope"),
                        F.lit("log" if log_target else "raw").alias("target"), P.SEGMENT, "price_usd", "yhat")

    scored = _union(_parallel(fit, jobs))
    m = _metrics_rows(scored, ["encoding", "scope", "target", P.SEGMENT])
    return m.select("encoding", "scope", "target", P.SEGMENT, F.col("n").alias("n_test"),
                    F.col("r2").alias("test_r2"), F.col("mape_pct").alias("test_mape_pct"), F.col("mae").alias("test_mae"))


GRID_DEPTHS = (2, 3, 4, 6)
GRID_CHILD_WEIGHTS = (1, 3, 5, 10)
GRID_SUBSAMPLES = (0.7, 1.0)


def holdout_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank depth x child weight x subsample per segment by validation MAPE (60/20/20 split)."""
    from tasador.plans.store import training_rows
    rows = training_rows(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
    rows = materialize(SP.three_way_split(rows, P.SEGMENT, "id", 0.4, 0.5, P.SPLIT_SEED))
    frames = list(product(P.SEGMENTS, GRID_SUBSAMPLES))

    def prepare(frame):
        own = rows.where(F.col(P.SEGMENT) == frame[0])
        return TN.prepare_split(own.where("split = 'train'"), own.where("split = 'validation'"), BASE_SPEC, frame[1])

    splits = dict(zip(frames, _parallel(prepare, frames)))
    configs = list(product(P.SEGMENTS, GRID_DEPTHS, GRID_CHILD_WEIGHTS, GRID_SUBSAMPLES))

    def evaluate(config):
        seg, depth, weight, subsample = config
        m = splits[seg, subsample].evaluate(replace(DEFAULT_PARAMS, max_depth=depth, min_child_weight=weight, subsample=subsample))
        return seg, depth, weight, float(subsample), m["r2"], m["mape_pct"]

    m = spark.createDataFrame(_parallel(evaluate, configs), f"{P.SEGMENT} string, max_depth int, min_child_weight int, "
                              "subsample double, r2 double, mape_pct double")
    w = Window.partitionBy(P.SEGMENT).orderBy(F.asc("mape_pct"), F.asc("max_depth"), F.desc("min_child_weight"),
                                              F.desc("subsample"))
    ranked = m.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(P.SEGMENT, F.col("max_depth").cast("int"), F.col("min_child_weight").cast("int"),
                         F.col("subsample").cast("double"), F.col("mape_pct").alias("val_mape_pct"),
                         F.col("r2").alias("val_r2"), "rank", (F.col("rank") <= 3).alias("top3"))


CV_CONFIGS = ((6, 1), (5, 3), (3, 10), (2, 10), (2, 20), (1, 10))


def _fold_encode(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold-safe district price per m2 on training-frame rows (leave-one-out on
    train, lookup fitted on train for test)."""
    def prep(df):
        return df.withColumn("x", F.try_divide(F.col("price_usd"), F.col("surface"))).withColumn(P.DISTRICT, F.col("district"))
    tr, te = fold_safe(prep(train), prep(test), out="district_avg_price_per_m2")
    return tr.drop("x", P.DISTRICT), te.drop("x", P.DISTRICT)


def _prepared(train: DataFrame, test: DataFrame, with_avg: bool) -> TN.PreparedSplit:
    """Both sides encoded once, with the fold-safe district price if asked for."""
    if with_avg:
        return TN.prepare_split(*_fold_encode(train, test), WITH_AVG)
    return TN.prepare_split(train, test, BASE_SPEC)


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold CV per config and segment, refitting the encoder in each fold."""
    from tasador.plans.store import training_rows
    rows = training_rows(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS)).drop("district_avg_price_per_m2")
    rows = materialize(SP.kfold_assign(rows, P.SEGMENT, "id", k, P.SPLIT_SEED))
    frames = list(product(P.SEGMENTS, range(k), (True, False)))

    def prepare(frame):
        seg, fold, avg = frame
        own = rows.where(F.col(P.SEGMENT) == seg)
        return _prepared(own.where(F.col("fold") != fold), own.where(F.col("fold") == fold), avg)

    splits = dict(zip(frames, _parallel(prepare, frames)))

    def evaluate(job):
        frame, (depth, weight) = job
        m = splits[frame].evaluate(replace(DEFAULT_PARAMS, max_depth=depth, min_child_weight=weight))
        return *frame, depth, weight, m["r2"], m["mape_pct"]

    m = spark.createDataFrame(_parallel(evaluate, list(product(frames, CV_CONFIGS))), f"{P.SEGMENT} string, fold int, with_avg boolean, "
                              "max_depth int, min_child_weight int, r2 double, mape_pct double")
    g = m.groupBy(P.SEGMENT, "max_depth", "min_child_weight", "with_avg").agg(
        F.sort_array(F.collect_list(F.struct("fold", "r2"))).alias("__f"),
        F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"), F.avg("mape_pct").alias("mape_mean"))
    return g.select(P.SEGMENT, F.col("max_depth").cast("int"), F.col("min_child_weight").cast("int"), "with_avg",
                    F.transform("__f", lambda s: s["r2"]).alias("r2_by_fold"), "r2_mean", "r2_std", "mape_mean")


OOT_PARAMS = replace(DEFAULT_PARAMS, max_depth=5, min_child_weight=3)


def out_of_time_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoder and model fitted before the holdout month, scored on it."""
    s = out_of_time(P.unit_price(P.clean(spark, data_dir)))
    tr, te = fold_safe(s.where(F.col("split") == "train"), s.where(F.col("split") == "test"),
                       out="district_avg_price_per_m2")
    cols = ["id", P.SEGMENT, F.col(P.DISTRICT).alias("district"), "surface", "property_type",
            "district_avg_price_per_m2", "price_usd"]
    rows = materialize(tr.select(*cols, F.lit("train").alias("split")).unionByName(
        te.select(*cols, F.lit("test").alias("split"))).where(F.col(P.SEGMENT).isin(*P.SEGMENTS)))
    models = _fit_segments(rows, WITH_AVG, OOT_PARAMS)
    sizes = rows.groupBy(P.SEGMENT).agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                        F.count_if(F.col("split") == "test").alias("n_test"))
    scored = _union([_score_split(models[sg], rows.where((F.col(P.SEGMENT) == sg) & (F.col("split") == "test")))
                     for sg in P.SEGMENTS])
    m = _metrics_rows(scored, [P.SEGMENT])
    return sizes.join(m, P.SEGMENT, "left").select(
        P.SEGMENT, F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"),
        F.col("r2").alias("test_r2"), F.col("mape_pct").alias("test_mape_pct"), F.col("mae").alias("test_mae"))


ABLATION_SEEDS = (42, 1, 2, 3, 4)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test R2 with and without the fold-safe encoded price, same splits, five seeds."""
    from tasador.plans.store import training_rows
    base = materialize(training_rows(spark, data_dir).where(F.col(P.SEGMENT).isin(*P.SEGMENTS))
                       .drop("district_avg_price_per_m2"))
    splits = {seed: SP.train_test_split(base, P.SEGMENT, "id", 0.2, seed) for seed in ABLATION_SEEDS}
    jobs = list(product(P.SEGMENTS, ABLATION_SEEDS, (True, False)))

    def evaluate(job):
        seg, seed, avg = job
        own = splits[seed].where(F.col(P.SEGMENT) == seg)
        m = _prepared(own.where(F.col("split") == "train"), own.where(F.col("split") == "test"), avg).evaluate(DEFAULT_PARAMS)
        return *job, m["n"], m["r2"]

    m = spark.createDataFrame(_parallel(evaluate, jobs), f"{P.SEGMENT} string, seed int, with_avg boolean, n long, r2 double")
    g = m.groupBy(P.SEGMENT, "seed").agg(
        F.max(F.when(~F.col("with_avg"), F.col("n"))).alias("n_test"),
        F.max(F.when(F.col("with_avg"), F.col("r2"))).alias("r2_with"),
        F.max(F.when(~F.col("with_avg"), F.col("r2"))).alias("r2_without"))
    return g.select(P.SEGMENT, F.col("seed").cast("int"), F.col("n_test").cast("bigint"), "r2_with", "r2_without",
                    (F.col("r2_with") - F.col("r2_without")).alias("delta"))
