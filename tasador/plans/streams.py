"""Streaming jobs over the request tables.

Each job takes the table's folder as a stream source, runs until everything
present has been consumed (``availableNow``), and returns the result table.
Pass the same ``state`` folder again to resume: consumed files are not read
twice and the results are not double counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import monitoring as MO
from tasador.plans.serving import ServedModels, score_accepted
from tasador.session import run_folder
from tasador.sources.schemas import HTTP_REQUESTS, PREDICTION_LOG, PREDICTION_REQUESTS
from tasador.sources.tables import table_path
from tasador.streaming import jobs as J


def _state(spark: SparkSession, job: str, state: str | None) -> str:
    return state or run_folder(spark, job)


def run_request_metrics(spark: SparkSession, source: str, state: str) -> DataFrame:
    events = J.read_stream(spark, source, HTTP_REQUESTS)
    J.run_to_end(events, J.once_per_event(state, "event_id", "ts", J.label_totals), f"{state}/checkpoint")
    schema = J.label_totals(spark.createDataFrame([], HTTP_REQUESTS)).schema
    totals = J.summed(J.BatchTable(spark, f"{state}/result").read(schema), list(MO.LABELS))
    return totals.select(*MO.LABELS, F.col("duration_count").alias("requests"), "duration_sum", MO.bucket_array().alias("buckets"))


def stream_request_metrics(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running request counters and duration histogram over the event stream."""
    state = _state(spark, "stream_request_metrics", state)
    out = run_request_metrics(spark, table_path(data_dir, "http_requests"), state)
    return out.select("method", "route", "status_code", "requests", "duration_sum", "buckets")


def run_minute_errors(spark: SparkSession, source: str, state: str) -> DataFrame:
    events = J.read_stream(spark, source, HTTP_REQUESTS)
    J.run_to_end(events, J.once_per_event(state, "event_id", "ts", J.minute_totals), f"{state}/checkpoint")
    schema = J.minute_totals(spark.createDataFrame([], HTTP_REQUESTS)).schema
    totals = J.summed(J.BatchTable(spark, f"{state}/result").read(schema), ["window_start", "route"])
    return totals.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def throughput_error_rate(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Requests and error rate per event-time minute and route, late events
    counted in the minute they happened."""
    state = _state(spark, "throughput_error_rate", state)
    out = run_minute_errors(spark, table_path(data_dir, "http_requests"), state)
    return out.select("window_start", "route", "requests", "server_errors", "client_errors", "error_rate")


def run_scoring(spark: SparkSession, models: ServedModels, source: str, state: str) -> DataFrame:
    requests = J.read_stream(spark, source, PREDICTION_REQUESTS)
    sink = J.once_per_event(state, "request_id", "received_at", lambda new: score_accepted(new, models))
    J.run_to_end(requests, sink, f"{state}/checkpoint")
    return J.BatchTable(spark, f"{state}/result").read(PREDICTION_LOG)


def stream_score_requests(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Validate, score and log requests as they arrive; models fixed at start."""
    state = _state(spark, "stream_score_requests", state)
    models = ServedModels(spark, data_dir, frozen=True)
    return run_scoring(spark, models, table_path(data_dir, "prediction_requests"), state)
