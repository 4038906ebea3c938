"""Service-metric operators over request events: counters, cumulative
latency histograms and their summary, as aggregates by label set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Histogram upper bounds in seconds and their labels, in order.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
LATENCY_LABELS = ("0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "+Inf")

LABELS = ("method", "route", "status_code")


def request_events(events: DataFrame, id_col: str = "event_id", dedup: bool = True) -> DataFrame:
    """One row per distinct event id (redelivered copies are equal rows), a
    missing route read as 'unknown'."""
    e = events.dropDuplicates([id_col]) if dedup else events
    return e.withColumn("route", F.coalesce(F.col("route"), F.lit("unknown")))


def request_counts(events: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Requests per label set, whether it is a server error, and its share of
    the requests with the same method and route."""
    c = events.groupBy(*labels).agg(F.count(F.lit(1)).alias("requests"))
    per_route = c.groupBy("method", "route").agg(F.sum("requests").alias("__route_requests"))
    share = F.col("requests") / F.col("__route_requests")
    return c.join(per_route, ["method", "route"]).select(
        *labels, F.col("requests").cast("bigint"), (F.col("status_code") >= 500).alias("is_error"),
        share.alias("share_of_route"))


def histogram_aggs(duration: str = "duration_s", bounds: Sequence[float] = LATENCY_BOUNDS) -> list:
    return ([F.count_if(F.col(duration) <= F.lit(b)).alias(f"__b{i}") for i, b in enumerate(bounds)]
            + [F.count(F.lit(1)).alias("duration_count"), F.sum(duration).alias("duration_sum")])


def bucket_array(bounds: Sequence[float] = LATENCY_BOUNDS):
    return F.array(*[F.col(f"__b{i}") for i in range(len(bounds))], F.col("duration_count")).cast("array<bigint>")


def latency_histogram(events: DataFrame, labels: Sequence[str] = LABELS, duration: str = "duration_s") -> DataFrame:
    """Cumulative duration buckets (<= bound, '+Inf' counts all) per label set,
    with the label set's duration sum and count on each of its rows."""
    g = events.groupBy(*labels).agg(*histogram_aggs(duration))
    rows = F.explode(F.arrays_zip(
        F.array(*[F.lit(x) for x in LATENCY_LABELS]).alias("le"), bucket_array().alias("bucket_count"))).alias("z")
    return g.select(*labels, "duration_sum", "duration_count", rows).select(
        *labels, F.col("z.le").alias("le"), F.col("z.bucket_count").cast("bigint").alias("bucket_count"),
        "duration_sum", F.col("duration_count").cast("bigint"))


def request_summary(counts: DataFrame, histogram: DataFrame) -> DataFrame:
    """'METHOD route (status)', requests and mean latency in ms (0 without a histogram)."""
    h = histogram.where(F.col("le") == "+Inf").select(*LABELS, "duration_sum", "duration_count")
    j = counts.join(h, list(LABELS), "left")
    avg_ms = F.coalesce(F.try_divide(F.col("duration_sum"), F.col("duration_count")) * 1000.0, F.lit(0.0))
    label = F.format_string("%s %s (%d)", F.col("method"), F.col("route"), F.col("status_code"))
    return j.select(label.alias("label"), F.col("requests").cast("bigint"), avg_ms.alias("avg_latency_ms"))


def minute_errors(events: DataFrame, ts: str = "ts") -> DataFrame:
    """Requests, server and client errors and error rate per (minute, route)."""
    g = events.groupBy(F.date_trunc("minute", F.col(ts)).alias("window_start"), "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 500).alias("server_errors"),
        F.count_if(F.col("status_code").between(400, 499)).alias("client_errors"))
    return g.select("window_start", "route", F.col("requests").cast("bigint"),
                    F.col("server_errors").cast("bigint"), F.col("client_errors").cast("bigint"),
                    (F.col("server_errors") / F.col("requests")).alias("error_rate"))


def latency_percentiles(events: DataFrame, ts: str = "ts", duration: str = "duration_s",
                        qs: Sequence[tuple[int, str]] = ((50, "p50_s"), (95, "p95_s"), (99, "p99_s"))) -> DataFrame:
    """Latency percentiles per hour and label set, read off the histogram.

    A percentile lies in the first bucket whose cumulative count reaches it, at
    a place in proportion to the counts around it.  Ranks are compared in whole
    numbers (hundredths of a request).  Past the last bound it is that bound."""
    g = events.groupBy(F.date_trunc("hour", ts).alias("hour"), *LABELS).agg(*histogram_aggs(duration))
    bounds, counts = (0.0, *LATENCY_BOUNDS), [F.lit(0), *(F.col(f"__b{i}") for i in range(len(LATENCY_BOUNDS)))]

    def percentile(q: int):
        rank, value = F.lit(q) * F.col("duration_count"), None
        for i in range(1, len(bounds)):
            inside = F.lit(bounds[i - 1]) + F.lit(bounds[i] - bounds[i - 1]) * F.try_divide(
                rank / 100 - counts[i - 1], counts[i] - counts[i - 1])
            reached = counts[i] * 100 >= rank
            value = F.when(reached, inside) if value is None else value.when(reached, inside)
        return value.otherwise(F.lit(bounds[-1]))

    return g.select("hour", *LABELS, F.col("duration_count").cast("bigint").alias("requests"),
                    *(percentile(q).alias(name) for q, name in qs))
