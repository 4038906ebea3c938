"""Streaming jobs equal their batch versions, and a restart on the same
state neither loses nor double counts rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tasador.operators import monitoring as MO
from tasador.plans import serving as SV
from tasador.plans import streams as SM
from tasador.streaming import jobs as J


def _split_source(spark, data_dir, table, key, folder):
    """The table as a folder of two files in arrival (row) order: the first
    half now, the rest later."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    pos = df.coalesce(1).withColumn("__pos", F.monotonically_increasing_id())
    half = pos.count() // 2
    first = pos.where(F.col("__pos") < half).drop("__pos")
    rest = pos.where(F.col("__pos") >= half).drop("__pos")
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    return df, rest


def _add(folder, rest):
    rest.coalesce(1).write.parquet(os.path.join(folder, "part2"))


def _batch_metrics(df):
    e = MO.request_events(df)
    return MO.latency_histogram(e)


def test_request_metrics_stream_restarts_without_double_counting(spark, sf001, tmp_path):
    src = str(tmp_path / "events")
    state = str(tmp_path / "state")
    df, rest = _split_source(spark, sf001, "http_requests", "event_id", src)
    first = SM.run_request_metrics(spark, src + "/*/*.parquet", state)
    again = SM.run_request_metrics(spark, src + "/*/*.parquet", state)
    assert first.exceptAll(again).count() == 0
    _add(src, rest.union(rest.orderBy("event_id").limit(5)))
    final = SM.run_request_metrics(spark, src + "/*/*.parquet", state)
    want = MO.request_counts(MO.request_events(df)).select("method", "route", "status_code", "requests")
    got = final.select("method", "route", "status_code", "requests")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    hist = {(r["method"], r["route"], r["status_code"], r["le"]): r["bucket_count"] for r in _batch_metrics(df).collect()}
    for r in final.collect():
        for le, n in zip(MO.LATENCY_LABELS, r["buckets"]):
            assert hist[(r["method"], r["route"], r["status_code"], le)] == n


def test_minute_errors_stream_equals_batch(spark, sf001, tmp_path):
    src = str(tmp_path / "events")
    state = str(tmp_path / "state")
    df, rest = _split_source(spark, sf001, "http_requests", "event_id", src)
    SM.run_minute_errors(spark, src + "/*/*.parquet", state)
    _add(src, rest)
    final = SM.run_minute_errors(spark, src + "/*/*.parquet", state).select(
        "window_start", "route", "requests", "server_errors", "client_errors", "error_rate")
    want = MO.minute_errors(MO.request_events(df))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, want.collect()))


def test_stream_scoring_equals_batch_and_restarts(spark, sf001, tmp_path):
    src = str(tmp_path / "requests")
    state = str(tmp_path / "state")
    _, rest = _split_source(spark, sf001, "prediction_requests", "request_id", src)
    models = SV.ServedModels(spark, sf001, frozen=True)
    SM.run_scoring(spark, models, src + "/*/*.parquet", state)
    _add(src, rest)
    SM.run_scoring(spark, models, src + "/*/*.parquet", state)
    out = SM.run_scoring(spark, models, src + "/*/*.parquet", state)
    batch = SV.score_requests(spark, sf001)
    cols = [c for c in batch.columns if c != "latency_ms"]
    assert out.count() == out.select("id").distinct().count() == batch.count()
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_events_of_any_lateness_count_once(spark, sf001, tmp_path):
    """The newer half comes first; after a restart the older half follows,
    with copies of rows from both, one of them exactly three hours late."""
    models = SV.ServedModels(spark, sf001, frozen=True)
    for table, key, ts, run, batch in (
            ("http_requests", "event_id", "ts", SM.run_minute_errors, lambda df: MO.minute_errors(MO.request_events(df))),
            ("http_requests", "event_id", "ts", SM.run_request_metrics,
             lambda df: J.label_totals(MO.request_events(df)).select(*MO.LABELS, "duration_count")),
            ("prediction_requests", "request_id", "received_at", lambda s, src, st: SM.run_scoring(s, models, src, st),
             lambda df: SV.score_accepted(df.dropDuplicates(["request_id"]), models))):
        src, state = (str(tmp_path / f"{run.__name__}-{table}-{x}") for x in ("source", "state"))
        df = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
        newest = df.agg(F.max(ts)).first()[0]
        late = df.orderBy(key).limit(1).withColumn(key, F.lit(-1).cast("long")).withColumn(
            ts, (F.lit(newest) - F.expr("interval 3 hours")).cast("timestamp_ntz"))
        middle = df.orderBy(ts).limit(df.count() // 2).agg(F.max(ts)).first()[0]
        df.where(F.col(ts) > F.lit(middle)).write.parquet(f"{src}/part1")
        run(spark, f"{src}/*/*.parquet", state)
        df.where(F.col(ts) <= F.lit(middle)).union(late).union(df.orderBy(F.desc(ts)).limit(50)).write.parquet(f"{src}/part2")
        got, want = run(spark, f"{src}/*/*.parquet", state), batch(df.union(late))
        columns = [c for c in ("id", "window_start", *MO.LABELS, "requests", "server_errors", "surface") if c in got.columns]
        want = want.withColumnRenamed("duration_count", "requests").select(*columns)
        assert sorted(map(repr, got.select(*columns).collect())) == sorted(map(repr, want.collect()))


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    state = str(tmp_path)
    rows = spark.createDataFrame([(1, "2020-01-01"), (2, "2020-01-02")], "k long, t string")
    sink = J.once_per_event(state, "k", "t", lambda new: new)
    for batch, number in ((rows, 0), (rows, 0), (rows.union(rows.select(F.lit(3), "t")), 1), (rows.union(rows.select(F.lit(3), "t")), 1)):
        sink(batch, number)
    assert sorted(r.k for r in J.BatchTable(spark, f"{state}/result").read(rows.schema).collect()) == [1, 2, 3]


def test_many_batches_with_several_dates_each(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(J.BatchTable, "FAN", 2)
    sink = J.once_per_event(str(tmp_path), "k", "t", lambda new: new)
    for number in range(6):
        rows = [(k, f"2020-01-{1 + k % 3:02d}") for k in range(3 * number + 3)]
        sink(spark.createDataFrame(rows, "k long, t string"), number)
    got = J.BatchTable(spark, f"{tmp_path}/result").read(spark.createDataFrame([], "k long, t string").schema)
    assert sorted(r.k for r in got.collect()) == list(range(18))


def test_old_batches_are_merged_and_lost_merges_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(J.BatchTable, "FAN", 3)
    table = J.BatchTable(spark, str(tmp_path / "t"))
    schema = spark.createDataFrame([], "n int, day string").schema
    real, failures = J.BatchTable._write, []

    def write(self, df, name, partition_by):
        real(self, df, name, partition_by)
        if name.startswith("batches") and len(failures) < 3:  # the first merges are cut off before they finish
            failures.append(name)
            folder = next(p for p in (tmp_path / "t").iterdir() if p.name.startswith(name))
            (folder / "_SUCCESS").rename(folder / "_LATE")
            raise OSError("lost")

    monkeypatch.setattr(J.BatchTable, "_write", write)
    widest = 0
    for batch in range(30):
        for _ in range(2):  # every batch is replayed once
            try:
                table.merge(schema, batch, "day")
            except OSError:
                pass
            table.store(spark.createDataFrame([(batch, str(batch % 2))], schema), batch, "day")
        assert sorted(r.n for r in table.read(schema).collect()) == list(range(batch + 1))
        assert sorted(r.n for r in table.read(schema, before=batch).collect()) == list(range(batch))
        widest = max(widest, len(table.parts()))
    assert len(failures) == 3 and widest <= 9
