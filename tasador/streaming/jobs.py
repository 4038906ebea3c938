"""Building blocks of the streaming jobs: file streams, tables that grow by one
part per micro-batch, and a sink that passes every event on exactly once.

However late an event or a redelivered copy comes, it is treated alike: seen
ids are kept in a table by event date instead of in bounded stream state, and
each micro-batch is compared with the dates it touches only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.operators import monitoring as MO
from tasador.sources.tables import folder_names, is_committed


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source is a folder; a table stored as one file is read
    through a glob that matches only that file."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


class BatchTable:
    """A Parquet table that grows by one folder per micro-batch.

    A batch is stored once: storing it again after a restart changes nothing,
    and what a failed attempt left behind is never read.  Once ``FAN`` folders of
    equal span follow each other, they are written as one, so the number read
    grows with the logarithm of the number of batches, as does the number of
    times a row is written.  Merged folders are found by their names, which
    tell the batches in them; those they replace stay until the table's
    retention policy takes them."""

    FAN = 8

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def parts(self, before: int | None = None) -> list[tuple[int, int, str]]:
        """(first batch, last batch, folder) of the fewest folders that hold all
        batches, or all before a given one."""
        named = []
        for folder in folder_names(self.spark, self.path):
            first, last = folder.rsplit("/", 1)[1].split("-")[1:3] if "/batches-" in folder else [folder.rsplit("/batch-", 1)[1].split("-")[0]] * 2
            if before is None or int(last) < before:
                named.append((int(first), -int(last), folder))
        found, done = [], -1
        for first, last, folder in sorted(named):  # the widest folder from a batch on comes first
            if first > done and is_committed(self.spark, folder):
                found.append((first, -last, folder))
                done = -last
        return found

    def store(self, df: DataFrame, batch: int, partition_by: str | None = None) -> None:
        if any(first <= batch <= last for first, last, _ in self.parts()):
            return
        self._write(df, f"batch-{batch:012d}", partition_by)

    def _write(self, df: DataFrame, name: str, partition_by: str | None) -> None:
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.path}/{name}-{uuid.uuid4().hex[:8]}")

    def merge(self, schema: T.StructType, before: int, partition_by: str | None = None) -> None:
        """Write the last folders as one where enough of equal span follow each
        other.  Only batches before the running one are touched: they are
        finished and never replayed."""
        while True:
            parts = self.parts(before)
            tail = parts[-self.FAN:]
            if len(tail) < self.FAN or len({last - first for first, last, _ in tail}) > 1:
                return
            rows = self._rows(schema, tail)
            rows = rows.hint("rebalance", partition_by) if partition_by else rows.hint("rebalance")
            self._write(rows, f"batches-{tail[0][0]:012d}-{tail[-1][1]:012d}", partition_by)

    def read(self, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All batches, or those before a given one."""
        return self._rows(schema, self.parts(before))

    def _rows(self, schema: T.StructType, parts: list[tuple[int, int, str]]) -> DataFrame:
        """The rows of some folders, each with partitions of its own."""
        frames = [self.spark.read.schema(schema).parquet(folder).select(*schema.names) for _, _, folder in parts]
        return reduce(DataFrame.union, frames) if frames else self.spark.createDataFrame([], schema)


def once_per_event(state: str, key: str, ts: str, result: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that stores ``result`` of each micro-batch's new
    events in ``state``/result.

    Copies of an event are equal rows, so they share its date.  A replayed
    batch is compared with the batches before it, as it was the first time."""
    def sink(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        seen, stored = BatchTable(spark, f"{state}/seen"), BatchTable(spark, f"{state}/result")
        ids = T.StructType([batch.schema[key], T.StructField("event_date", T.DateType())])
        seen.merge(ids, number, partition_by="event_date")
        events = batch.dropDuplicates([key]).withColumn("event_date", F.to_date(ts)).persist()
        dates = [r[0] for r in events.select("event_date").distinct().collect()]
        known = seen.read(ids, before=number)
        new = events.join(known.where(F.col("event_date").isin(dates)).select(key), key, "left_anti")
        found = result(new.drop("event_date"))
        stored.merge(found.schema, number)
        stored.store(found, number)
        seen.store(new.select(key, "event_date"), number, partition_by="event_date")
        events.unpersist()

    return sink


def run_to_end(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Feed the sink with everything that is there and not consumed yet."""
    query = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def label_totals(events: DataFrame) -> DataFrame:
    """Counts and duration buckets per label set, which add up over batches."""
    events = events.withColumn("route", F.coalesce("route", F.lit("unknown")))
    return events.groupBy(*MO.LABELS).agg(*MO.histogram_aggs("duration_s"))


def minute_totals(events: DataFrame) -> DataFrame:
    """Requests and errors per event-time minute and route."""
    events = events.withColumn("route", F.coalesce("route", F.lit("unknown")))
    return MO.minute_errors(events).drop("error_rate")


def summed(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The parts of all batches as one row per key."""
    return parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in parts.columns if c not in keys))
