"""Feature retrieval: feature views, point-in-time (as-of) joins, online
snapshots, bulk lookups and retrieval reconciliation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


@dataclass(frozen=True)
class FeatureView:
    """A named, typed projection of a source keyed by an entity with an event time.

    ``ttl`` of ``None`` (or zero) means feature rows never expire.
    """

    name: str
    entity: str
    event_time: str
    features: dict[str, T.DataType] = field(default_factory=dict)
    ttl: dt.timedelta | None = None

    def select(self, source: DataFrame) -> DataFrame:
        """Only the declared fields, cast to their declared types."""
        return source.select(
            F.col(self.entity), F.col(self.event_time),
            *[F.col(n).cast(t).alias(n) for n, t in self.features.items()])

    def refs(self) -> list[str]:
        return [f"{self.name}:{n}" for n in self.features]


def _day_bucket(t, days: int):
    return F.floor(F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")) / F.lit(days)).cast("long")


def point_in_time_join(entities: DataFrame, features: DataFrame, key: str, entity_time: str,
                       feature_time: str, feature_cols: Sequence[str], ttl: dt.timedelta | None = None,
                       tiebreak: Sequence[str] = (), bucket_days: int | None = 1) -> DataFrame:
    """For each entity row, the feature row with the same key and the greatest
    time <= the entity's time, taken whole; entity columns pass through.

    The latest feature row is carried as one struct, so columns of different
    versions never mix, and no range join or pairs are formed:

    * inside a time bucket (``bucket_days`` wide), entity and feature rows of
      a (key, bucket) are unioned and scanned in time order, feature rows
      before entity rows at equal times;
    * across buckets, each (key, bucket)'s last feature row is a partial
      aggregate, and a scan over the small per-bucket table carries the last
      row of every earlier bucket forward.

    A key with a long or hot history is therefore spread over its buckets
    instead of landing in one task.  ``bucket_days=None`` scans whole keys.
    Rows with a NULL key or time never match; a positive ``ttl`` drops
    matches older than it.
    """
    feature_cols = list(feature_cols)
    ent_cols = entities.columns
    fstruct = F.struct(F.col(feature_time).cast("timestamp_ntz").alias("__ft"), *[F.col(c) for c in feature_cols])
    tb = F.struct(*[F.col(c) for c in tiebreak]) if tiebreak else F.lit(None).cast("int")
    f = features.where(F.col(key).isNotNull() & F.col(feature_time).isNotNull()).select(
        F.col(key).alias("__key"), F.col(feature_time).cast("timestamp_ntz").alias("__t"), F.lit(0).alias("__kind"),
        tb.alias("__tb"), fstruct.alias("__f"))
    e = entities.select(
        F.col(key).alias("__key"), F.col(entity_time).cast("timestamp_ntz").alias("__t"), F.lit(1).alias("__kind"),
        F.lit(None).cast(f.schema["__tb"].dataType).alias("__tb"),
        F.lit(None).cast(f.schema["__f"].dataType).alias("__f"),
        F.struct(*[F.col(c) for c in ent_cols]).alias("__e"))
    f = f.withColumn("__e", F.lit(None).cast(e.schema["__e"].dataType))
    part = ["__key"]
    if bucket_days:
        f = f.withColumn("__b", _day_bucket(F.col("__t"), bucket_days))
        e = e.withColumn("__b", _day_bucket(F.col("__t"), bucket_days))
        part = ["__key", "__b"]
    u = f.unionByName(e)
    w = (Window.partitionBy(*part).orderBy(F.col("__t").asc_nulls_first(), "__kind", "__tb")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = u.withColumn("__m", F.last("__f", ignorenulls=True).over(w)).where(F.col("__kind") == 1)
    if bucket_days:
        # Last feature row of each (key, bucket), then carried over buckets:
        # entity buckets sort before feature buckets of the same number, so
        # they see only strictly earlier buckets.
        last = f.groupBy("__key", "__b").agg(F.max_by("__f", F.struct("__t", "__tb")).alias("__last"))
        marks = e.where(F.col("__key").isNotNull() & F.col("__b").isNotNull()).select("__key", "__b").distinct()
        steps = (last.select("__key", "__b", F.lit(1).alias("__o"), "__last")
                 .unionByName(marks.select("__key", "__b", F.lit(0).alias("__o"),
                                           F.lit(None).cast(last.schema["__last"].dataType).alias("__last"))))
        wb = (Window.partitionBy("__key").orderBy("__b", "__o")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        carry = (steps.withColumn("__prev", F.last("__last", ignorenulls=True).over(wb))
                 .where(F.col("__o") == 0).select("__key", "__b", "__prev"))
        matched = (matched.join(carry, ["__key", "__b"], "left")
                   .withColumn("__m", F.coalesce(F.col("__m"), F.col("__prev"))))
    ok = F.col("__key").isNotNull() & F.col("__t").isNotNull() & F.col("__m").isNotNull()
    if ttl:
        ok = ok & (F.col("__t") - F.col("__m.__ft") <= F.lit(ttl))
    return matched.select(
        *[F.col(f"__e.{c}").alias(c) for c in ent_cols],
        *[F.when(ok, F.col(f"__m.{c}")).alias(c) for c in feature_cols],
        F.when(ok, F.col("__m.__ft")).alias("__feature_time"))


def latest_per_key(df: DataFrame, key: str, ts: str, start=None, end=None,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Each key's row with the latest ``ts`` within [start, end] (inclusive).

    ``max_by`` on a struct is a partial aggregate, so a key with many rows is
    reduced map-side before the shuffle.
    """
    rows = df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
    if start is not None:
        rows = rows.where(F.col(ts) >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col(ts) <= F.lit(end))
    others = [c for c in df.columns if c != key]
    order = F.struct(F.col(ts), *[F.col(c) for c in tiebreak])
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("__r"))
    return picked.select(key, *[F.col(f"__r.{c}").alias(c) for c in others])


def merge_newer(current: DataFrame | None, incoming: DataFrame, key: str, ts: str) -> DataFrame:
    """Snapshot merge: a stored row is replaced only by an incoming row at
    least as new; keys only stored are kept."""
    if current is None:
        return incoming
    both = (current.withColumn("__src", F.lit(0))
            .unionByName(incoming.select(*current.columns).withColumn("__src", F.lit(1))))
    merged = latest_per_key(both, key, ts, tiebreak=["__src"])
    return merged.select(*current.columns)


def bulk_lookup(keys: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """One row per requested key with the snapshot's columns, NULL when unknown."""
    return keys.select(key).distinct().join(snapshot, key, "left")


def reconcile(source: DataFrame, retrieved: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Inner join on ``key``; per column, joined rows and rows whose values
    differ (NULL against a value differs, NULL against NULL is equal)."""
    s = source.select(key, *[F.col(c).alias(f"__s_{c}") for c in columns])
    r = retrieved.select(key, *[F.col(c).alias(f"__r_{c}") for c in columns])
    j = s.join(r, key, "inner")
    one = j.agg(F.count(F.lit(1)).alias("__n"), *[
        F.count_if(~F.col(f"__s_{c}").eqNullSafe(F.col(f"__r_{c}"))).alias(f"__m_{c}") for c in columns])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__n").cast("bigint").alias("n_joined"),
                 F.col(f"__m_{c}").cast("bigint").alias("mismatches")) for c in columns])).alias("r")).select("r.*")
