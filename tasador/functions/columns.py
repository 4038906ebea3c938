"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bits of the seeded md5 hash kept as an unsigned integer (15 hex digits).
HASH_BITS = 60
HASH_SCALE = float(1 << HASH_BITS)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise (Spark keeps NaN distinct from NULL)."""
    return F.nanvl(col(c), F.lit(None).cast(T.DoubleType()))


def nan_to_null_all(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn every NaN in the given (default: all double) columns into NULL."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    columns = set(columns)
    return df.select(*[nan_to_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(col(num), col(den))


def content_digest(df: DataFrame, columns: Iterable[str]) -> Column:
    """32 bytes that are equal for two rows exactly when all ``columns`` are:
    NULL equals NULL, and 0.0 equals -0.0.  Joins and groups on it move no
    long texts."""
    plain = [(F.col(c) + 0.0).alias(c) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*plain)), 256))


def seeded_hash(seed: int | str | Column, key: str | Column) -> Column:
    """A 60-bit unsigned integer from md5(seed || ':' || key).

    It depends only on the seed and the key, never on order or partitioning,
    and the same value is computed by any engine with md5 and hex parsing.
    """
    seed_c = F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")
    digest = F.md5(F.concat(seed_c, F.lit(":"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast(T.LongType())


def seeded_uniform(seed: int | str | Column, key: str | Column) -> Column:
    """A uniform draw in [0, 1) from the seeded hash of the key."""
    return seeded_hash(seed, key) / F.lit(HASH_SCALE)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col(c).cast("date"), "month")


def week_start(c: str | Column) -> Column:
    """The Monday starting the week, as a date."""
    return F.date_trunc("week", col(c)).cast("date")
