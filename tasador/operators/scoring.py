"""Request validation, category encoding and tree-table scoring.

The same expression-only plan scores a batch or a stream: a request row is
validated by JSON expressions, routed to its segment's model, encoded by a
join to the (small) served vocabulary and scored by the ensemble expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions import requests as RQ
from tasador.functions import trees as TR


def validate(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds the parsed request fields, ``accepted`` and a ``reason`` for rejects."""
    reason = RQ.reject_reason(F.col("__f"))
    # a column of its own, so that each body is parsed once and not once per field
    return (requests.withColumn("__v", RQ.parsed_body(body))
            .withColumn("__f", RQ.variant_fields(F.col("__v")))
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .select(*requests.columns, "accepted", "reason",
                    *[F.col(f"__f.{c}").alias(c) for c in ("district", "surface", "property_type", "operation_type")]))


def model_for_segment(segment: Column, names: Mapping[str, str]) -> Column:
    expr = None
    for seg, name in names.items():
        expr = F.when(segment == seg, F.lit(name)) if expr is None else expr.when(segment == seg, F.lit(name))
    return expr


def latest_versions(table: DataFrame, model_col: str = "model_name", version_col: str = "version") -> DataFrame:
    """Each model's numerically greatest version (versions are decimal text)."""
    return table.groupBy(model_col).agg(
        F.max_by(F.col(version_col), F.col(version_col).try_cast(T.LongType())).alias(version_col))


def attach_codes(df: DataFrame, vocab: DataFrame, columns: Mapping[str, str], model_col: str = "model_name",
                 version_col: str = "version") -> DataFrame:
    """Adds ``<out>`` code columns by exact match of each value in its model
    version's vocabulary; values not listed get NULL.  ``columns`` maps the
    output code column to (vocabulary column name == input column name)."""
    out = df
    for code_col, value_col in columns.items():
        v = vocab.where(F.col("column_name") == value_col).select(
            F.col("model_name").alias("__vm"), F.col("version").alias("__vv"), F.col("value").alias("__val"),
            F.col("code").alias(code_col))
        cond = (out[model_col] == v["__vm"]) & (out[version_col] == v["__vv"]) & (out[value_col] == v["__val"])
        out = out.join(v, cond, "left").drop("__vm", "__vv", "__val")
    return out


def feature_vector(district_code: str, surface: str, property_type_code: str) -> Column:
    """The model input [district code, surface, property type code] as 32-bit
    floats, NaN for a missing code."""
    def f(c):
        return F.coalesce(F.col(c).cast(T.FloatType()), F.lit(float("nan")).cast(T.FloatType()))
    return F.array(f(district_code), F.col(surface).cast(T.FloatType()), f(property_type_code))


def score_with_nodes(df: DataFrame, nodes: list[dict], features: Mapping[str, str], model_col: str = "model_name",
                     version_col: str = "version", out: str = "log_prediction") -> DataFrame:
    """Adds the ensemble log-score of each row's (model, version)."""
    feats = {k: F.col(v) for k, v in features.items()}
    return df.withColumn(out, TR.score_expr(nodes, F.col(model_col), F.col(version_col), feats))
