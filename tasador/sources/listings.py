"""The raw listing export: CSV or Parquet in, typed listings table out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions.columns import nan_to_null_all
from tasador.sources.schemas import LISTINGS_RAW
from tasador.sources.tables import read_table

# Text that pandas reads as a missing value in a CSV cell.
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                   "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read a headered CSV with quoted multi-line fields under a declared schema.

    Cells holding one of the missing-value tokens become NULL.  Date columns
    are read as text and parsed as ``yyyy-MM-dd``.  Multi-line CSV is not
    splittable, so convert it to Parquet once and read that afterwards.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text_schema)
           .option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"')
           .option("nullValue", None).option("emptyValue", "")
           .csv(path))
    out = []
    for f in schema.fields:
        c = F.when(F.col(f.name).isin(*CSV_NULL_TOKENS), None).otherwise(F.col(f.name))
        if f.name in date_columns or isinstance(f.dataType, T.DateType):
            c = F.to_date(c, "yyyy-MM-dd")
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return raw.select(*out)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listings with the declared schema and every NaN read as NULL."""
    return nan_to_null_all(read_table(spark, data_dir, "listings_raw", LISTINGS_RAW))


def ingest_listings(raw: DataFrame) -> DataFrame:
    """Typed listings: declared column types, NaN to NULL, all rows kept."""
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTINGS_RAW.fields])
    return nan_to_null_all(typed)
