"""Source reads: CSV with quoted multi-line text and missing-value tokens,
declared schemas on Parquet, NaN read as NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tasador.sources.listings import read_csv, read_listings
from tasador.sources.schemas import LISTINGS_RAW


def test_csv_quoted_multiline_and_null_tokens(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    # Made-up catalog rows for the test: an embedded newline and quotes, and
    # missing values spelled the ways a pandas export writes them.
    path.write_text(
        'name,description,created_at,version,score\n'
        '"district","Zona ""municipal""\nsegunda línea",2020-05-02,1,0.5\n'
        'surface,NA,2020-05-03,2,\n'
        'rooms,,,NaN,nan\n', encoding="utf-8")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("description", T.StringType()),
                           T.StructField("created_at", T.DateType()), T.StructField("version", T.IntegerType()),
                           T.StructField("score", T.DoubleType())])
    rows = read_csv(spark, str(path), schema).orderBy("name").collect()
    by = {r["name"]: r for r in rows}
    assert len(rows) == 3
    assert by["district"]["description"] == 'Zona "municipal"\nsegunda línea'
    assert by["district"]["created_at"] == dt.date(2020, 5, 2) and by["district"]["version"] == 1
    assert by["surface"]["description"] is None and by["surface"]["score"] is None
    assert by["rooms"]["created_at"] is None and by["rooms"]["version"] is None and by["rooms"]["score"] is None


def test_listings_read_with_declared_schema(spark, odd):
    df = read_listings(spark, odd)
    assert df.schema == LISTINGS_RAW
    for f in LISTINGS_RAW.fields:
        if isinstance(f.dataType, T.DoubleType):
            assert df.where(f"isnan({f.name})").count() == 0
