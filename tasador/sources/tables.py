"""Reading stored tables and writing snapshots.

Tables are Parquet folders.  A *snapshot table* is a folder of numbered
snapshot directories; a job writes a complete new snapshot and readers always
take the newest one whose write committed (``_SUCCESS`` present), so a reader
sees either the old or the new contents, never a mix, and a failed write is
invisible.  Old snapshots are left in place for time travel and rollback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tasador.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table with its declared schema."""
    schema = schema or TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().toString() for status in fs.listStatus(jpath) if status.isDirectory()]


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` whose write was committed."""
    return [f for f in folder_names(spark, path) if is_committed(spark, f)]


def commit_folder(spark: SparkSession, path: str) -> None:
    """Mark a folder that holds several finished tables as complete."""
    fs, _, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")).close()


def _snapshot_ids(spark: SparkSession, table: str) -> list[int]:
    fs, jpath, jvm = _fs(spark, table)
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def current_snapshot(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed snapshot of a snapshot table, if any."""
    ids = _snapshot_ids(spark, table)
    return f"{table}/snapshot={ids[-1]:08d}" if ids else None


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame | None:
    path = current_snapshot(spark, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_snapshot(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next snapshot of ``table`` and return its path.

    The new snapshot becomes current only when its job commits; the previous
    snapshot stays readable until then, so the replace is all-or-nothing.
    """
    spark = df.sparkSession
    ids = _snapshot_ids(spark, table)
    fs, _, jvm = _fs(spark, table)
    next_id = (ids[-1] + 1) if ids else 1
    while fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/snapshot={next_id:08d}")):
        next_id += 1
    path = f"{table}/snapshot={next_id:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and return a reader over what was written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
