"""Session helpers: a local session for development, and the shared work folder.

Jobs that write tables (snapshots, models, stream sinks and checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``.  On a
local master with no such setting a fresh folder is made and registered, so
tests and notebooks work out of the box; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tasador") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local master without that setting gets a new folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tasador-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"
    return path


def materialize(df, job: str = "stage"):
    """Cut a frame's lineage by writing it as a Parquet table in the shared
    folder and reading it back.

    Used before a frame is read many times (several branches of one plan, or
    one model fit per config, fold or seed): the work under it runs once, the
    readers get column pruning and filter pushdown on the written table, and a
    lost executor recomputes from the table instead of from the raw inputs."""
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/table.parquet"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
