"""Session-level helpers: table paths and the shared work folder."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task takes where all rows of a table are sorted or grouped.
ROWS_PER_TASK = 250_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``read_table`` for jobs that do much work per row.

    A large table has more splits than the cluster has cores, and is read as
    it is. A small one in few files would keep most cores idle, so its rows are
    dealt over them first.
    """
    table = read_table(spark, folder, name)
    cores = spark.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores)


def tasks_for(table: DataFrame) -> int:
    """Number of tasks that the rows of ``table`` are dealt over when they are grouped.

    It grows with the table, so the memory that each task needs does not.
    Counting the rows of a stored table reads none of its columns.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / ROWS_PER_TASK))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``, which on a cluster names
    storage every executor can reach. Only a local session without one gets a
    fresh folder of its own, because there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="kontoflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run's tables."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a table under the work root and return the table read back.

    This cuts the lineage on storage that every executor reaches, and gives
    later joins a table whose size is known when they are planned.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
