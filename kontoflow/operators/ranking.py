"""Positions and top-k ranks without funnelling rows through one task.

A window with no partition key moves every row into a single task. Instead,
``add_position`` range-partitions the rows on the sort key, numbers rows
inside each partition, and adds the sizes of the partitions before it. Only
one row per partition (a bounded table) is ever gathered. The sorted rows are
checkpointed to the shared work folder so that the partition numbering read
twice is the same numbering.

``top_k_per_group`` filters ``row_number() <= k`` over a partitioned window;
Spark plans that with a partial group limit before the shuffle, so each task
ships at most ``k`` rows per group however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontoflow.session import work_root


def add_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` (ties must be broken).

    ``order`` must be a total order over the rows, else equal rows are numbered
    arbitrarily.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialise the input once: range partitioning samples it before it
    # sorts it, and the upstream plan should run only one time.
    ranged = (
        df.checkpoint(eager=True)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ranged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.withColumn(name, position).drop("_part", "_row", "_first", "_offset")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k in ``name``."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
