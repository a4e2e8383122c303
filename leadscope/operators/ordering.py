"""Positions (1-based row numbers) under a total order, computed at scale.

A window with no partition moves every row into one task. For company-level
tables the position is instead computed in three distributed steps: range
partitioning on the order (Spark samples the keys, so partitions stay
balanced whatever their distribution), a per-partition row count turned into
offsets on the small count table, and a row number inside each range.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.session import cut_lineage

_PID = "_range_partition"


def small_position(df: DataFrame, order: list[Column], name: str = "posicao") -> DataFrame:
    """Row number over a global order, for tables of bounded size (aggregates)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def global_position(
    df: DataFrame, order: list[Column], name: str = "posicao", partitions: int | None = None
) -> DataFrame:
    """Row number over a global order without a single-partition window.

    ``order`` must be a total order (ties broken by a unique key) for the
    positions to be deterministic. The range-partitioned rows are checkpointed
    to the session's shared checkpoint folder so both passes see the same
    partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input in a job of its own; the input is
    # persisted so that sampling and shuffling compute it once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = cut_lineage(
        source.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id())
    )
    source.unpersist()
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(_PID, "_offset")
    within = Window.partitionBy(_PID).orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop(_PID, "_offset")
    )
