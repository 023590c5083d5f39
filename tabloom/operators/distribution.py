"""Partitioning and reuse of intermediate tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tabloom.session import checkpoint_root, default_parallelism


def target_partitions(
    spark: SparkSession, tasks_per_core: int = 2, min_partitions: int | None = None
) -> int:
    """``max(cores x tasks_per_core, min_partitions)``; cores is the default parallelism."""
    n = default_parallelism(spark) * max(1, int(tasks_per_core))
    if min_partitions:
        n = max(n, int(min_partitions))
    return n


def rebalance(df: DataFrame, tasks_per_core: int = 2, min_partitions: int | None = None) -> DataFrame:
    """Spread rows evenly (round robin) over :func:`target_partitions` partitions.

    Use it on the smallest table that feeds a wide computation: rebalancing a
    base table before it is enlarged moves one copy of the data, not all of them.
    """
    return df.repartition(target_partitions(df.sparkSession, tasks_per_core, min_partitions))


def materialize(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> tuple[DataFrame, int]:
    """Persist a table for reuse and force it with a count; returns ``(df, rows)``.

    Memory-and-disk storage spills instead of failing when the table outgrows
    executor memory; a lost block is recomputed from the (short) lineage.
    Call ``df.unpersist()`` when done.
    """
    kept = df.persist(level)
    return kept, int(kept.count())


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Used for small derived tables (one row per distinct value) that several
    jobs read: the input is scanned once, and the lineage is cut so a lost
    executor does not recompute the scan.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return df.checkpoint(eager=True)
