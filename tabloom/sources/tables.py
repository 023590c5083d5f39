"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers select only the columns a job needs, so the scan reads nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one table, keeping only ``columns`` (all if None)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
