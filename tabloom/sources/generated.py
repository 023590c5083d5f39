"""Generated rows: a numbered range of copies.

Enlargement in this library does not join with a range (see
:func:`tabloom.operators.scaling.replicate`), but a range of copy numbers is
still useful, e.g. to label the copies of a table explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def copies(spark: SparkSession, n: int) -> DataFrame:
    """``n`` rows with one bigint column ``copy`` numbered 0 .. n-1."""
    if int(n) < 0:
        raise ValueError("n must be >= 0")
    return spark.range(int(n)).select(F.col("id").alias("copy"))
