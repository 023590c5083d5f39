"""Category vocabularies and label indices as distributed aggregations.

These compute what a frequency-ordered string indexer learns, but as tables
with counts: one partial (map-side) aggregation per value, so only one row per
distinct value and partition crosses the shuffle, whatever the table size.
Index order: descending row count, ties by ascending value (binary, which is
code-point order); NULL and values never seen get index ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.operators.distribution import settle


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per (column_name, value) over the named columns, also per value of the
    columns ``by`` if given; NULL is a value."""
    stacked = df.select(*by, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=list(by), values=list(cols), variableColumnName="column_name", valueColumnName="value"
    )
    return stacked.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def rank_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``group``
    under ``order`` (a total order within the group).

    No group is gathered in one task: the rows are range-partitioned and sorted
    on (group, order), the sorted table is checkpointed so every row keeps its
    partition, each (partition, group) is counted, and a row's rank is its
    group's count in earlier partitions plus its position in its own.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *order]
    tagged = settle(
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
    )
    # One row per (partition, group): at most partitions x groups rows.
    counts = tagged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n")).collect()
    running: dict = {}
    offsets = []
    for r in sorted(counts, key=lambda r: r["_part"]):
        start = running.get(r[group], 0)
        offsets.append((r["_part"], r[group], start))
        running[r[group]] = start + r["_n"]
    schema = T.StructType(
        [
            T.StructField("_part", T.IntegerType()),
            T.StructField(group, df.schema[group].dataType),
            T.StructField("_offset", T.LongType()),
        ]
    )
    offset_table = spark.createDataFrame(offsets, schema)
    local = Window.partitionBy("_part", group).orderBy(*order)
    ranked = tagged.withColumn("_local", F.row_number().over(local) - 1)
    return (
        ranked.join(F.broadcast(offset_table), on=["_part", group], how="inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index of every non-NULL value of each column.

    Columns: column_name, value, rows (bigint), idx (int, 0..k-1 per column).
    """
    counts = settle(value_counts(df, cols).where(F.col("value").isNotNull()))
    ranked = rank_within(counts, "column_name", [F.desc("rows"), F.asc("value")])
    return ranked.select("column_name", "value", "rows", "idx")


def label_index(df: DataFrame, label: str) -> DataFrame:
    """Classes of a label column with their counts, shares and indices.

    One row per distinct non-NULL value, plus one row for NULL if any label is
    NULL. ``idx`` is the frequency-ordered index; the NULL row gets ``k``, the
    number of non-NULL values. ``share`` is rows over all rows.
    """
    counts = settle(
        df.groupBy(F.col(label).alias("label_value")).agg(F.count(F.lit(1)).alias("rows"))
    )
    totals = counts.agg(
        F.sum("rows").alias("total"), F.count("label_value").alias("k")
    ).first()
    total, k = int(totals["total"] or 0), int(totals["k"] or 0)
    valued = rank_within(
        counts.where(F.col("label_value").isNotNull()).withColumn("_all", F.lit(0)),
        "_all",
        [F.desc("rows"), F.asc("label_value")],
    ).drop("_all")
    missing = counts.where(F.col("label_value").isNull()).withColumn("idx", F.lit(k))
    return valued.unionByName(missing).select(
        "label_value",
        "rows",
        (F.col("rows") / F.lit(float(total))).alias("share"),
        F.col("idx").cast("int").alias("idx"),
    )


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-NULL values per column: column_name, distinct_values.

    Every column has a row, also those without any value.
    """
    counts = (
        value_counts(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("distinct_values")
    )
