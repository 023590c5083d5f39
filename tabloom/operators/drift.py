"""How far each month's values have moved from those of all earlier months."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.operators.distribution import settle

DRIFT = "column_name string, month date, drift double, unseen_rows long"


def monthly_counts(df: DataFrame, text: Sequence[str], numbers: Sequence[str], month: str, months: Sequence) -> DataFrame:
    """One row per column and distinct value: column_name, text, number and the array ``counts`` of rows per month."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number")) for c in text]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).alias("number")) for c in numbers]
    stacked = df.select(month, F.explode(F.array(*cells)).alias("cell")).select(month, "cell.*")
    counts = [F.count_if(F.col(month) == F.lit(m)) for m in months]
    return stacked.groupBy("column_name", "text", "number").agg(F.array(*counts).alias("counts"))


def running(df: DataFrame, group: str, order: Column, values: str) -> DataFrame:
    """``df`` with the array ``values`` replaced by its running sums over ``order`` within each group.

    ``order`` is total within a group. No group is gathered in one task: the rows
    are range-partitioned, every part is summed by itself, and the sums of a
    group's earlier parts are added.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = settle(df.repartitionByRange(parts, group, order).withColumn("_part", F.spark_partition_id()))
    length = F.size(values)
    width = sorted_rows.agg(F.max(length)).first()[0] or 0
    sums = lambda over: F.array(*(F.coalesce(over(F.sum(F.get(values, F.lit(i)))), F.lit(0)) for i in range(width)))
    totals = sorted_rows.groupBy("_part", group).agg(F.array(*(F.sum(F.get(values, F.lit(i))) for i in range(width))).alias(values))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_part", group, sums(lambda s: s.over(earlier)).alias("_before"))
    so_far = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = sorted_rows.withColumn(values, sums(lambda s: s.over(so_far))).join(before, ["_part", group])
    return summed.withColumn(values, F.zip_with(values, "_before", lambda a, b: a + b)).drop("_part", "_before")


def monthly_drift(df: DataFrame, text: Sequence[str], numbers: Sequence[str], month: str) -> DataFrame:
    """Each column's values in every month against those in all earlier months.

    Returns one row per column and month with rows, except the earliest:
    column_name, month, drift and unseen_rows (rows of the month whose value no
    earlier month has). Drift runs from 0 to 1. For text it is half the sum of the
    differences between a value's two shares of rows, for numbers the largest
    difference between the two shares of rows up to any value. NULL is a value.

    The table is reduced to its distinct values, with one count per month, before
    months are compared.
    """
    months = sorted(r[0] for r in df.select(month).distinct().collect())
    if len(months) < 2:
        return df.sparkSession.createDataFrame([], DRIFT)
    counts = settle(monthly_counts(df, text, numbers, month, months))
    sizes = [0] * len(months)
    for m, rows in df.groupBy(month).count().collect():
        sizes[months.index(m)] = rows

    def gap(k: int) -> Column:
        """The difference between the share of month ``k`` and that of the months before it."""
        earlier = reduce(Column.__add__, (F.get("counts", F.lit(i)) for i in range(k)))
        return F.abs(F.get("counts", F.lit(k)) / sizes[k] - earlier / sum(sizes[:k]))

    def unseen(k: int) -> Column:
        earlier = reduce(Column.__add__, (F.get("counts", F.lit(i)) for i in range(k)))
        return F.sum(F.when(earlier == 0, F.get("counts", F.lit(k))).otherwise(0))

    later = range(1, len(months))
    by_month = lambda values: F.array(*(F.struct(F.lit(months[k]).alias("month"), v.alias("value")) for k, v in zip(later, values)))
    of_text = counts.filter(F.col("column_name").isin(list(text)))
    of_numbers = running(counts.filter(F.col("column_name").isin(list(numbers))), "column_name", F.col("number"), "counts")
    drift = of_text.groupBy("column_name").agg(by_month([F.sum(gap(k)) / 2 for k in later]).alias("m")).unionByName(
        of_numbers.groupBy("column_name").agg(by_month([F.max(gap(k)) for k in later]).alias("m"))
    )
    new = counts.groupBy("column_name").agg(by_month([unseen(k) for k in later]).alias("m"))
    flat = lambda df, name: df.select("column_name", F.inline("m")).withColumnRenamed("value", name)
    return flat(drift, "drift").join(flat(new, "unseen_rows"), ["column_name", "month"])
