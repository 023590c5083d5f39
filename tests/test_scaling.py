"""Enlargement, union, counting and the ordered cut, against brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from helpers import bag
from tabloom.operators.distribution import materialize, rebalance, target_partitions
from tabloom.operators.scaling import (
    double,
    expansion_factor,
    first_rows,
    replicate,
    row_count,
    union_all,
)


def _table(spark):
    rows = [(1, "a", 1.0), (2, "b", None), (2, "b", None), (3, None, float("nan")), (5, "e", 5.0)]
    return spark.createDataFrame(rows, "k long, s string, x double")


def test_replicate_repeats_every_row(spark):
    df = _table(spark)
    big = replicate(df, 7)
    assert big.columns == df.columns
    assert bag(big.collect()) == bag(df.collect() * 7)


def test_replicate_plan_scans_once_without_join(spark):
    plan = replicate(_table(spark), 4)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "Generate" in plan


def test_double_gives_power_of_two_copies(spark):
    df = _table(spark)
    assert row_count(double(df, 5)) == 32 * row_count(df)
    assert row_count(double(df, 0)) == row_count(df)


def test_union_all_aligns_by_name_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k long, s string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "s string, k long")
    out = union_all(a, b)
    assert out.columns == ["k", "s"]
    assert bag(out.collect()) == bag([(1, "x"), (2, "y"), (2, "y")])


def test_expansion_factor():
    assert expansion_factor(10, 320) == 32.0
    assert math.isnan(expansion_factor(0, 0))


def _brute_first(rows, n):
    keyed = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0))
    return keyed[:n]


def test_first_rows_matches_sorting(spark):
    # Keys with gaps, repeats (identical rows) and a wide range, so the
    # histogram search has to refine more than once.
    rows = [(k * 1_000_003 % 9_999_991, f"v{k}") for k in range(5000)]
    rows += [(rows[10][0], rows[10][1])] * 40 + [(2**40, "far"), (-(2**40), "low")]
    df = spark.createDataFrame(rows, "k long, v string").repartition(7)
    for n in (1, 37, 500, 2048, len(rows) - 1, len(rows) + 5):
        got = first_rows(df, n, "k", buckets=16).collect()
        assert bag(got) == bag(_brute_first(rows, n)), n


def test_first_rows_puts_null_keys_first(spark):
    rows = [(None, "n1"), (3, "c"), (None, "n2"), (1, "a"), (2, "b")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = first_rows(df, 3, "k", buckets=2).collect()
    assert bag(got) == bag([(None, "n1"), (None, "n2"), (1, "a")])


def test_rebalance_and_materialize(spark):
    df = _table(spark)
    spread = rebalance(df, tasks_per_core=2)
    assert spread.rdd.getNumPartitions() == target_partitions(spark, 2)
    kept, rows = materialize(spread)
    try:
        assert rows == 5
        assert kept.storageLevel.useMemory and kept.storageLevel.useDisk
    finally:
        kept.unpersist()
    assert bag(kept.collect()) == bag(df.collect())


def test_enlarged_bag_keeps_shares(spark):
    df = _table(spark)
    share = lambda t: {r["s"]: r["c"] / row_count(t) for r in t.groupBy("s").agg(F.count("*").alias("c")).collect()}
    assert share(df) == share(replicate(df, 3))


def test_first_rows_is_exact_over_a_wide_key_range(spark):
    df = spark.range(1000).selectExpr("id * 9007199254740993 - 4611686018427387904 as k")
    heavy = df.unionByName(spark.range(25_000).selectExpr("cast(7 as long) as k"))
    for n in (1, 511, 513, 25_999, 30_000):
        assert first_rows(heavy, n, "k").count() == min(n, 26_000)


def test_first_rows_cut_inside_a_heavy_key(spark):
    # One key value holds most rows (all identical); the cut falls inside it.
    rows = [(k, f"v{k}") for k in range(100)] + [(50, "v50")] * 3000
    df = spark.createDataFrame(rows, "k long, v string").repartition(5)
    got = first_rows(df, 120, "k", buckets=8).collect()
    assert bag(got) == bag(_brute_first(rows, 120))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_copies_numbers_rows(spark):
    from tabloom.sources.generated import copies

    assert [r["copy"] for r in copies(spark, 4).orderBy("copy").collect()] == [0, 1, 2, 3]
    assert copies(spark, 0).count() == 0
