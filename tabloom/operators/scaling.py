"""Operators that enlarge, combine, count and cut tables.

Enlargement exists to measure how training time grows with data size, so it
must produce real rows. It is done with a generator (every row emitted ``n``
times inside one projection) rather than ``n`` scans unioned together or a
cross join: the plan reads the input once, needs no broadcast and no shuffle,
and stays in whole-stage code generation.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Name of the transient column that numbers the copies of a row.
_COPY = "__tabloom_copy"


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Every row ``n`` times; columns and values unchanged.

    Equivalent to pairing each row with the rows of ``range(n)`` and dropping
    the helper column, but written as a per-row generator so no join, scan
    repetition or broadcast is involved.
    """
    n = int(n)
    if n < 1:
        raise ValueError(f"replication factor must be a positive integer, got {n}")
    if n == 1:
        return df
    copies = F.explode(F.sequence(F.lit(1), F.lit(n))).alias(_COPY)
    return df.select(*[F.col(c) for c in df.columns], copies).drop(_COPY)


def double(df: DataFrame, times: int = 5) -> DataFrame:
    """The bag of ``times`` repeated self-unions: every row ``2 ** times`` times.

    Five doublings give 32 copies. The copies are generated in one pass over
    the input instead of 32 scans.
    """
    if times < 0:
        raise ValueError("times must be >= 0")
    return replicate(df, 2 ** int(times))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; duplicates are kept."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def row_count(df: DataFrame) -> int:
    """Global ``COUNT(*)``."""
    return int(df.count())


def expansion_factor(base_rows: int, big_rows: int) -> float:
    """``big_rows / base_rows``, NaN when the base is empty."""
    return float(big_rows) / float(base_rows) if base_rows > 0 else float("nan")


def first_rows(df: DataFrame, n: int, key: str, buckets: int = 1024) -> DataFrame:
    """The ``n`` rows with the smallest integral ``key`` (NULL keys first).

    Rows tied on the key at the cut are interchangeable. Instead of sorting the
    whole table, the key value at the cut is found from histograms of the key
    column alone: each is a small partial aggregation with at most ``buckets``
    groups, refined inside the bucket that holds the cut until it is one value.
    Filters on that value then reach the scan. Rows below it are kept whole, and
    of the rows that have it only as many as are still needed.
    """
    n = int(n)
    if n <= 0:
        return df.limit(0)
    k = F.col(key)
    stats = df.agg(F.min(k).alias("lo"), F.max(k).alias("hi"), F.count_if(k.isNull()).alias("nulls")).first()
    need = n - int(stats["nulls"] or 0)
    if need <= 0 or stats["lo"] is None:
        return df.where(k.isNull()).limit(n)

    lo, hi = int(stats["lo"]), int(stats["hi"])
    below = 0  # rows with key < lo (NULL keys excluded)
    while lo < hi:
        width = math.ceil((hi - lo + 1) / buckets)
        bucket = F.expr(f"(cast(`{key}` as decimal(38,0)) - cast({lo} as decimal(38,0))) div cast({width} as decimal(38,0))")
        hist = df.where(k.between(lo, hi)).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("rows")).collect()
        chosen = hi  # the table ends before the cut
        for b, rows in sorted((int(r["b"]), int(r["rows"])) for r in hist):
            if below + rows >= need:
                chosen = None
                break
            below += rows
        if chosen is not None:
            return df.orderBy(k.asc_nulls_first())
        lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)

    under = df.where(k.isNull() | (k < F.lit(lo)))
    ties = df.where(k == F.lit(lo)).limit(need - below)
    return under.unionByName(ties).orderBy(k.asc_nulls_first())
