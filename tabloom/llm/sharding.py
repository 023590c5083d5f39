"""Shards of nearly equal size that never separate equal texts.

Groups of equal texts stand in order: first those that are larger than an even
shard, then the others by a hash of their text. Every shard is a contiguous range
of groups. The smallest capacity with which the shards hold everything is found
by binary search: filling one shard after another shows whether a capacity
suffices.

The list of groups can be too long for one place, so the search works on
histograms of the hash. A range of groups counts once as a block that can't be
divided and once as one that can be cut anywhere. That gives an upper and a lower
bound for the capacity. Only ranges in which a cut may fall are then counted more
finely, until both bounds agree and the capacity is exact.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm.storage import stored

#: Leading bits of the hash that the first histogram tells apart, and how many each finer one adds.
FIRST, FINER = 12, 6


#: The smallest hash.
LOWEST = -(2**63)


class Sizes:
    """Sizes of groups in their order, some of them only as the total of a range of groups."""

    def __init__(self, ranges: list[tuple[int, int, int]], shards: int):
        """``ranges`` hold their first and last key and their size; a range with one key is one group."""
        self.shards, self.total = shards, sum(size for _, _, size in ranges)
        self.ranges = sorted(ranges, key=lambda r: (not (self.large(r) and r[0] == r[1]), r))
        self.ends = [0, *accumulate(size for _, _, size in self.ranges)]

    def large(self, r: tuple[int, int, int]) -> bool:
        """Whether a range has more than an even shard."""
        return r[2] * self.shards > self.total

    def full(self, start: float, capacity: float, loose: bool) -> float:
        """Where a shard ends that begins at ``start``; only loosely does it take a part of a range of groups."""
        at = start + capacity
        k = bisect_right(self.ends, at) - 1
        if loose and k < len(self.ranges) and self.ranges[k][0] < self.ranges[k][1]:
            return at
        return max(start, self.ends[k])

    def filled(self, capacity: int, loose: bool) -> list[float]:
        """Where each shard ends if it takes as much as it can."""
        return list(accumulate(range(self.shards), lambda at, _: self.full(at, capacity, loose), initial=0))[1:]

    def capacity(self, loose: bool) -> int:
        """The smallest capacity with which the shards hold everything."""
        low, high = -(-self.total // self.shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.filled(middle, loose)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return high

    def undecided(self, least: int, most: int) -> set[tuple[int, int, int]]:
        """Ranges of several groups that may hold a large one, or a cut if the capacity lies between two bounds."""
        spans = list(zip(self.filled(least, False), self.filled(most, True)))[:-1] if least < most else []
        cut = lambda start, end: any(start < b and end > a for a, b in spans)
        return {r for r, start, end in zip(self.ranges, self.ends, self.ends[1:]) if r[0] < r[1] and (self.large(r) or cut(start, end))}

    def bounds(self, capacity: int) -> list[int]:
        """The number of the range with which every shard but the first begins.

        Each shard takes an even part of what is left, as far as it and the
        shards after it then keep to the capacity.
        """
        latest = [self.total]  # from where the last shards can hold the rest
        for _ in range(self.shards - 1):
            latest.append(self.ends[bisect_left(self.ends, latest[-1] - capacity)])
        k, found = 0, []
        for left in range(self.shards, 1, -1):
            at = self.ends[k]
            last = bisect_right(self.ends, at + capacity) - 1
            first = min(last, max(k + 1, bisect_left(self.ends, latest[left - 1])))
            k = min(range(first, last + 1), key=lambda i: abs(self.ends[i] - at - (self.total - at) / left))
            found.append(k)
        return found


def counted(rows: DataFrame, shards: int) -> Sizes:
    """Sizes of the groups of ``rows``, which have a ``key`` and a ``size``, as finely as the shards need it.

    A histogram has at most 2 ** :data:`FIRST` ranges, and a finer one
    2 ** :data:`FINER` for each range that is still undecided.
    """
    bits, ranges, wanted = FIRST, [], rows
    while True:
        found = wanted.groupBy(F.shiftright("key", 64 - bits)).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
        sizes = Sizes(ranges + [tuple(r)[1:] for r in found], shards)
        finer = sizes.undecided(sizes.capacity(loose=True), sizes.capacity(loose=False))
        if not finer:
            return sizes
        ranges = [r for r in sizes.ranges if r not in finer]
        wanted = rows.filter(F.shiftright("key", 64 - bits).isin(sorted({first >> (64 - bits) for first, _, _ in finer})))
        bits = min(64, bits + FINER)


def shard_of(sizes: Sizes) -> Column:
    """The shard of a row by its ``key``."""
    bounds = sizes.bounds(sizes.capacity(loose=False))
    alone = [r for r in sizes.ranges if sizes.large(r)]
    starts = [LOWEST if k < len(alone) else sizes.ranges[k][0] for k in bounds if k < len(sizes.ranges)]
    shard = sum(((F.col("key") >= start).cast("int") for start in starts), F.lit(0))
    return reduce(lambda rest, k: F.when(F.col("key") == alone[k][0], bisect_right(bounds, k)).otherwise(rest), range(len(alone)), shard)


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard and its place in it.

    A document's size is the number of bytes of its text and one more. The
    largest shard is as small as it can be with equal texts together and groups
    in their order, and the others share the rest evenly.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (0, 1, 2 and so on in each shard). Null texts
    equal empty ones. Repeated rows each have a slot. With fewer groups than
    shards some shards are empty. Extra columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),  # two texts with one hash would only stay together
        F.spark_partition_id().alias("part"),
    )
    rows = stored(rows, "shard-sizes")
    placed = rows.withColumn("shard", shard_of(counted(rows, shards)))
    # Slots are counted within each part of the table, after those of the parts before it.
    counts = placed.groupBy("part", "shard").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part", "shard").orderBy("doc_id", "key")
    numbered = placed.withColumn("within", F.row_number().over(within) - 1).join(before, ["part", "shard"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"))
