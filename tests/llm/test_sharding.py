"""Shards against every way to cut short lists, and their laws on larger tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import pytest

from tabloom.llm import sharding


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The size of the largest shard, over all ways to cut the list."""
    ways = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    parts = (zip((0, *cuts), (*cuts, len(sizes))) for cuts in ways)
    return min(max(sum(sizes[a:b]) for a, b in cut) for cut in parts)


@pytest.mark.parametrize("seed", range(60))
def test_capacity_is_the_smallest(seed):
    pick = random.Random(seed)
    sizes = [pick.choice([1, pick.randrange(1, 50), pick.randrange(1, 900)]) for _ in range(pick.randrange(1, 11))]
    shards = pick.randrange(1, 5)
    groups = sharding.Sizes([(k, k, size) for k, size in enumerate(sizes)], shards)
    ordered = [size for _, _, size in groups.ranges]
    capacity = groups.capacity(loose=False)
    assert capacity == groups.capacity(loose=True) == smallest_capacity(ordered, shards)
    cuts = [0, *groups.bounds(capacity), len(ordered)]
    assert cuts == sorted(cuts) and max(sum(ordered[a:b]) for a, b in zip(cuts, cuts[1:])) == capacity


def placed(spark, texts, shards=8):
    rows = [(k, text, 1, 2) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, part int").repartition(5)
    return sharding.sharded(docs, shards).collect()


@pytest.mark.parametrize("first, finer", [(sharding.FIRST, sharding.FINER), (2, 1)])
def test_shards_keep_their_laws(spark, monkeypatch, first, finer):
    monkeypatch.setattr(sharding, "FIRST", first)
    monkeypatch.setattr(sharding, "FINER", finer)
    pick = random.Random(5)
    texts = ["é" * pick.randrange(1, 400) + str(k) for k in range(2_000)] + ["copy " * 30] * 300 + [None, "", None]
    got = placed(spark, texts)
    size, slots, homes = Counter(), defaultdict(set), defaultdict(set)
    for r in got:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].add(r["slot"])
        homes[data].add(r["shard"])
    assert len(got) == len(texts) and set(size) == set(range(8))
    assert all(len(h) == 1 for h in homes.values())
    assert all(slots[s] == set(range(n)) for s, n in Counter(r["shard"] for r in got).items())
    assert max(size.values()) - min(size.values()) <= 300 * 151


def test_a_text_that_fills_a_third_leaves_no_shard_empty(spark):
    got = placed(spark, ["copy"] * 1_000 + [f"text {k}" for k in range(1_500)])
    rows = Counter(r["shard"] for r in got)
    assert len(rows) == 8 and sorted(rows.values())[0] > 100


def test_few_and_no_texts(spark):
    assert sorted(r["slot"] for r in placed(spark, ["same"] * 3)) == [0, 1, 2]
    assert placed(spark, ["a", "b"], shards=1)[0]["shard"] == 0
    assert placed(spark, []) == []
