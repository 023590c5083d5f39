"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each with its own index. If two codes differ in at
most m * (r + 1) - 1 bits, one of their m segments differs in at most r bits.
The search therefore looks up segments at growing radii, and a query is done as
soon as its k-th best neighbour is no farther than what the radii so far cover.

The codes are packed into blocks that a task can index in memory, and every
block answers the queries by itself. The best answers of all blocks are then
put together, so no table has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm.storage import stored

BITS = 64
SEGMENTS = 4
WIDTH = BITS // SEGMENTS
#: Most codes that are indexed together.
BLOCK = 1 << 18
#: Most queries that a block answers together.
ASKED = 1 << 14
#: Lookups, and codes they find, that are held at once.
HELD = 1 << 21


def sign_code(embedding: Column) -> Column:
    """A 64-bit code with the sign of each number, the first in the highest used bit. Null for null.

    An embedding of more than 64 numbers doesn't fit and is an error.
    """
    code = F.aggregate(embedding, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR((x > 0).cast("long")))
    return F.when(F.size(embedding) > BITS, F.raise_error(F.lit(f"an embedding has more than {BITS} numbers")).cast("long")).otherwise(code)


def segment(codes: np.ndarray, k: int) -> np.ndarray:
    return (codes >> np.uint64(k * WIDTH)).astype(np.uint16)


def flips(radius: int) -> np.ndarray:
    """Every segment value with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.uint16)


class SegmentIndex:
    """Codes by the value of each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = [segment(codes, k) for k in range(SEGMENTS)]
        self.order = [np.argsort(v, kind="stable") for v in values]
        self.starts = [np.append(0, np.cumsum(np.bincount(v, minlength=1 << WIDTH))) for v in values]

    def meet(self, queries: np.ndarray, asked: np.ndarray, k: int, masks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Codes whose segment ``k`` is that of an asked query with the bits of a mask flipped.

        Gives the numbers of the queries, the distances and the places of the
        codes, in pieces of bounded size.
        """
        step = max(1, HELD // len(masks))
        for at in range(0, len(asked), step):
            group = asked[at : at + step]
            values = (segment(queries[group], k)[:, None] ^ masks).astype(np.int64)
            first = self.starts[k][values]
            sizes = self.starts[k][values + 1] - first
            piece = np.cumsum(sizes.sum(1)) // HELD
            for rows in np.split(np.arange(len(group)), np.flatnonzero(np.diff(piece)) + 1):
                own, n = first[rows].ravel(), sizes[rows].ravel()
                own, n, query = own[n > 0], n[n > 0], np.repeat(group[rows], len(masks))[n > 0]
                query = np.repeat(query, n)
                place = self.order[k][np.arange(len(query)) + np.repeat(own - np.cumsum(n) + n, n)]
                yield query, np.bitwise_count(self.codes[place] ^ queries[query]).astype(np.int64), place

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The ``k`` nearest codes of each query: its number, the distance and the code's place.

        Of equal distances the first place counts.
        """
        k = min(k, len(self.codes))
        near = tuple(np.zeros(0, np.int64) for _ in range(3))
        far, waiting = np.full(len(queries), BITS), np.arange(len(queries))
        for radius in range(WIDTH + 1):
            masks = flips(radius)
            for s in range(SEGMENTS):
                for found in self.meet(queries, waiting, s, masks):
                    close = found[1] <= far[found[0]]
                    near = first_of_each(*(np.append(old, new[close]) for old, new in zip(near, found)), k)
                    full = np.flatnonzero(np.bincount(near[0], minlength=len(queries)) == k)
                    far[full] = near[1][np.searchsorted(near[0], full, side="right") - 1]
            waiting = waiting[far[waiting] >= SEGMENTS * (radius + 1)]
            if not len(waiting):
                break
        return near


def first_of_each(query: np.ndarray, distance: np.ndarray, place: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's first ``k`` different places by distance, in order."""
    order = np.lexsort((place, distance, query))
    query, distance, place = query[order], distance[order], place[order]
    new = np.append(True, (np.diff(query) != 0) | (np.diff(place) != 0))[: len(query)]
    query, distance, place = query[new], distance[new], place[new]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], distance[kept], place[kept]


def packed(rows: DataFrame, size: int) -> DataFrame:
    """An id and a code column as blocks of at most about ``size`` rows: two arrays each, ordered by id.

    Up to that size, the number of blocks grows with the square root of the
    table: larger tables get more blocks to share out, and larger ones, which
    are faster to search.
    """
    names = rows.columns
    rows = stored(rows, "codes")
    blocks = 1 + int(rows.count() ** 0.5 / 64)

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).sort_by([(name, "ascending") for name in names]).combine_chunks()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table.column(name).chunk(0)) for name in names]
        return pa.RecordBatch.from_arrays(lists, names)

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in arrow:
            held += [batch] if batch.num_rows else []
            if sum(b.num_rows for b in held) >= size:
                yield block(held)
                held = []
        if held:
            yield block(held)

    return rows.coalesce(blocks).mapInArrow(run, ", ".join(f"{name} array<{kind}>" for name, kind in rows.dtypes))


def best(rows: DataFrame, key: str, order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each key; Spark keeps only as many per task before it shuffles."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", place).filter(F.col("rank") <= k)


def nearest(items: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the smallest Hamming distance to each query, nearest first.

    Both tables have ``vec_id`` and ``code`` (see :func:`sign_code`). Returns
    ``query_id``, ``rank``, ``vec_id`` and ``distance``; of equal distances the
    smaller id comes first. A query that is also an item finds itself. Items and
    queries without a code or an id are left out. With fewer than ``k`` items,
    every query lists all of them. Extra columns are ignored.

    Only the first ``k`` items of each code can be among the results, so a
    code's other copies are not searched.
    """
    usable = "code is not null and vec_id is not null"
    items = best(items.filter(usable).select("vec_id", "code").distinct(), "code", ["vec_id"], k).drop("rank")
    queries = queries.filter(usable).select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).distinct()

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow:
            for row in range(batch.num_rows):
                ids, codes, query_ids, asked = (batch.column(c)[row].values for c in ("vec_id", "code", "query_id", "query"))
                codes, asked = (c.to_numpy().view(np.uint64) for c in (codes, asked))
                query, distance, place = SegmentIndex(codes).nearest(asked, k)
                columns = [query_ids.take(pa.array(query)), ids.take(pa.array(place)), pa.array(distance.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "distance"])

    kinds = dict(items.dtypes + queries.dtypes)
    # Every block meets every pack of queries; no single rows are paired.
    blocks = stored(packed(items, BLOCK), "code-blocks").crossJoin(stored(packed(queries, ASKED), "query-packs"))
    found = blocks.mapInArrow(run, f"query_id {kinds['query_id']}, vec_id {kinds['vec_id']}, distance int")
    return best(found, "query_id", ["distance", "vec_id"], k).select("query_id", "rank", "vec_id", "distance")
