"""Embeddings turned to their main components, each with variance one.

The covariance is summed up over all distinct vectors on the executors. Only that
matrix, whose size doesn't depend on the number of rows, reaches Spark's driver,
where contour integration finds its largest eigenvalues and their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.spectrum import Spectrum, largest_eigenpairs
from tabloom.llm.storage import stored

#: Vectors are rounded down to multiples of one in so many.
STEPS = 256
#: Components with a smaller part of the variance can't be told from rounding.
LEAST = 1e-12
#: Tasks that add up partial sums before a last one does.
ADDERS = 16

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def stepped(vector: Column) -> Column:
    """The vector in whole steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors, added up in tasks, then by a few, then by one."""
    kind = part(np.zeros((0, width), np.int64)).dtype
    schema = T.StructType([T.StructField("sums", T.ArrayType(T.LongType() if kind == np.int64 else T.DoubleType()))])

    def summed(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        first = next(parts, None)
        if first is not None:
            result = sum(parts, first)
            yield pa.RecordBatch.from_arrays([pa.array([result.ravel()])], ["sums"])

    def measure(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(part(matrix(batch.column(0), width)) for batch in arrow if batch.num_rows)

    def add(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(row.values.to_numpy() for batch in arrow for row in batch.column(0))

    sums = vectors.mapInArrow(measure, schema)
    for tasks in (ADDERS, 1):
        sums = sums.repartition(tasks).mapInArrow(add, schema)
    return np.array(sums.first()["sums"], kind)


def whitened(items: DataFrame, components: int = 4) -> DataFrame:
    """The main components of every vector in ``embedding``, scaled to variance one.

    Entries are rounded down to whole steps of 1/256. Mean and covariance are
    those of the distinct vectors that this gives, so copies don't weigh more.

    Returns one row per vector and component, with ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (the sum
    of squares of n times the vector less the sums of all; null if it exceeds 64
    bits), ``whitened``, ``explained`` (the component's part of all variance) and
    ``identity_error`` (how far the covariance of ``whitened``, measured over the
    distinct vectors, is from the identity).

    Vectors that are null or hold null, infinite or undefined entries are left
    out. Vectors shorter than the longest one count as if filled up with zeros.
    Repeated rows each have their result. Components without variance are left
    out, so equal vectors, or a single one, give no rows. Extra columns are ignored.
    """
    usable = items.filter(is_finite(F.col("embedding"))).select("vec_id", stepped(F.col("embedding")).alias("x"))
    schema = T.StructType([items.schema["vec_id"], *T.StructType.fromDDL(RESULT)])
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not width:
        return items.sparkSession.createDataFrame([], schema)

    # Sums of the upper and the lower 32 bits can't overflow.
    high, low = total(distinct, width, lambda x: np.stack([x >> 32, x & 0xFFFFFFFF]).sum(1)).reshape(2, width).tolist()
    sums = [(h << 32) + l for h, l in zip(high, low)]
    mean = np.array([s / n for s in sums])

    def squares(rows: np.ndarray) -> np.ndarray:
        return rows.T @ rows

    covariance = total(distinct, width, lambda x: squares(x - mean)).reshape(width, width) / n
    variance = float(np.trace(covariance))
    rank = Spectrum(covariance).above(LEAST * variance) if variance > 0 else 0
    if not rank:
        return items.sparkSession.createDataFrame([], schema)
    values, vectors = largest_eigenpairs(covariance, min(components, rank))
    scaled = vectors / np.sqrt(values)

    with_ones = lambda x: np.column_stack([(x - mean) @ scaled, np.ones(len(x))])
    moments = total(distinct, width, lambda x: squares(with_ones(x))).reshape(len(values) + 1, -1) / n
    left = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(len(values))
    constants = [values / variance, np.full(len(values), np.abs(left).max())]
    largest = max(map(abs, sums))

    def project(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow:
            x, k = matrix(batch.column("x"), width), len(values)
            fits = width * (n * int(np.abs(x).max(initial=0)) + largest) ** 2 < 2**63
            kind = np.int64 if fits else object  # whole numbers of any size
            deviation = ((n * x.astype(kind) - np.array(sums, kind)) ** 2).sum(1)
            deviation = pa.array([d if d < 2**63 else None for d in deviation.tolist()], pa.int64())
            each = np.repeat(np.arange(len(x)), k)
            columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(each), n), deviation.take(pa.array(each))]
            columns += [((x - mean) @ scaled).ravel(), *(np.tile(c, len(x)) for c in constants)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(each)), *map(pa.array, columns)], schema.names)

    return usable.mapInArrow(project, schema)
