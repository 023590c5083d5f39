"""Stretches of a text in which a group of words repeats over and over.

Periods of up to :data:`SHORT` words are found by comparing every word with the
one a period later. Longer periods are found at scales that double. At each
scale, hashes of the words that follow select a synchronising set: positions
chosen by what stands there alone, so a repeated passage has the same positions
selected in each of its copies. Selected positions with the same context, one
next to the other, propose their distance as a period. Regions that a much
shorter period fills are left out of the set, since an earlier scale has found
them. Every proposal is then extended word by word as far as the period holds.

For a run of period p that holds at least four periods, the scale s with
s <= p < 2 s always proposes p: one of its first s positions is selected, and so
is the one a period later, with equal contexts of 2 s words inside the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.words import MIX, filled, flat_words, mix, text_batches

#: A run holds its period at least so many times, and at least so many words.
POWER, LEAST = 4, 6
#: Longest period that is looked for at every word; the first scale is one more.
SHORT = 3
#: Bytes of text that are searched together; a longer text has a batch of its own.
BATCH = 4 << 20
NONE = np.uint64(2**64 - 1)

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def short_runs(codes: np.ndarray, ends: np.ndarray, period: int) -> np.ndarray:
    """Start, end and period of all runs of one short period."""
    at = np.arange(max(0, len(codes) - period))
    same = (codes[at] == codes[at + period]) & (at + period < ends[at])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2] + period
    return np.stack([start, end, np.full(len(start), period)], 1)[end - start >= POWER * period]


def synchronising(names: np.ndarray, left_out: np.ndarray, ends: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose name is the smallest of the next ``scale``, or that stand ``scale`` before such a one.

    ``names`` identify the ``scale`` words from each position on. Only positions
    with 2 * ``scale`` words before the end of their text are returned.
    """
    at = np.arange(len(names))
    key = np.where(left_out | (at + scale > ends), NONE, names)
    least, width = key, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    first, last = key[:-scale], key[scale:]
    least = np.minimum(least[:-1], last)
    return np.flatnonzero((least != NONE) & ((least == first) | (least == last)) & (at[:-scale] + 2 * scale <= ends[:-scale]))


def proposals(chosen: np.ndarray, contexts: np.ndarray, ends: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions with a period of ``scale`` to 2 * ``scale`` - 1 words that holds for the next three periods.

    ``contexts`` identify the 2 * ``scale`` words from each position on. The
    result is ordered by period, then by position.
    """
    order = chosen[np.argsort(contexts[chosen], kind="stable")]
    a, b = order[:-1], order[1:]
    period = b - a
    near = (contexts[a] == contexts[b]) & (period >= scale) & (period < 2 * scale) & (b + 2 * period <= ends[a])
    a, period = a[near], period[near]
    later = a + 2 * (period - scale)
    holds = contexts[later] == contexts[later + period]
    a, period = a[holds], period[holds]
    order = np.lexsort((a, period))
    return a[order], period[order]


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of two equally long arrays are the same."""
    at, step = 0, 64
    while at < len(a):
        other = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(other):
            return at + int(other[0])
        at, step = at + step, 2 * step
    return len(a)


def extended(codes: np.ndarray, offsets: np.ndarray, at: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Start, end and period of the longest stretch around each proposal; proposals inside one are passed over."""
    found = []
    place = periods * len(codes) + at
    k = 0
    while k < len(at):
        i, p = int(at[k]), int(periods[k])
        text = np.searchsorted(offsets, i, side="right")
        begin, stop = int(offsets[text - 1]), int(offsets[text])
        end = i + p + common(codes[i : stop - p], codes[i + p : stop])
        start = i - common(codes[begin:i][::-1], codes[begin + p : i + p][::-1])
        if end - start >= POWER * p:
            found.append((start, end, p))
        k = max(k + 1, int(np.searchsorted(place, p * len(codes) + end - p)))
    return np.array(found, np.int64).reshape(-1, 3)


def all_runs(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of every run in texts that stand one after another, by start, then period.

    ``codes`` number the words, ``offsets`` are the texts' starts and the end of
    the last. Fastest with long texts first, as short ones have no long periods.
    """
    lengths = np.diff(offsets)
    ends = np.repeat(offsets[1:], lengths)
    found = np.concatenate([short_runs(codes, ends, p) for p in range(1, SHORT + 1)])
    scale = 1
    names = mix(codes.astype(np.uint64) + MIX)
    while True:
        long = np.flatnonzero(lengths >= POWER * scale)
        if not len(long):
            break
        names = names[: offsets[long[-1] + 1]]
        contexts = np.zeros_like(names)
        contexts[:-scale] = mix(names[:-scale] * MIX + names[scale:])
        if scale > SHORT:
            filled_by = found[(found[:, 2] * POWER <= scale) & (found[:, 1] <= len(names))]
            left_out = covered(len(names), filled_by[:, 0], np.maximum(filled_by[:, 1] - scale + 1, filled_by[:, 0]))
            chosen = synchronising(names, left_out, ends[: len(names)], scale)
            found = np.concatenate([found, extended(codes, offsets, *proposals(chosen, contexts, ends, scale))])
        names, scale = contexts, 2 * scale
    # A run that was also found with a multiple of its period counts once.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    found = found[first & (found[:, 1] - found[:, 0] >= LEAST)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def searched(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without their repetitions."""
    words, offsets = flat_words(pc.ascii_split_whitespace(filled(texts)))
    found = all_runs(words.dictionary_encode().indices.to_numpy(), offsets)
    start, end, period = found.T
    home = np.searchsorted(offsets, start, side="right") - 1
    columns = [pa.array(x) for x in (start - offsets[home], end - start, period)]
    runs = pa.StructArray.from_arrays(columns, [f.name for f in RUNS.elementType])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(home, np.arange(len(offsets))), pa.int32()), runs)
    kept = ~covered(len(words), start + period, end)
    left = np.concatenate([[0], np.cumsum(kept)])[offsets]
    words = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)).cast(pa.string()))
    return runs, pc.binary_join(words, " ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated word groups in every text.

    A run is a stretch of words in which each word equals the one ``period``
    words later, for the smallest such period, and that no neighbouring word
    extends. It holds at least :data:`POWER` periods and :data:`LEAST` words.

    Returns one row per input row: ``doc_id``, ``runs`` (an array of start,
    length and period in words, by start, then period) and ``collapsed`` (the
    words joined by single spaces, without those that only repeat a run's first
    period). Words are separated by ASCII white space and compared exactly.
    Null texts count as empty: no runs, and '' left. Repeated rows each have
    their result; extra columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def search(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(arrow, BATCH):
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
            batch = batch.take(pc.array_sort_indices(sizes, order="descending"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *searched(batch.column("text"))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every text, and digests of all its runs and of what is left without repetitions.

    Of equally long runs the first counts, then the one with the shortest
    period. Texts without runs have nulls there. The digests are SHA-256 of
    ``start,length,period`` lines and of the collapsed text, for comparing two
    searches.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.n").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.n div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
