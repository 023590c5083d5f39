"""Language-model scores from n-gram counts over the whole corpus.

A word's score is how often it follows the words before it; where that was
never seen, the score of a shorter context is taken, lowered by a constant
(stupid backoff). Counts leave out the document at hand, so a text can't vouch
for itself.

Documents are packed into blocks. Every block asks for each of its distinct
n-grams once. The requests are partitioned by the n-gram's hash, so all counts of
an n-gram meet in one place, and the totals are joined back to the blocks. Even
the most frequent n-gram is one number per block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.storage import stored
from tabloom.llm.words import MIX, filled, hashes, mix, spaced_words, text_batches

BACKOFF = 0.4
#: Bytes of text in a block.
BLOCK = 8 << 20
#: N-grams that one task counts at once, on average.
PART = 2_000_000


def packed(docs: DataFrame) -> DataFrame:
    """Blocks of documents: ``doc_id`` and ``n_words`` of each, the distinct ``words`` and each word's ``place`` there."""

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(arrow, BLOCK):
            words, offsets = spaced_words(filled(batch.column("text")))
            distinct, place = np.unique(hashes(words), return_inverse=True)
            columns = [batch.column("doc_id"), np.diff(offsets), distinct.view(np.int64), place.astype(np.int32)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *lists], names)

    names = ["block", "doc_id", "n_words", "words", "place"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block string, doc_id array<{kind}>, n_words array<long>, words array<long>, place array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def block_grams(words: np.ndarray, place: np.ndarray, sizes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for the n-gram that ends at each word, for each length up to ``order``, and where it is inside its document."""
    codes = words.view(np.uint64)[place]
    since = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, inside = [mix(codes + np.uint64(1))], [np.ones(len(codes), bool)]
    for n in range(2, order + 1):
        before = np.concatenate([np.zeros(1, np.uint64), grams[-1][:-1]])[: len(codes)]
        grams.append(mix(before * MIX + codes + np.uint64(n)))
        inside.append(since >= n - 1)
    return np.array(grams), np.array(inside)


def arrays(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Each row's list columns as numpy arrays, with the row's number first."""
    for row in range(batch.num_rows):
        yield row, *(batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in names)


def count_requests(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """The distinct n-grams of every block and their counts there, cut by hash into ``parts``."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow:
            for row, words, place, sizes in arrays(batch, "words", "place", "n_words"):
                grams, inside = block_grams(words, place, sizes, order)
                distinct, counts = np.unique(grams[inside], return_counts=True)
                ends = np.concatenate([[0], np.searchsorted(distinct, edges), [len(distinct)]]).astype(np.int32)
                used = np.flatnonzero(np.diff(ends)).astype(np.int32)
                bounds = pa.array(np.append(ends[used], ends[-1]))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(c)) for c in (distinct.view(np.int64), counts.astype(np.int32))]
                block = pa.array([batch.column("block")[row].as_py()] * len(used), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(used), block, *lists], ["part", "block", "grams", "counts"])

    return blocks.select("block", "n_words", "words", "place").mapInArrow(
        run, "part int, block string, grams array<long>, counts array<int>"
    )


def total_part(table: pa.Table) -> pa.Table:
    """The corpus totals of each request's n-grams, in the request's order."""
    grams, counts = (table.column(c).combine_chunks() for c in ("grams", "counts"))
    _, at = np.unique(grams.flatten().to_numpy(), return_inverse=True)
    totals = np.bincount(at, counts.flatten().to_numpy())[at].astype(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(grams.value_lengths())).astype(np.int32)), pa.array(totals))
    return pa.table([table.column("block"), table.column("part"), lists], ["block", "part", "totals"])


def language_scores(docs: DataFrame, order: int = 3) -> DataFrame:
    """How likely each text is under n-gram counts of all other documents.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``score``, the
    mean natural logarithm of its words' stupid-backoff scores for n-grams of up
    to ``order`` words. Higher means more usual text. Words are runs between
    white space with A-Z in lower case. A text without words, null included, has
    a null score. Every row is a document of its own, so copies and repeated rows
    make each other's wording usual. Extra columns are ignored.
    """
    # A block is large, so readers and writers get one at a time.
    blocks = stored(packed(docs), "blocks", {"parquet.block.row.count.limit": 1})
    words = blocks.agg(F.sum(F.size("place"))).first()[0] or 0
    requests = count_requests(blocks, order, max(1, words * order // PART))
    totals = requests.groupBy("part").applyInArrow(total_part, "block string, part int, totals array<long>")

    def run(asked: pa.Table, answered: pa.Table) -> pa.Table:
        answered = answered.sort_by("part")
        totals = np.concatenate([np.zeros(0, np.int64), *(chunk.flatten().to_numpy() for chunk in answered.column("totals").chunks)])
        scored = [scored_block(row, totals) for row in asked.to_batches() if row.num_rows]
        return pa.Table.from_batches(scored, schema=pa.schema([("doc_id", asked.schema.field("doc_id").type.value_type), ("n_words", pa.int64()), ("score", pa.float64())]))

    def scored_block(batch: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
        (_, distinct, place, sizes), = arrays(batch, "words", "place", "n_words")
        scores = document_scores(*block_grams(distinct, place, sizes, order), sizes, totals, words)
        return pa.RecordBatch.from_arrays([batch.column("doc_id")[0].values, pa.array(sizes), pa.array(scores, from_pandas=True)], ["doc_id", "n_words", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Grouped in Python, a task holds one block at a time, however many it has.
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(run, f"doc_id {kind}, n_words long, score double")


def document_scores(grams: np.ndarray, inside: np.ndarray, sizes: np.ndarray, totals: np.ndarray, words: int) -> np.ndarray:
    """Mean log score of each document of a block; not a number for those without words."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    hashed = grams[inside]
    # Documents ascend, so a stable sort puts the copies of an n-gram in one document side by side.
    order = np.argsort(hashed, kind="stable")
    hashed, owner = hashed[order], np.broadcast_to(doc, grams.shape)[inside][order]
    new = np.append(True, hashed[1:] != hashed[:-1])[: len(hashed)]
    first = np.flatnonzero(new | np.append(True, owner[1:] != owner[:-1])[: len(hashed)])
    own = np.diff(np.append(first, len(hashed)))
    others_have = np.zeros(len(hashed))
    others_have[order] = totals[np.cumsum(new) - 1] - np.repeat(own, own)
    counts = np.zeros(grams.shape)
    counts[inside] = others_have
    others = np.maximum(1, words - sizes)[doc]
    score = np.maximum(counts[0], 1) / others
    for n in range(1, len(grams)):
        context = np.concatenate([np.zeros(1), counts[n - 1][:-1]])[: len(doc)]
        seen = inside[n] & (counts[n] > 0)
        score = np.where(seen, counts[n] / np.maximum(context, 1), np.where(inside[n], BACKOFF * score, score))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.bincount(doc, np.log(score), len(sizes)) / sizes
