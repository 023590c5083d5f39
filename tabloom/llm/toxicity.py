"""Toxicity scores from a sparse logistic regression over hashed word features.

The features of a text are its words, word pairs and pairs that skip a word,
hashed into a fixed number of slots. FTRL-proximal learning gives each slot its
own rate and keeps a weight at zero until the evidence exceeds an L1 penalty,
so the model is a short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.words import MIX, bare_word_hash, filled, hashes, mix, spaced_words, text_batches

#: Slots are numbered with so many bits; slot 0 is the intercept.
BITS = 20
#: Most documents that a model is fitted on; of more, a random sample by id is used.
SAMPLE = 10_000
EPOCHS = 8
BATCH = 6 << 20


def features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct slots of each text's words, pairs and skipping pairs, and the intercept's."""
    words, offsets = spaced_words(filled(texts))
    codes = hashes(words, bare_word_hash)
    out = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        own = codes[a:b]
        pairs, skips = own[:-1] * MIX + own[1:], own[:-2] * MIX - own[2:]
        slots = mix(np.concatenate([own, pairs, skips])) >> np.uint64(64 - BITS)
        out.append(np.unique(np.append(slots, np.uint64(0))).astype(np.int32))
    return out


class Ftrl:
    """Logistic regression with per-slot learning rates and an L1 penalty."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def learn(self, at: np.ndarray, label: int) -> None:
        """Take one step on a document with the slots ``at``."""
        w, n = self.weights(at), self.n[at]
        slope = probability(w.sum()) - label
        grown = n + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[at] = grown


def probability(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Slots and weights of a model that tells toxic documents (label 1) from others (0).

    ``labels`` has ``doc_id`` and ``toxic``; null labels are not used, and of
    several for one document the largest counts. At most about ``sample``
    documents are used, chosen by a hash of their id. Their features are
    computed in parallel, and one task then learns from them in a fixed order.
    Without any labels every weight is zero, and every score 0.5.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def slots(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(arrow, BATCH):
            lists = pa.array(features(batch.column("text")), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("toxic"), lists], ["place", "toxic", "slots"])

    def learn(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(place, toxic, at) for b in arrow for place, toxic, at in zip(*(b.column(k).to_numpy(zero_copy_only=False) for k in range(3)))]
        rows.sort(key=lambda row: row[:2])
        model = Ftrl()
        for _ in range(EPOCHS):
            for _, toxic, at in rows:
                model.learn(at, toxic)
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(weights[kept])], ["slot", "weight"])

    place = F.xxhash64("doc_id", "text").alias("place")
    sampled = docs.select("doc_id", "text").join(known, "doc_id").select(place, "toxic", "text")
    table = sampled.mapInArrow(slots, "place long, toxic int, slots array<int>").repartition(1)
    found = table.mapInArrow(learn, "slot int, weight double").toPandas()
    return {"slot": found["slot"].to_numpy(), "weight": found["weight"].to_numpy()}


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the text is toxic.

    A column of that name is replaced. Null texts score as empty ones.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[shared.value["slot"]] = shared.value["weight"]
        for batch in text_batches(arrow, BATCH):
            margins = np.array([weights[at].sum() for at in features(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probability(margins))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.5)).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score
    of 0.5 on), one row per input row, repeated rows included. Null texts score
    as empty ones, and rows without a doc_id are not held out.
    """
    model = fit(docs, labels.filter(~held_out()))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents that are predicted to be toxic.

    Every row is judged by its text alone: repeated rows stay or go together,
    and null texts are judged as empty ones. A text with a score of exactly 0.5
    stays: nothing was learned about it, as is so for all texts without labels.
    """
    model = fit(docs, labels.filter(~held_out()))
    scored = score(docs.withColumn("_kept", F.struct(*docs.columns)).select("_kept", "text"), model)
    return scored.filter("score <= 0.5").select("_kept.*")
