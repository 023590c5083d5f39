"""Passages that repeat across documents, also with small changes.

Documents are compared by seeds: runs of a few words, chosen so that every
longer run that two texts share has a seed in common. Each seed links its
documents to the first one that has it, so a passage in a million documents
gives a million links and not their square. That document may only quote a few
words, so documents are also linked to the first one that goes on in the same
way for as long as a part must be. The seeds that two documents share
are chained in order, with a cost for gaps, and the words of each chain are
aligned to see how much of the passage is really the same.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm.skew import join_counted
from tabloom.llm.storage import stored
from tabloom.llm.words import MIX, filled, grams, hashes, mix, spaced_words, text_batches

#: Words in a seed.
SEED = 6
#: Of so many neighbouring runs, the one with the smallest hash is a seed.
WINDOW = 10
#: What a chain loses for each word between its seeds.
GAP_COST = 0.2
#: Shortest part, in words, that two documents must share for it to count.
PART = 20
#: Share of a part's words that must be the same.
SAME = 0.8
#: Parts at most so many words apart are one passage.
APART = 10
BATCH = 6 << 20


def seeds(docs: DataFrame) -> DataFrame:
    """The ``seed`` hashes of every document and the word ``at`` which each begins.

    ``run`` is a hash of the first :data:`PART` words from there; null where the text ends before.
    """

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(arrow, BATCH):
            words, offsets = spaced_words(filled(batch.column("text")))
            codes, starts = grams(hashes(words), offsets, SEED)
            chosen = []
            for a, b, n in zip(starts[:-1], starts[1:], np.diff(offsets)):
                if n < SEED:
                    chosen.append(np.zeros(0, np.int64))
                    continue
                windows = np.lib.stride_tricks.sliding_window_view(codes[a:b], min(WINDOW, b - a))
                chosen.append(np.unique(windows.argmin(1) + np.arange(len(windows))))
            counts = np.fromiter(map(len, chosen), np.int64, len(chosen))
            at = np.concatenate([*chosen, np.zeros(0, np.int64)])
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            place, ends = at + np.repeat(starts[:-1], counts), np.repeat(starts[1:], counts)
            runs = np.zeros(len(at), np.uint64)
            for k in [*range(0, PART - SEED, SEED), PART - SEED]:  # seeds that cover the run
                runs = mix(runs * MIX + codes[np.minimum(place + k, ends - 1)])
            runs = pa.array(runs.astype(np.uint32).view(np.int32), mask=place + PART - SEED >= ends)
            columns = [ids, pa.array(codes[place].view(np.int64)), runs, pa.array(at.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "seed", "run", "at"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, seed long, run int, at int")


def ends(found: DataFrame, *keys: str) -> DataFrame:
    """First and last place of everything that several documents have, and how often it stands there."""
    place = F.struct("doc_id", "at")
    return found.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")).filter("first.doc_id < last.doc_id")


def shared_seeds(found: DataFrame) -> DataFrame:
    """Seeds in common with the first document that has them or their run: ``a``, ``b`` and the places in both, in order.

    Where the first document has a seed again, the later places are linked to
    the last document that has it, so every copy in every document has a link.
    """
    by_seed = stored(join_counted(found, stored(ends(found, "seed"), "seed-ends"), ["seed"], "n"), "seed-places")
    runs = by_seed.filter("run is not null")
    first = runs.groupBy("seed", "run").agg(F.min("first").alias("known"))
    others = stored(ends(runs, "seed", "run").join(first, ["seed", "run"]).filter("first.doc_id <> known.doc_id").drop("known"), "run-ends")
    by_run = join_counted(runs.drop("first", "last", "n"), others, ["seed", "run"], "n")
    again = F.col("doc_id") == F.col("first.doc_id")
    both = by_seed.unionByName(by_run).filter(~again | (F.col("at") > F.col("first.at")))
    both = both.select(
        F.when(again, F.col("last.doc_id")).otherwise(F.col("doc_id")).alias("a"),
        F.col("first.doc_id").alias("b"),
        F.when(again, F.col("last.at")).otherwise(F.col("at")).alias("at_a"),
        F.when(again, F.col("at")).otherwise(F.col("first.at")).alias("at_b"),
    )
    lists = both.groupBy("a", "b").agg(F.array_sort(F.collect_set(F.struct("at_a", "at_b"))).alias("seeds"))
    return lists.filter(F.size("seeds") > 1).select("a", "b", F.col("seeds.at_a").alias("at_a"), F.col("seeds.at_b").alias("at_b"))


class PrefixBest:
    """A Fenwick tree of the best value so far at or below a place."""

    def __init__(self, size: int):
        self.tree = [(0.0, -1)] * (size + 1)

    def raise_to(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.tree):
            self.tree[place] = max(self.tree[place], value)
            place += place & -place

    def best(self, below: int) -> tuple[float, int]:
        """The best value at places under ``below``."""
        found = (0.0, -1)
        while below:
            found = max(found, self.tree[below])
            below &= below - 1
        return found


def chains(at_a: np.ndarray, at_b: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chains of matching stretches (place in a, place in b, words), each in order in both texts.

    Neighbouring seeds at the same distance in both texts first become one
    stretch. A stretch extends the chain that leaves it the highest score: the
    words matched so far less the cost of the gaps.
    """
    order = np.lexsort((at_a, at_a - at_b))  # a passage that one text holds twice gives two distances in turn
    at_a, at_b = at_a[order], at_b[order]
    same = (np.diff(at_a - at_b) == 0) & (np.diff(at_a) <= WINDOW + SEED)
    first = np.flatnonzero(np.append(True, ~same))
    last = np.append(first[1:], len(at_a)) - 1
    runs = [(int(at_a[i]), int(at_b[i]), int(at_a[j] - at_a[i]) + SEED) for i, j in zip(first, last)]
    ends = sorted({b + n for _, b, n in runs})
    tree, score, before = PrefixBest(len(ends)), [0.0] * len(runs), [-1] * len(runs)
    events = sorted([(a, 1, k) for k, (a, _, _) in enumerate(runs)] + [(a + n, 0, k) for k, (a, _, n) in enumerate(runs)])
    for _, begins, k in events:
        a, b, n = runs[k]
        if begins:
            value, at = tree.best(bisect_right(ends, b))
            gain = value - GAP_COST * (a + b)
            score[k], before[k] = (n + gain, at) if at >= 0 and gain > 0 else (n, -1)
        else:
            tree.raise_to(bisect_right(ends, b + n) - 1, (score[k] + GAP_COST * (a + b + 2 * n), k))
    out, used = [], set()
    for k in sorted(range(len(runs)), key=score.__getitem__, reverse=True):
        chain = []
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(runs[k])
            k = before[k]
        if chain:
            out.append(chain[::-1])
    return out


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are the same from the beginning on."""
    n = min(len(a), len(b))
    return int(np.argmin(np.append(a[:n] == b[:n], False)))


def same_parts(chain: list[tuple[int, int, int]], a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Where the chain's parts that are mostly the same begin and end in both texts.

    Both ends of a part grow while the words agree; between stretches the words
    are aligned. Usually the whole chain is one part. If too little of it is the
    same, every run of its stretches that passes by itself is a part, without
    ends that add more gap than words.
    """
    (a0, b0, _), (a1, b1, n) = chain[0], chain[-1]
    a1, b1 = a1 + n, b1 + n
    gaps = [(a[x + n : u], b[y + n : v]) for (x, y, n), (u, v, _) in zip(chain, chain[1:])]
    inner = [SequenceMatcher(None, x.tolist(), y.tolist(), autojunk=False).get_matching_blocks() for x, y in gaps]
    filled_in = [0, *(sum(m.size for m in found) for found in inner)]
    before, after = agreeing(a[:a0][::-1], b[:b0][::-1]), agreeing(a[a1:], b[b1:])
    words = sum(n for _, _, n in chain) + sum(filled_in) + before + after
    if words >= PART and words >= SAME * (max(a1 - a0, b1 - b0) + before + after):
        return [(a0 - before, a1 + after, b0 - before, b1 + after)]
    if words < PART or len(chain) == 1:
        return []
    at_a, at_b, n = np.array(chain).T
    end_a, end_b, filled_in = at_a + n, at_b + n, np.array(filled_in)
    back = np.array([before, *(agreeing(x[::-1], y[::-1]) for x, y in gaps)])
    ahead = np.array([*(agreeing(x, y) for x, y in gaps), after])
    unlike = np.array([0, *(len(x) + len(y) for x, y in gaps)]) - 2 * filled_in
    same = np.cumsum(n + filled_in)
    score = same - GAP_COST * np.cumsum(unlike)
    parts, reached = [], -1
    for i in range(len(n)):
        words = same[i:] - same[i] + n[i] + back[i] + ahead[i:]
        span = np.maximum(end_a[i:] - at_a[i], end_b[i:] - at_b[i]) + back[i] + ahead[i:]
        ends_well = score[i:] >= np.maximum.accumulate(score[i:])
        begins_well = np.minimum.accumulate((score - n)[i:]) >= score[i] - n[i]
        passing = np.flatnonzero((words >= PART) & (words >= SAME * span) & ends_well & begins_well)
        if len(passing) and i + passing[-1] > reached:
            reached = i + int(passing[-1])
            grown = int(ahead[reached])
            parts.append((at_a[i] - back[i], end_a[reached] + grown, at_b[i] - back[i], end_b[reached] + grown))
        if reached == len(n) - 1:
            break
    return parts


def shared_parts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Parts that documents share with another one: ``doc_id``, ``start`` and ``end`` in words."""

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in arrow:
            for batch in text_batches(iter([whole]), BATCH, "text_a"):
                sides = [spaced_words(filled(batch.column(c))) for c in ("text_a", "text_b")]
                (a, at), (b, bt) = ((hashes(words), offsets) for words, offsets in sides)
                rows = []
                for k, (x, y) in enumerate(zip(batch.column("at_a"), batch.column("at_b"))):
                    one, two = a[at[k] : at[k + 1]], b[bt[k] : bt[k + 1]]
                    x, y = (s.values.to_numpy() for s in (x, y))
                    if max(x) + SEED > len(one) or max(y) + SEED > len(two):
                        continue  # another text under the same id
                    for chain in chains(x, y):
                        for a0, a1, b0, b1 in same_parts(chain, one, two):
                            rows += [(0, k, a0, a1), (1, k, b0, b1)]
                side, k, start, end = np.array(rows, np.int32).reshape(-1, 4).T
                ids = pa.chunked_array([batch.column("a"), batch.column("b")]).take(pa.array(side * np.int64(batch.num_rows) + k))
                yield pa.RecordBatch.from_arrays([ids.combine_chunks(), pa.array(start), pa.array(end)], ["doc_id", "start", "end"])

    texts = docs.select("doc_id", "text")
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, start int, end int")


def joined_parts(parts: DataFrame) -> DataFrame:
    """Parts as passages: those of a document that overlap or nearly touch become one."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = parts.withColumn("begins", F.coalesce((F.col("start") > reached + APART).cast("int"), F.lit(1)))
    numbered = begins.withColumn("passage", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("passage")


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Every passage of at least ``least`` words that also stands in another document.

    Returns ``doc_id``, ``start`` and ``end`` (words from the beginning of the
    text, end exclusive) and ``n_words``. A passage may combine parts that
    repeat in different documents. All its copies are listed, the first one too.
    Where earlier documents have only parts of a passage, up to :data:`WINDOW` words
    at each of its ends may be missing.
    Words are runs between white space with A-Z in lower case. Null and empty
    texts, and rows without a doc_id, have no passages; passages that repeat
    only inside one document don't count. Extra columns are ignored.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    pairs = stored(shared_seeds(stored(seeds(docs), "seeds")), "shared-seeds")
    passages = joined_parts(shared_parts(pairs, docs).distinct())
    return passages.withColumn("n_words", F.col("end") - F.col("start")).filter(F.col("n_words") >= least)
