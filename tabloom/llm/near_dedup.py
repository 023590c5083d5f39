"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, and its sketch holds the set's
smallest element under each of many random orders. Two sets share such an
element with a probability equal to their similarity. Independent trees branch
the documents by these elements: each tree starts from one, and a node that is
still large branches again on elements that its path selects. Documents that
meet in a node are compared: in every node with the node's first document, and
in small nodes exhaustively.

Groups of copies can be huge. So sets that are equal are compared once, links
to first documents are joined into components before the exhaustive step, and
that step only looks for links between different components: each small node is
compared inside one task, which gives at most one link per member. Every link
is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.graph import components
from tabloom.llm.storage import stored
from tabloom.llm.words import filled, grams, hashes, mix, spaced_words, text_batches

#: Elements in a sketch. An estimate from so many has a standard error of at most 0.045.
SKETCH = 128
#: Trees. A pair of similarity 0.8 shares the first element of at least one with probability 1 - 0.2^16.
#: In nodes that branch, it stays together in fewer trees: it meets with probability 0.9999 after one
#: branching and 0.99 after four.
TREES = 16
#: Nodes with at most so many documents, and shingles in them, are compared without further branching.
SMALL = 1 << 12
SMALL_SHINGLES = 1 << 20
#: Branchings after which a node that is still large is compared block by block.
DEPTH = 4
#: Standard errors by which an estimate may fall short before a pair is not confirmed on the full sets.
MARGIN = 4
BATCH = 6 << 20


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after another, and how many each has."""
    flat, offsets = spaced_words(filled(texts))
    codes, starts = grams(hashes(flat), offsets, words)
    sets = [np.unique(codes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.fromiter(map(len, sets), np.int64, len(sets))


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, set size, a 128-bit digest of the set, and its sketch (null for an empty set)."""
    orders = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(arrow, BATCH):
            codes, counts = shingle_sets(batch.column("text"), words)
            there = np.flatnonzero(counts)
            digests, sketch = np.zeros((2, len(counts)), np.int64), np.zeros((len(there), SKETCH), np.int32)
            if len(there):
                first = (np.cumsum(counts) - counts)[there]
                digests[0, there] = np.add.reduceat(codes, first).view(np.int64)
                digests[1, there] = np.add.reduceat(mix(codes), first).view(np.int64)
                short = (codes >> np.uint64(32)).astype(np.uint32)
                for k, order in enumerate(orders):
                    sketch[:, k] = np.minimum.reduceat(short * order, first).view(np.int32)
            ends = np.append(0, np.cumsum(np.where(counts, SKETCH, 0))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(sketch.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (counts, *digests)), lists], names)

    names = ["doc_id", "n_shingles", "digest1", "digest2", "sketch"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, digest1 long, digest2 long, sketch array<int>"
    )


def near_enough(similarity: float) -> float:
    """How many elements two sketches agree on at least, if the sets may be that similar.

    The share of elements on which sketches agree estimates the sets' similarity.
    """
    return SKETCH * (similarity - MARGIN * (similarity * (1 - similarity) / SKETCH) ** 0.5)


def sketch_rows(column: pa.Array) -> np.ndarray:
    """A column of sketches as one row each."""
    return column.flatten().to_numpy().reshape(-1, SKETCH)


def likely(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches ``sketch_a`` and ``sketch_b`` allow the similarity asked for."""

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow:
            agree = (sketch_rows(batch.column("sketch_a")) == sketch_rows(batch.column("sketch_b"))).sum(1)
            yield batch.select(["a", "b"]).filter(pa.array(agree >= near_enough(similarity)))

    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, pairs.select("a", "b").schema)


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the documents whose ids the one column of ``ids`` lists.

    The ids are stored first, so Spark knows how few they are and leaves out all
    other texts before a join moves them.
    """
    wanted = stored(ids.toDF("id").distinct(), "wanted-ids")
    return docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id", "left_semi")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have the similarity asked for."""

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in arrow:
            for batch in text_batches(iter([whole]), BATCH, "text_a"):
                (one, n), (two, m) = (shingle_sets(batch.column(c), words) for c in ("text_a", "text_b"))
                sides = zip(np.split(one, np.cumsum(n)[:-1]), np.split(two, np.cumsum(m)[:-1]))
                shared = np.fromiter((len(np.intersect1d(x, y, assume_unique=True)) for x, y in sides), np.int64, len(n))
                close = pa.array((shared > 0) & (100 * shared >= percent * (n + m - shared)))
                yield batch.select(["a", "b"]).filter(close)

    texts = texts_of(pairs.select("a").union(pairs.select("b")), docs)
    first = pairs.join(texts.toDF("a", "text_a"), "a")
    return first.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, pairs.select("a", "b").schema)


def first_nodes(sets: DataFrame) -> DataFrame:
    """Each set's place after the first branching of every tree: ``id`` and ``node``."""
    starts = F.slice("sketch", 1, TREES)
    return sets.select("id", "n_shingles", F.posexplode(starts)).select("id", "n_shingles", F.xxhash64("pos", "col").alias("node"))


def hub_pairs(nodes: DataFrame) -> DataFrame:
    """Every document with the first one of each node it is in."""
    hubs = nodes.groupBy("node").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b < last").drop("last")
    return nodes.join(hubs, "node").filter("id > b").select(F.col("id").alias("a"), "b").distinct()


def mixed_nodes(members: DataFrame) -> DataFrame:
    """Members of the nodes that hold more than one component, with the node's size.

    A size over 1 is how many times the node is too large to be compared at once.
    """
    parts = members.groupBy("node", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    size = F.greatest(F.sum("n") / SMALL, F.least(F.sum("shingles") / SMALL_SHINGLES, F.sum("n") / 2))
    about = parts.groupBy("node").agg(size.alias("size"), F.count("*").alias("parts"))
    return members.join(about.filter("parts > 1").drop("parts"), "node")


def branched(large: DataFrame, similarity: float) -> DataFrame:
    """The children of large nodes: each path selects elements so that one is shared on average."""
    chance = F.lit(1 / (similarity * SKETCH))
    places = F.filter(
        F.sequence(F.lit(0), F.lit(SKETCH - 1)), lambda at: F.pmod(F.xxhash64("node", at), F.lit(1 << 30)) < chance * (1 << 30)
    )
    picked = large.select("id", "component", "n_shingles", "sketch", "node", F.explode(places).alias("at"))
    return picked.withColumn("node", F.xxhash64("node", "at", F.get("sketch", "at"))).drop("at")


def blocked(large: DataFrame) -> DataFrame:
    """Nodes that no branching made small, cut into blocks: every two blocks of a node meet in a node of their own."""
    blocks = F.ceil(F.col("size") * 2).cast("int")
    own, other = F.pmod(F.xxhash64("id"), blocks).cast("int"), F.col("other")
    met = large.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return met.withColumn("node", F.xxhash64("node", F.least("own", other), F.greatest("own", other))).drop("own", "other")


def whole_nodes(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one node after another, from batches that are sorted by node."""
    held = None
    for batch in arrow:
        held = pa.concat_batches([held, batch]) if held else batch
        starts = np.unique(held.column("node").to_numpy(), return_index=True)[1]
        for a, b in zip(starts[:-1], starts[1:]):
            yield held.slice(a, b - a)
        held = held.slice(starts[-1]) if len(starts) else None
    if held:
        yield held


def by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node")


def near_later(k: int, sketch: np.ndarray, sizes: np.ndarray, component: np.ndarray, similarity: float) -> np.ndarray:
    """Members after the ``k``-th, of another component, that may be as similar to it."""
    later = k + 1 + np.flatnonzero(component[k + 1 :] != component[k])
    later = later[np.minimum(sizes[later], sizes[k]) >= np.maximum(sizes[later], sizes[k]) * (similarity - 1e-9)]
    return later[(sketch[later] == sketch[k]).sum(1) >= near_enough(similarity)]


def likely_members(leaves: DataFrame, similarity: float) -> DataFrame:
    """Members of small nodes that may be near-duplicates of a member from another component."""

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in whole_nodes(arrow):
            component = node.column("component").dictionary_encode().indices.to_numpy()
            sketch, sizes = sketch_rows(node.column("sketch")), node.column("n_shingles").to_numpy()
            there = np.zeros(len(sizes), bool)
            for k in range(len(sizes) - 1):
                near = near_later(k, sketch, sizes, component, similarity)
                there[near] = True
                there[k] |= len(near) > 0
            if there.any():
                yield node.filter(pa.array(there))

    leaves = leaves.select("node", "id", "component", "n_shingles", "sketch")
    return by_node(leaves).mapInArrow(run, leaves.schema)


def node_links(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join a node's components, confirmed on its members' full sets.

    One link is enough to join two components, so a node never gives more links than it has members.
    """

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in whole_nodes(arrow):
            codes, sizes = shingle_sets(node.column("text"), words)
            sets = np.split(codes, np.cumsum(sizes)[:-1])
            component = node.column("component").dictionary_encode().indices.to_numpy()
            sketch, links = sketch_rows(node.column("sketch")), []
            for k, own in enumerate(sets):
                near = near_later(k, sketch, sizes, component, percent / 100)
                near = near[sizes[near] > 0]
                if not len(near) or not len(own):
                    continue
                others = np.concatenate([sets[other] for other in near])
                same = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                shared = np.add.reduceat(same, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                for other in near[100 * shared >= percent * (sizes[near] + len(own) - shared)]:
                    if component[other] != component[k]:
                        links.append((k, other))
                        component = np.where(component == component[other], component[k], component)
            if links:
                ids = node.column("id")
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(side)) for side in zip(*links)], ["a", "b"])

    texts = members.drop("n_shingles").join(texts_of(members.select("id"), docs), "id")
    return by_node(texts).mapInArrow(run, members.select(F.col("id").alias("a"), F.col("id").alias("b")).schema)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every document.

    Texts are compared as sets of runs of ``words`` words, with A-Z in lower
    case; a text with fewer words is one run. Two documents are linked if their
    sets share at least ``percent`` percent of their union. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id
    reachable through links) and ``kept`` (true for that document).

    Null and empty texts have no shingles and are linked with nothing, as are
    rows without a doc_id. Rows that repeat a doc_id count as one document with
    several texts. Extra columns are ignored.
    """
    similarity = percent / 100
    all_sets = stored(sketched(docs, words), "sketches")
    by_set = ["n_shingles", "digest1", "digest2"]
    usable = all_sets.filter("n_shingles > 0 and doc_id is not null")
    sets = stored(usable.groupBy(*by_set).agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "sets")

    own = sets.select("id", "n_shingles", "sketch")
    nodes = first_nodes(own)
    pairs = hub_pairs(nodes).join(own.toDF("a", "n", "sketch_a"), "a").join(own.toDF("b", "m", "sketch_b"), "b")
    pairs = stored(likely(pairs.filter(F.least("n", "m") >= F.greatest("n", "m") * (similarity - 1e-9)), similarity), "pairs")
    same = usable.join(sets.drop("sketch"), by_set).filter("doc_id > id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    links = stored(confirmed(pairs, docs, words, percent).distinct(), "hub-links")
    found = stored(components(links), "components")

    component = F.coalesce("component_id", "id").alias("component")
    members = nodes.join(found, "id", "left").select("id", "node", "n_shingles", component)
    level = stored(mixed_nodes(members).join(own.drop("n_shingles"), "id"), "nodes")
    leaves = level.filter("size <= 1")
    for _ in range(DEPTH):
        level = level.filter("size > 1")
        if level.isEmpty():
            break
        level = stored(mixed_nodes(branched(level, similarity)), "nodes")
        leaves = leaves.unionByName(level.filter("size <= 1"))
    leaves = leaves.unionByName(blocked(level.filter("size > 1")))
    more = node_links(stored(likely_members(leaves, similarity), "members"), docs, words, percent)
    groups = components(links.unionByName(more).unionByName(same)).withColumnRenamed("id", "doc_id")

    component = F.coalesce("component_id", "doc_id")
    placed = all_sets.select("doc_id", "n_shingles").join(groups, "doc_id", "left").withColumn("component_id", component)
    return placed.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all its columns, and of every group of near-duplicates only the smallest doc_id.

    Documents without words or without a doc_id stay. Rows that repeat a doc_id
    count as one document and stay or go together.
    """
    gone = near_duplicates(docs, words, percent).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
