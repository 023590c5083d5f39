"""Exact duplicates: one text stays of every group of equal texts.

Texts are combined in three steps, each of which compares full contents:
within each task, then by digest and salt, then the salts' winners by digest.
A text that a third of all rows share therefore reaches each later step as one
row per task or salt, and its rows find their group without a shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.skew import join_counted
from tabloom.llm.storage import stored

SALTS = 16


def folded(text: Column) -> Column:
    """The text as it is compared: '' for null, A-Z in lower case, all else as it is."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def duplicate_groups(docs: DataFrame, digest=sha256_digest, salts: int = SALTS) -> DataFrame:
    """Each row's place in its group of equal texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest doc_id of
    the group; null if all are null), ``group_size``, ``kept`` and ``digest``.
    Null texts equal empty ones. Rows that repeat a doc_id count in
    ``group_size``, and are all kept if that doc_id is the group's. Extra
    columns are ignored. Two texts with one digest stay apart.
    """
    rows = docs.select(F.col("doc_id"), folded(F.col("text")).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts))).groupBy("digest", "salt", "content")
    winners = salted.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    texts = winners.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    groups = texts.groupBy("digest").agg(
        F.count("*").alias("contents"),
        F.max("keep_id").alias("keep_id"),
        F.max("group_size").alias("group_size"),
    )
    groups = stored(groups, "exact-groups")
    shared = groups.filter("contents > 1").select("digest")
    ids = stored(rows.select("doc_id", "digest"), "exact-digests")
    sole = groups.filter("contents = 1").drop("contents")
    placed = join_counted(ids, sole, ["digest"], "group_size")
    if not shared.isEmpty():
        apart = rows.join(shared, "digest").join(texts.join(shared, "digest"), ["digest", "content"])
        placed = placed.unionByName(apart.drop("content"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return placed.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and one row of every group of equal texts.

    The row with the largest doc_id stays; of rows equal in text and doc_id, one.
    A text whose rows all lack a doc_id keeps one of them.
    """
    chosen = F.struct("doc_id", "digest").alias("_row")
    kept = duplicate_groups(docs).filter("kept").select(chosen).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_all"), F.struct("doc_id", sha256_digest(folded(F.col("text"))).alias("digest")).alias("_row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select("_all.*")
