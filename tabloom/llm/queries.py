"""Corpus jobs over a data folder; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import (
    bpe,
    exact_dedup,
    hamming,
    html,
    language_model,
    mixing,
    near_dedup,
    passages,
    secrets,
    sharding,
    toxicity,
    whitening,
)
from tabloom.sources.tables import read_table


def word_vocabulary() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text, to compare two encoders."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), word_vocabulary())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=80)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with large sources damped: shares follow the square root of a source's size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.smoothed_rates(docs))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each group that stays."""
    groups = exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html.extract(read_table(spark, data_dir, "pages"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual every document's wording is, given all other documents."""
    return language_model.language_scores(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their numbers, to every twentieth one."""
    codes = read_table(spark, data_dir, "embeddings").select("vec_id", hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest(codes, codes.filter("vec_id % 20 = 0"), k=10)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents with nearly equal bytes, for equally long training jobs."""
    law = F.lit("bytes").alias("law")
    grown = F.lit(None).cast("int").alias("grown_shard")  # one more shard would move documents between all
    return sharding.sharded(read_table(spark, data_dir, "documents")).select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four main components of every embedding, scaled to variance one."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings"))
