"""Prepare a corpus for training: clean, deduplicate, mix and encode it.

Every stage takes the session, the documents that the stage before it kept and
the data folder. Its result is written as Parquet and read again as the next
stage's documents. A stage returns all columns of its documents, those that it
doesn't know included; only the last one leaves out the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from tabloom.llm.queries import word_vocabulary
from tabloom.llm.storage import finished
from tabloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that a model fitted on the folder's labels predicts to be toxic.

    Null texts are judged as empty ones. Without labels all documents stay.
    """
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of equal texts, so of all null and empty texts together one, too."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates; texts without words have none and stay."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until source shares follow the square root of their size."""
    return mixing.mix(docs, mixing.smoothed_rates(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, ready for training."""
    return bpe.encode(docs, word_vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the folder's ``documents``.

    Once a stage is written, the tables that led to it are removed, so only the
    last stage's result stays in the checkpoint folder. If a stage fails, the
    tables written so far stay.
    """

    def after(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, data_dir, "documents")
        *earlier, (name, stage) = stages
        return finished(lambda: stage(spark, after(earlier), data_dir), name.replace(" ", "-"))

    return after(STAGES)
