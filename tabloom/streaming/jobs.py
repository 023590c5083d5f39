"""Structured Streaming jobs: continuous cleaning, running category counts,
and scoring with a classifier fitted once.

Each job reads its source as a file stream (files are taken in arrival order),
keeps its progress in a checkpoint under ``spark.checkpoint.dir`` and writes to
an exactly-once sink beside it, so stopping and restarting a job at any point
neither loses nor repeats rows. ``run_*`` functions process everything that has
arrived and stop (``availableNow``); ``start_*`` functions return the running
query for continuous operation.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabloom.functions.casts import fill_categorical_value
from tabloom.operators.cleaning import clean
from tabloom.operators.model import PREDICTION, predicted_label
from tabloom.session import is_directory, path_exists
from tabloom.spec import CONNECTIONS, VIEWING, FeatureSpec


# Files taken per micro-batch, so a large backlog is processed in bounded steps.
MAX_FILES_PER_TRIGGER = 1000


def stream_source(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder that receives files, or one file).

    The schema is taken from the files already there; a single file is named by
    a one-name glob, since a file stream watches folders. Files are taken
    oldest first, at most ``max_files_per_trigger`` per micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not is_directory(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def _append(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait until a query that ends by itself is done; raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- cleaning


def clean_stream(events: DataFrame, spec: FeatureSpec = VIEWING) -> DataFrame:
    """Clean every arriving row on its own: no drop, no dedup, no lateness wait."""
    return clean(events, spec)


def start_clean(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    spec: FeatureSpec = VIEWING, available_now: bool = False,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start appending cleaned rows of ``source`` to the Parquet table ``sink``."""
    events = stream_source(spark, source, max_files_per_trigger)
    return _append(clean_stream(events, spec), sink, checkpoint, available_now)


def _sink_table(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The sink's committed rows, or an empty table if nothing was written yet."""
    if path_exists(spark, sink):
        return spark.read.schema(schema).parquet(sink)
    return spark.createDataFrame([], schema)


def run_clean(
    spark: SparkSession, source: str, sink: str, checkpoint: str, spec: FeatureSpec = VIEWING
) -> DataFrame:
    """Clean everything that has arrived, then return the whole sink table."""
    query = start_clean(spark, source, sink, checkpoint, spec, available_now=True)
    finish(query)
    return _sink_table(spark, sink, clean_stream(stream_source(spark, source), spec).schema)


# ---------------------------------------------------------- category counts


def category_count_stream(events: DataFrame, spec: FeatureSpec = VIEWING) -> DataFrame:
    """Running row counts per (column_name, value): the categorical features
    after imputation and the label as stored (NULL counted as NULL)."""
    cols = list(spec.categorical) + [spec.label]
    values = events.select(
        *[fill_categorical_value(c).alias(c) for c in spec.categorical],
        F.col(spec.label).cast("string").alias(spec.label),
    )
    stacked = values.unpivot(ids=[], values=cols, variableColumnName="column_name",
                             valueColumnName="value")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def _write_counts(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each trigger writes the complete counts into its own partition;
        # re-running a trigger after a failure overwrites that partition only.
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    return write


def start_category_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    spec: FeatureSpec = VIEWING, available_now: bool = False,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start keeping running counts; each trigger publishes the full counts."""
    counts = category_count_stream(stream_source(spark, source, max_files_per_trigger), spec)
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_counts(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


COUNTS_SCHEMA = "column_name string, value string, rows bigint"


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts published by the latest trigger (empty before the first one)."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    table = spark.read.schema(f"{COUNTS_SCHEMA}, batch_id bigint").parquet(sink)
    latest = table.agg(F.max("batch_id").alias("b")).first()["b"]
    return table.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def run_category_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, spec: FeatureSpec = VIEWING
) -> DataFrame:
    """Count everything that has arrived, then return the latest counts."""
    finish(start_category_counts(spark, source, sink, checkpoint, spec, available_now=True))
    return latest_counts(spark, sink)


# ------------------------------------------------------------------ scoring


def score_stream(events: DataFrame, fitted: PipelineModel, spec: FeatureSpec = CONNECTIONS) -> DataFrame:
    """Clean and score arriving rows: key, capture time, label, predicted class
    index and its label text (NULL for the extra NULL-or-unseen class)."""
    cleaned = clean(events, spec, carry=["captured_at"])
    scored = fitted.transform(cleaned)
    return scored.select(
        spec.key,
        "captured_at",
        spec.label,
        F.col(PREDICTION).alias("prediction"),
        predicted_label(fitted).alias("predicted_label"),
    )


def start_scoring(
    spark: SparkSession, source: str, sink: str, checkpoint: str, fitted: PipelineModel,
    spec: FeatureSpec = CONNECTIONS, available_now: bool = False,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start appending scored rows of ``source`` to the Parquet table ``sink``."""
    scored = score_stream(stream_source(spark, source, max_files_per_trigger), fitted, spec)
    return _append(scored, sink, checkpoint, available_now)


def run_scoring(
    spark: SparkSession, source: str, sink: str, checkpoint: str, fitted: PipelineModel,
    spec: FeatureSpec = CONNECTIONS,
) -> DataFrame:
    """Score everything that has arrived, then return the whole sink table."""
    finish(start_scoring(spark, source, sink, checkpoint, fitted, spec, available_now=True))
    return _sink_table(spark, sink, score_stream(stream_source(spark, source), fitted, spec).schema)
