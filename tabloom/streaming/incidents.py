"""Connections recognised as attacks, joined into incidents as they arrive.

Rows of one attack that lie at most half an hour apart belong to one incident.
All rows of an attack within one half hour of the clock therefore do, whatever
their order, so it suffices to keep the first and last time and the number of
rows of each such half hour. Later rows, also those stamped days earlier, change
their half hour alone, and incidents are joined from the half hours on reading.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.session import path_exists
from tabloom.spec import CONNECTIONS, FeatureSpec
from tabloom.streaming.jobs import finish, score_stream, stream_source

#: Longest time between two rows of an incident, in microseconds.
GAP = 30 * 60 * 1_000_000
#: Predicted labels that are no attack.
HARMLESS = ("normal",)

SPANS = "attack string, zone long, started_at timestamp, ended_at timestamp, connections long"


def spans(rows: DataFrame) -> DataFrame:
    """Rows or spans with ``zone``, the half hour they lie in, reduced to one span per attack and zone."""
    return rows.groupBy("attack", "zone").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("connections").alias("connections")
    )


def incidents(spanned: DataFrame) -> DataFrame:
    """Spans joined into incidents: attack, started_at, ended_at and connections.

    An attack's spans are at most one per half hour, so they can be put in order together.
    """
    in_order = Window.partitionBy("attack").orderBy("zone")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = spanned.withColumn("new", F.coalesce((pause > GAP).cast("int"), F.lit(1)))
    numbered = numbered.withColumn("incident", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("attack", "incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("connections").alias("connections")
    ).drop("incident")


def _version(state: str, batch_id: int) -> str:
    return f"{state}/batch={batch_id}"


def latest_spans(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The spans that the last trigger wrote, or the last one before a given trigger."""
    if not path_exists(spark, state):
        return spark.createDataFrame([], SPANS)
    written = spark.read.schema(f"{SPANS}, batch long").parquet(state)
    if before is not None:
        written = written.filter(F.col("batch") < before)
    latest = written.agg(F.max("batch")).first()[0]
    return written.filter(F.col("batch") == F.lit(latest)).drop("batch")


def run_incidents(
    spark: SparkSession, source: str, state: str, checkpoint: str, fitted: PipelineModel,
    spec: FeatureSpec = CONNECTIONS, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score everything that has arrived and return all incidents so far.

    Every trigger writes the spans of all rows up to then beside those of the
    trigger before. A trigger that is repeated after a failure starts from the same
    spans again, and the checkpoint remembers the keys seen, so no row is lost or
    counted twice, also if it was delivered twice.
    """
    scored = score_stream(stream_source(spark, source, max_files_per_trigger), fitted, spec)
    attacks = scored.filter(F.col("predicted_label").isNotNull() & ~F.col("predicted_label").isin(*HARMLESS))
    rows = attacks.dropDuplicates([spec.key]).select(
        F.col("predicted_label").alias("attack"),
        F.expr(f"unix_micros(captured_at) div {GAP}").alias("zone"),
        F.col("captured_at").alias("started_at"),
        F.col("captured_at").alias("ended_at"),
        F.lit(1).cast("long").alias("connections"),
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        earlier = latest_spans(batch.sparkSession, state, before=batch_id)
        spans(earlier.unionByName(batch)).write.mode("overwrite").parquet(_version(state, batch_id))

    finish(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return incidents(latest_spans(spark, state))
