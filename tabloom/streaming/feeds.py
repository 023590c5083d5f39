"""Streaming jobs over the tables of a data folder, run to completion.

Each job keeps its checkpoint and sink in a state folder. By default that is a
new one under ``spark.checkpoint.dir``, so the result is that of the whole
source. Given the folder of an earlier run, a job resumes there: rows already
processed are neither lost nor processed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans import connections, viewing
from tabloom.plans import duckdb_text as sql
from tabloom.plans.fitted import fitted_once
from tabloom.sources.tables import table_path
from tabloom.session import fresh_path
from tabloom.spec import CONNECTIONS, VIEWING
from tabloom.streaming import jobs
from tabloom.streaming.incidents import run_incidents


def _paths(spark: SparkSession, job: str, state: str | None) -> tuple[str, str]:
    root = state or fresh_path(spark, f"streams/{job}")
    return f"{root}/sink", f"{root}/checkpoint"


def streaming_viewing_clean(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Viewing events cleaned as they arrive and appended to a sink table."""
    source = table_path(data_dir, "viewing_log")
    sink, checkpoint = _paths(spark, "viewing_clean", state)
    return jobs.run_clean(spark, source, sink, checkpoint, VIEWING)


STREAMING_VIEWING_CLEAN_SQL = viewing.VIEWING_CLEAN_SQL


def streaming_category_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running value counts of the viewing categories and the plan label."""
    source = table_path(data_dir, "viewing_log")
    sink, checkpoint = _paths(spark, "category_counts", state)
    return jobs.run_category_counts(spark, source, sink, checkpoint, VIEWING)


STREAMING_CATEGORY_COUNTS_SQL = (
    "WITH x AS (SELECT "
    + ", ".join(f"coalesce({c}, 'unknown') AS {c}" for c in VIEWING.categorical)
    + f", {VIEWING.label} FROM viewing_log) "
    + "SELECT column_name, value, count(*) AS rows FROM ("
    + sql.stacked([*VIEWING.categorical, VIEWING.label], "x")
    + ") GROUP BY column_name, value"
)


def streaming_connection_scoring(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Connections scored as they arrive by a classifier fitted once on the
    cleaned 50,000-row base (saved, so a restart scores with the same model)."""
    source = table_path(data_dir, "net_connections")
    root = state or fresh_path(spark, "streams/connection_scoring")
    fitted = fitted_once(
        spark, lambda: connections.connections_base(spark, data_dir), CONNECTIONS, f"{root}/model"
    )
    return jobs.run_scoring(
        spark, source, f"{root}/sink", f"{root}/checkpoint", fitted, CONNECTIONS
    )


def streaming_attack_incidents(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Incidents of connections recognised as attacks, by a classifier fitted once on all cleaned connections."""
    root = state or fresh_path(spark, "streams/attack_incidents")
    fitted = fitted_once(spark, lambda: connections.connections_clean(spark, data_dir), CONNECTIONS, f"{root}/model")
    return run_incidents(spark, table_path(data_dir, "net_connections"), f"{root}/spans", f"{root}/checkpoint", fitted)
