"""Jobs about the features of both classifiers: which ones matter, and whether they have moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.dates import utc_month
from tabloom.operators.cleaning import clean
from tabloom.operators.drift import monthly_drift
from tabloom.operators.model import feature_importance
from tabloom.operators.scaling import union_all
from tabloom.plans import connections, viewing
from tabloom.sources.tables import read_table
from tabloom.spec import CONNECTIONS, VIEWING, FeatureSpec


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the impurity that the two classifiers' trees remove."""
    trees = ((viewing.TABLE, viewing.viewing_tree, VIEWING), (connections.TABLE, connections.connections_tree, CONNECTIONS))
    return union_all(
        *(feature_importance(tree(spark, data_dir), spec).select(F.lit(table).alias("table_name"), "*") for table, tree, spec in trees)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every feature and label has moved, month by month, from what all earlier months held."""

    def drift(table: str, spec: FeatureSpec, time: str) -> DataFrame:
        rows = clean(read_table(spark, data_dir, table, [time, *spec.raw_columns]), spec, with_key=False, carry=[time])
        moved = monthly_drift(rows.withColumn(time, utc_month(time)), [*spec.categorical, spec.label], spec.numeric_features, time)
        return moved.select(F.lit(table).alias("table_name"), "*")

    return drift(viewing.TABLE, VIEWING, "ingested_at").unionByName(drift(connections.TABLE, CONNECTIONS, "captured_at"))


def _drift_sql(table: str, cleaned: str, spec: FeatureSpec, time: str) -> str:
    """One statement per table; values are compared as text, and numbers also by size."""
    stacked = " UNION ALL ".join(
        [f"SELECT '{c}' AS column_name, month, {c} AS value, NULL::DOUBLE AS number FROM x" for c in [*spec.categorical, spec.label]]
        + [f"SELECT '{c}' AS column_name, month, ({c} + 0.0)::VARCHAR AS value, {c} AS number FROM x" for c in spec.numeric_features]
    )
    return (
        f"WITH x AS (SELECT date_trunc('month', {time})::DATE AS month, * FROM ({cleaned})), s AS ({stacked}), "
        "m AS (SELECT month, count(*) AS n, sum(count(*)) OVER (ORDER BY month) - count(*) AS earlier FROM x GROUP BY month), "
        "v AS (SELECT column_name, value, any_value(number) AS number, m.month, count(*) FILTER (s.month = m.month) AS c, "
        "count(*) FILTER (s.month < m.month) AS e, any_value(n) AS n, any_value(earlier) AS earlier "
        "FROM s JOIN m ON s.month <= m.month AND m.earlier > 0 GROUP BY ALL), "
        "w AS (SELECT *, sum(c) OVER o / n - sum(e) OVER o / earlier AS gap FROM v WINDOW o AS (PARTITION BY column_name, month ORDER BY number)) "
        f"SELECT '{table}' AS table_name, column_name, month, CASE WHEN count(number) > 0 THEN max(abs(gap)) "
        "ELSE sum(abs(c / n - e / earlier)) / 2 END AS drift, (sum(c) FILTER (e = 0))::BIGINT AS unseen_rows FROM w GROUP BY column_name, month"
    )


def _timed(sql: str, time: str) -> str:
    return sql.replace("SELECT ", f"SELECT {time}, ", 1)


FEATURE_DRIFT_SQL = (
    "SELECT table_name, column_name, month, drift, coalesce(unseen_rows, 0) AS unseen_rows FROM (("
    + _drift_sql(viewing.TABLE, _timed(viewing.VIEWING_CLEAN_SQL, "ingested_at"), VIEWING, "ingested_at")
    + ") UNION ALL ("
    + _drift_sql(connections.TABLE, _timed(connections.CONNECTIONS_CLEAN_SQL, "captured_at"), CONNECTIONS, "captured_at")
    + "))"
)
