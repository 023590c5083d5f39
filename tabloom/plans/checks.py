"""Pre-training checks across both input tables.

Cheap, single-pass questions asked before committing cluster time to a fit:
will every category fit the tree's bins, does any numeric feature still hold
an infinity, how many distinct values does each category have (sketched), and
where are the candidate split points (sketched deciles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import encoding, profiling
from tabloom.operators.cleaning import clean
from tabloom.operators.scaling import union_all
from tabloom.plans import connections, viewing
from tabloom.plans import duckdb_text as sql
from tabloom.spec import CONNECTIONS, VIEWING

# Deciles: 0.1, 0.2, ..., 0.9.
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))

# Quantile-summary accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 1_000


def _viewing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(viewing.raw(spark, data_dir, with_key=False), VIEWING, with_key=False)


def _connection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(connections.raw(spark, data_dir, with_key=False), CONNECTIONS, with_key=False)


def category_bin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every categorical feature against the tree's bin limit.

    ``fits`` is ``distinct_values + 1 <= max_bins`` (NULL and unseen values
    take one more index).
    """
    parts = []
    for table, spec, cleaned in (
        (viewing.TABLE, VIEWING, _viewing_features(spark, data_dir)),
        (connections.TABLE, CONNECTIONS, _connection_features(spark, data_dir)),
    ):
        counts = encoding.distinct_counts(cleaned, spec.categorical)
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                "column_name",
                "distinct_values",
                F.lit(spec.max_bins).alias("max_bins"),
                ((F.col("distinct_values") + 1) <= spec.max_bins).alias("fits"),
            )
        )
    return union_all(*parts)


def _bin_check_sql(table: str, spec, cleaned_sql: str) -> str:
    stacked = sql.stacked(spec.categorical, "x")
    return (
        f"SELECT '{table}' AS table_name, column_name, count(DISTINCT value) AS distinct_values, "
        f"CAST({spec.max_bins} AS INTEGER) AS max_bins, "
        f"count(DISTINCT value) + 1 <= {spec.max_bins} AS fits "
        f"FROM (WITH x AS ({cleaned_sql}) {stacked}) GROUP BY column_name"
    )


CATEGORY_BIN_CHECK_SQL = (
    _bin_check_sql(viewing.TABLE, VIEWING, viewing.VIEWING_CLEAN_SQL)
    + " UNION ALL "
    + _bin_check_sql(connections.TABLE, CONNECTIONS, connections.CONNECTIONS_CLEAN_SQL)
)


def nonfinite_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infinite cells and value range of every cleaned numeric feature."""
    parts = []
    for table, spec, cleaned in (
        (viewing.TABLE, VIEWING, _viewing_features(spark, data_dir)),
        (connections.TABLE, CONNECTIONS, _connection_features(spark, data_dir)),
    ):
        prof = profiling.infinite_profile(cleaned, spec.numeric_features)
        parts.append(prof.select(F.lit(table).alias("table_name"), "*"))
    return union_all(*parts)


def _nonfinite_sql(table: str, cols, cleaned_sql: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (isinf({c})) AS infinite_rows, min({c}) AS min_value, "
        f"max({c}) AS max_value FROM ({cleaned_sql})"
        for c in cols
    )


NONFINITE_FEATURE_CHECK_SQL = (
    _nonfinite_sql(viewing.TABLE, VIEWING.numeric_features, viewing.VIEWING_CLEAN_SQL)
    + " UNION ALL "
    + _nonfinite_sql(
        connections.TABLE, CONNECTIONS.numeric_features, connections.CONNECTIONS_CLEAN_SQL
    )
)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct counts of the categorical features (after imputation)
    and of the labels (as stored), for both tables."""
    parts = []
    for table, spec, cleaned in (
        (viewing.TABLE, VIEWING, _viewing_features(spark, data_dir)),
        (connections.TABLE, CONNECTIONS, _connection_features(spark, data_dir)),
    ):
        cols = list(spec.categorical) + [spec.label]
        est = profiling.approx_distinct(cleaned, cols)
        parts.append(est.select(F.lit(table).alias("table_name"), "*"))
    return union_all(*parts)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched deciles of every cleaned numeric feature of both tables."""
    parts = []
    for table, spec, cleaned in (
        (viewing.TABLE, VIEWING, _viewing_features(spark, data_dir)),
        (connections.TABLE, CONNECTIONS, _connection_features(spark, data_dir)),
    ):
        q = profiling.approx_quantiles(
            cleaned, spec.numeric_features, DECILES, accuracy=QUANTILE_ACCURACY
        )
        parts.append(q.select(F.lit(table).alias("table_name"), "*"))
    return union_all(*parts)
