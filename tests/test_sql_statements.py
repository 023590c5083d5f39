"""Every job that has a DuckDB statement of its result matches it exactly,
on the regular tables and on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from helpers import assert_same
from conftest import odd_dir, sf_dir
from tabloom.plans import checks, connections, features, runs, viewing
from tabloom.streaming import feeds

CASES = {
    "viewing_clean": (viewing.viewing_clean, viewing.VIEWING_CLEAN_SQL),
    "connections_clean": (connections.connections_clean, connections.CONNECTIONS_CLEAN_SQL),
    "viewing_column_profile": (viewing.viewing_column_profile, viewing.VIEWING_COLUMN_PROFILE_SQL),
    "connections_column_profile": (
        connections.connections_column_profile, connections.CONNECTIONS_COLUMN_PROFILE_SQL,
    ),
    "is_active_encoding": (viewing.is_active_encoding, viewing.IS_ACTIVE_ENCODING_SQL),
    "viewing_category_vocabulary": (
        viewing.viewing_category_vocabulary, viewing.VIEWING_CATEGORY_VOCABULARY_SQL,
    ),
    "connections_category_vocabulary": (
        connections.connections_category_vocabulary,
        connections.CONNECTIONS_CATEGORY_VOCABULARY_SQL,
    ),
    "viewing_label_index": (viewing.viewing_label_index, viewing.VIEWING_LABEL_INDEX_SQL),
    "viewing_label_variants": (viewing.viewing_label_variants, viewing.VIEWING_LABEL_VARIANTS_SQL),
    "connections_label_index": (
        connections.connections_label_index, connections.CONNECTIONS_LABEL_INDEX_SQL,
    ),
    "viewing_feature_vectors": (
        viewing.viewing_feature_vectors, viewing.VIEWING_FEATURE_VECTORS_SQL,
    ),
    "connections_feature_vectors": (
        connections.connections_feature_vectors, connections.CONNECTIONS_FEATURE_VECTORS_SQL,
    ),
    "category_bin_check": (checks.category_bin_check, checks.CATEGORY_BIN_CHECK_SQL),
    "nonfinite_feature_check": (checks.nonfinite_feature_check, checks.NONFINITE_FEATURE_CHECK_SQL),
    "viewing_csv_ingest": (viewing.viewing_csv_ingest, viewing.VIEWING_CSV_INGEST_SQL),
    "viewing_union_sources": (viewing.viewing_union_sources, viewing.VIEWING_UNION_SOURCES_SQL),
    "connections_base": (connections.connections_base, connections.CONNECTIONS_BASE_SQL),
    "enlarge_connections_cross": (
        connections.enlarge_connections_cross, connections.ENLARGE_CONNECTIONS_CROSS_SQL,
    ),
    "enlarge_viewing_doubling": (
        viewing.enlarge_viewing_doubling, viewing.ENLARGE_VIEWING_DOUBLING_SQL,
    ),
    "viewing_csv_structure_check": (
        viewing.viewing_csv_structure_check, viewing.VIEWING_CSV_STRUCTURE_CHECK_SQL,
    ),
    "feature_drift": (features.feature_drift, features.FEATURE_DRIFT_SQL),
    "core_scaling_efficiency": (runs.core_scaling_efficiency, runs.CORE_SCALING_EFFICIENCY_SQL),
    "scaling_metrics": (runs.sweep_metrics, runs.SCALING_METRICS_SQL),
    "sweep_scaling_summary": (runs.sweep_scaling_summary, runs.SWEEP_SCALING_SUMMARY_SQL),
    "sweep_partition_effect": (runs.sweep_partition_effect, runs.SWEEP_PARTITION_EFFECT_SQL),
    "sweep_failure_report": (runs.sweep_failure_report, runs.SWEEP_FAILURE_REPORT_SQL),
    "streaming_category_counts": (
        feeds.streaming_category_counts, feeds.STREAMING_CATEGORY_COUNTS_SQL,
    ),
    "streaming_viewing_clean": (feeds.streaming_viewing_clean, feeds.STREAMING_VIEWING_CLEAN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_regular_tables(spark, name):
    job, sql = CASES[name]
    data = sf_dir("0.01")
    assert_same(job(spark, data), data, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, name):
    job, sql = CASES[name]
    data = odd_dir()
    assert_same(job(spark, data), data, sql)
