"""Physical-plan properties that keep the jobs cheap at scale: scans read only
the columns a job needs, cut-off filters reach the scan, enlargement has no
join, and counting aggregates before it shuffles."""

from __future__ import annotations

from conftest import sf_dir
from tabloom.operators.scaling import first_rows
from tabloom.plans import connections, viewing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_only_named_columns(spark):
    plan = _plan(viewing.viewing_clean(spark, sf_dir("0.01")))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "view_id" in scan and "is_active" in scan
    assert "user_id" not in scan and "country" not in scan and "ingested_at" not in scan


def test_cleaning_casts_all_numbers_in_one_expression(spark):
    # An expression for each of the 37 numbers makes code that the JVM won't compile.
    plan = _plan(connections.connections_clean(spark, sf_dir("0.001")))
    assert plan.count(" as double)") == 1


def test_ordered_cut_pushes_its_filter_into_the_scan(spark):
    cut = first_rows(connections.connections_clean(spark, sf_dir("0.01")), 500, "conn_id")
    plan = _plan(cut)
    assert "PushedFilters: [Or(IsNull(conn_id),LessThan(conn_id," in plan
    # Only the rows at or below the cut are sorted: every scan has the filter.
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert scans and all("PushedFilters: [Or(IsNull(conn_id)" in s or "EqualTo(conn_id" in s for s in scans)


def test_enlargement_is_a_generator(spark):
    plan = _plan(viewing.enlarge_viewing_doubling(spark, sf_dir("0.001")))
    assert "Generate" in plan and "Join" not in plan and "Union" not in plan


def test_vocabulary_aggregates_before_shuffling(spark):
    from tabloom.operators.encoding import value_counts

    counts = value_counts(viewing.viewing_clean(spark, sf_dir("0.01")), ["device_type", "action"])
    lines = [line.strip() for line in _plan(counts).split("\n")]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("HashAggregate" in line for line in lines[exchange + 1:])


def test_vocabulary_reads_its_counts_once(spark):
    # The ranked result reads the settled counts, not the table again.
    plan = _plan(viewing.viewing_category_vocabulary(spark, sf_dir("0.01")))
    assert "FileScan" not in plan and "ExistingRDD" in plan
