"""Judging classifiers on held-out rows: against direct fits, by laws, and on made-up tables."""

from __future__ import annotations

import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import odd_dir, sf_dir
from tabloom.functions.dates import utc_month
from tabloom.operators import model
from tabloom.operators.cleaning import clean
from tabloom.plans import connections, validation, viewing
from tabloom.session import default_parallelism
from tabloom.spec import CONNECTIONS, VIEWING, FeatureSpec

SPEC = FeatureSpec(name="made up", categorical=("k",), numeric=("x",), label="y", key="id", label_first=False)


def table(spark, rows, ddl="id long, k string, x double, y string, at timestamp"):
    """Made-up rows; a missing time is NULL."""
    return spark.createDataFrame([(*r, None)[:5] for r in rows], ddl)


def test_month_is_that_of_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Pacific/Auckland", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            times = spark.sql("SELECT explode(array(timestamp'2025-03-31 23:59:59Z', timestamp'2025-04-01 00:00:00Z', timestamp'1969-12-31 23:00:00Z')) AS t")
            assert [r[0] for r in times.select(utc_month("t")).collect()] == [date(2025, 3, 1), date(2025, 4, 1), date(1969, 12, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_backtest_laws_and_one_month_by_hand(spark):
    data = sf_dir("0.001")
    got = viewing.viewing_monthly_backtest(spark, data).orderBy("month").collect()
    rows = clean(spark.read.parquet(f"{data}/viewing_log.parquet"), VIEWING, carry=["ingested_at"]).withColumn("m", utc_month("ingested_at"))
    assert [r["month"] for r in got] == sorted(r[0] for r in rows.select("m").distinct().collect())[1:]
    assert all(b["train_rows"] == a["train_rows"] + a["test_rows"] for a, b in zip(got, got[1:]))
    assert got[-1]["train_rows"] + got[-1]["test_rows"] == rows.count()
    month = got[4]
    fitted = model.fit(rows.filter(F.col("m") < month["month"]), VIEWING)
    scored = model.predict(fitted, rows.filter(F.col("m") == month["month"]))
    assert month["test_accuracy"] == pytest.approx(model.accuracy(scored, VIEWING.label_index), abs=0.02)
    assert month["baseline_accuracy"] == pytest.approx(scored.agg(F.avg((F.col(VIEWING.label_index) == 0).cast("double"))).first()[0])


def test_backtest_learns_nothing_from_the_month_it_scores(spark):
    # Made up: in March the only label is new, so nothing can be right; rows without a time are left out.
    rows = [(k, "a" if k % 2 else "b", float(k), "odd" if k % 2 else "even", datetime(2025, 1 + k % 2, 5)) for k in range(40)]
    rows += [(k, "a", 1.0, "new", datetime(2025, 3, 1)) for k in range(5)] + [(99, "a", 1.0, "odd", None)]
    got = validation.backtest(table(spark, rows), SPEC, "at").orderBy("month").collect()
    assert [tuple(r)[:4] for r in got] == [(date(2025, 2, 1), 20, 20, 0.0), (date(2025, 3, 1), 40, 5, 0.0)]
    assert got[1]["test_accuracy"] == 0.0
    assert validation.backtest(table(spark, rows[:1]), SPEC, "at").count() == 0


def test_vocabularies_from_monthly_counts_are_those_of_a_fit(spark):
    # Made up: ties, a rare value that becomes frequent, characters beyond the first plane, a value and a label that are NULL.
    months = [datetime(2025, m, 5) for m in (1, 2, 3)]
    values = [["b", "a", "\uff5e", "\U0001f600", None], ["a", "c", "c", "c"], ["late"]]
    rows = [(i, k, 1.0, None if k == "a" else k, at) for at, ks in zip(months, values) for i, k in enumerate(ks)]
    made_up = table(spark, rows).withColumn("_month", utc_month("at"))
    days = [at.date().replace(day=1) for at in months]
    counts = validation.earlier_counts(made_up, ["k", "y"], days)
    for day, seen in zip(days[1:], counts[1:]):
        earlier = made_up.filter(F.col("_month") < F.lit(day))
        encoded = [
            encoder.transform(made_up).select("id", "at", "features", "y_idx").orderBy("at", "id").collect()
            for encoder in (model.counted_encoder(seen, SPEC), model.encoder_of(earlier, SPEC))
        ]
        assert encoded[0] == encoded[1]


def test_fits_on_a_large_table_run_one_after_another(spark):
    def most_at_once(rows):
        running, most = [], []

        def work(item):
            running.append(item)
            time.sleep(0.05)
            most.append(len(running))
            running.remove(item)
            return item

        assert validation.at_once(spark, work, range(8), rows) == list(range(8))
        return max(most)

    assert most_at_once(1_000) > 1
    assert most_at_once(validation.BUSY_ROWS * default_parallelism(spark)) == 1


def test_tuning_equals_direct_fits(spark):
    data = sf_dir("0.001")
    got = connections.connections_tree_tuning(spark, data).orderBy("max_depth", "max_bins").collect()
    assert [(r["max_depth"], r["max_bins"]) for r in got] == [(d, b) for d in (3, 5, 10) for b in (64, 128)]
    best = max(got, key=lambda r: (r["mean_accuracy"], -r["max_depth"], -r["max_bins"]))
    assert [r for r in got if r["chosen"]] == [best]
    rows = connections.connections_clean(spark, data).withColumn("fold", F.col("conn_id") % 3).cache()
    scores = []
    for k in range(3):
        fitted = model.fit(rows.filter(F.col("fold") != k), CONNECTIONS, model.TreeSettings(max_depth=3, max_bins=64))
        scores.append(model.accuracy(model.predict(fitted, rows.filter(F.col("fold") == k)), CONNECTIONS.label_index))
    rows.unpersist()
    assert got[0]["mean_accuracy"] == pytest.approx(sum(scores) / 3, abs=0.02)
    assert got[0]["min_accuracy"] == pytest.approx(min(scores), abs=0.02)


def test_tuning_leaves_out_empty_folds(spark):
    rows = [(k, "a", float(k % 2), "odd" if k % 2 else "even") for k in range(20)]
    fold = F.when(F.col("x") >= 0, F.col("id") % 2)
    got = validation.tune_tree(table(spark, rows), SPEC, (2, 1), (32,), F.floor(F.col("id") / 10), folds=5).collect()
    assert [(r["max_depth"], r["mean_accuracy"], r["chosen"]) for r in got] == [(1, 1.0, True), (2, 1.0, False)]
    alone = validation.tune_tree(table(spark, rows), SPEC, (1, 2), (32,), fold * 0, folds=3).collect()
    assert [(r["mean_accuracy"], r["chosen"]) for r in alone] == [(None, True), (None, False)]


def test_classifiers_are_compared_on_one_split(spark):
    data = sf_dir("0.001")
    got = {r["classifier"]: r for r in connections.connections_classifier_comparison(spark, data).collect()}
    assert set(got) == {"decision_tree", "random_forest", "logistic_regression"}
    rows = connections.connections_clean(spark, data)
    held = rows.filter("conn_id % 5 = 0")
    fitted = model.fit(rows.filter("conn_id % 5 <> 0"), CONNECTIONS)
    for r in got.values():
        assert (r["train_rows"], r["test_rows"]) == (rows.count() - held.count(), held.count())
        assert r["fit_seconds"] > 0 and 0.5 < r["test_accuracy"] <= 1
    assert got["decision_tree"]["test_accuracy"] == pytest.approx(model.accuracy(model.predict(fitted, held), CONNECTIONS.label_index), abs=0.02)


def test_equal_records_count_once_and_stay_together(spark):
    # Made up: id 7 was captured twice; the record (b, 1) has a tie between two labels.
    rows = [(1, "a", 0.0, "x"), (3, "a", 0.0, None), (4, "a", 0.0, "x"), (7, "b", 1.0, "z"), (7, "b", 1.0, "z"), (8, "b", 1.0, "y"), (9, "c", 1.0, None)]
    got = {r["k"]: (r["y"], r["id"], r["keys"]) for r in validation.distinct_records(table(spark, rows), SPEC).collect()}
    assert got == {"a": ("x", 1, 3), "b": ("y", 7, 2), "c": (None, 9, 1)}


def test_recall_on_unseen_records(spark):
    data = odd_dir()
    got = connections.connections_distinct_training(spark, data).collect()
    rows = connections.connections_clean(spark, data)
    assert sum(r["connections"] for r in got) == rows.select("conn_id").distinct().count()
    assert sum(r["train_records"] + r["test_records"] for r in got) == rows.select(*CONNECTIONS.slot_sources).distinct().count()
    assert all((r["recall"] is None) == (r["test_records"] == 0) for r in got)
