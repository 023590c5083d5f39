"""What fitted models are used for: importance, exported records, suggestions, groups and incidents."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import odd_dir, sf_dir
from tabloom.operators import clusters, model
from tabloom.operators.cleaning import clean
from tabloom.plans import connections, features, viewing
from tabloom.plans.fitted import fit_on
from tabloom.sources.csv import check_csv_lines
from tabloom.spec import CONNECTIONS, VIEWING, FeatureSpec
from tabloom.streaming import feeds, incidents


def test_importance_equals_that_of_the_model(spark):
    data = sf_dir("0.001")
    got = features.tree_feature_importance(spark, data).collect()
    assert len(got) == 51
    for table, rows, spec in (("viewing_log", viewing.viewing_clean(spark, data), VIEWING), ("net_connections", connections.connections_clean(spark, data), CONNECTIONS)):
        of_model = fit_on(rows, spec).stages[-1].featureImportances.toArray()
        found = {r["feature"]: r for r in got if r["table_name"] == table}
        assert [found[f]["importance"] for f in spec.slot_sources] == pytest.approx(of_model.tolist(), abs=1e-9)
        assert all((r["splits"] == 0) <= (r["importance"] == 0) for r in found.values())


def test_a_single_leaf_has_no_importance(spark):
    spec = FeatureSpec(name="leaf", categorical=("k",), numeric=("x",), label="y")
    rows = spark.createDataFrame([("a", 1.0, "one")] * 5, "k string, x double, y string")
    got = model.feature_importance(model.tree_nodes(spark, model.fit(rows, spec), spec), spec).collect()
    assert [(r["importance"], r["splits"]) for r in got] == [(0.0, 0)] * 2


def test_exports_are_scored_by_the_saved_model(spark, scratch):
    data = odd_dir()
    first = {(r["file_id"], r["line_no"]): r for r in viewing.score_viewing_exports(spark, data, f"{scratch}/model").collect()}
    again = {(r["file_id"], r["line_no"]): r for r in viewing.score_viewing_exports(spark, data, f"{scratch}/model").collect()}
    assert first == again and len(first) == viewing.viewing_csv_ingest(spark, data).count()
    labels = {float(r["idx"]): r["label_value"] for r in viewing.viewing_label_index(spark, data).collect()}
    assert all(r["predicted_plan"] == labels.get(r["prediction"]) for r in first.values())
    fitted = fit_on(viewing.viewing_clean(spark, data), VIEWING)
    records = clean(viewing.viewing_csv_ingest(spark, data), VIEWING, with_key=False, carry=["file_id", "line_no"])
    direct = model.predict(fitted, records).select("file_id", "line_no", "prediction").collect()
    assert sum(first[r["file_id"], r["line_no"]]["prediction"] == r["prediction"] for r in direct) >= 0.95 * len(direct)


def test_structure_of_made_up_csv_lines(spark):
    lines = [(1, 1, 'a,"b",c'), (1, 2, '1,"x,y",'), (1, 3, "1,2"), (1, 4, " \t"), (1, 5, "1,2,3,,"), (1, 6, ""), (2, 2, "no header"), (3, 1, "")]
    got = check_csv_lines(spark.createDataFrame(lines, "file_id long, line_no int, line string"), ["b", "z", "a", "y"]).orderBy("file_id").collect()
    assert [tuple(r) for r in got] == [(1, 3, 3, 2, 1, 1, ["z", "y"]), (3, 1, 0, 0, 0, 0, ["b", "z", "a", "y"])]


def test_plan_suggestions(spark):
    data = odd_dir()
    got = viewing.subscriber_plan_suggestions(spark, data).collect()
    log = spark.read.parquet(f"{data}/viewing_log.parquet")
    assert sum(r["events"] for r in got) == log.select("view_id").distinct().count()
    latest = {}
    for r in log.collect():
        if r["subscription_plan"] is not None:
            latest[r["user_id"]] = max(latest.get(r["user_id"], ()), (r["watched_at"], r["view_id"], r["subscription_plan"]))
    for r in got:
        now, suggested = r["current_plan"], r["suggested_plan"]
        assert now == latest.get(r["user_id"], (None,))[-1]
        assert r["differs"] == (None if None in (now, suggested) else now.strip().lower() != suggested.strip().lower())


def test_distances_are_those_to_the_mean_of_a_group(spark):
    data = sf_dir("0.001")
    got = connections.connections_anomalies(spark, data).collect()
    rows = connections.connections_clean(spark, data)
    assert len(got) == rows.count() and len({r["cluster"] for r in got}) >= 40
    point = {r["conn_id"]: r["point"].toArray() for r in clusters.points(rows, CONNECTIONS).collect()}
    members: dict = {}
    for r in got:
        members.setdefault(r["cluster"], []).append(point[r["conn_id"]])
    means = {c: np.mean(p, axis=0) for c, p in members.items()}
    centres = np.array([means[c] for c in sorted(means)])
    nearer = 0
    for r in got:
        apart = np.linalg.norm(point[r["conn_id"]] - means[r["cluster"]])
        assert r["distance"] == pytest.approx(apart, abs=1e-6)
        nearer += np.linalg.norm(centres - point[r["conn_id"]], axis=1).min() < apart - 1e-6
    assert nearer <= 0.01 * len(got)


def test_infinite_values_have_no_distance(spark):
    spec = FeatureSpec(name="inf", categorical=("k",), numeric=("x",), label="y")
    rows = spark.createDataFrame([("a", 1.0, "u"), ("b", float("inf"), "v")], "k string, x double, y string")
    with pytest.raises(ValueError):
        clusters.distances(rows, spec)
    assert clusters.distances(rows.limit(0), spec).count() == 0


def joined(times: list[datetime]) -> list[tuple]:
    """Incidents of one attack, one row after another."""
    found: list[list] = []
    for t in sorted(times):
        if found and t - found[-1][1] <= timedelta(minutes=30):
            found[-1][1:] = [t, found[-1][2] + 1]
        else:
            found.append([t, t, 1])
    return [tuple(x) for x in found]


def test_incidents_of_a_stream_that_stops_and_resumes(spark, scratch):
    data = sf_dir("0.001")
    source, state = f"{scratch}/landing", f"{scratch}/state"
    fitted = fit_on(connections.connections_clean(spark, data), CONNECTIONS)
    raw = spark.read.parquet(f"{data}/net_connections.parquet")
    for part in raw.randomSplit([1.0, 1.0, 1.0], seed=5):
        part.coalesce(1).write.mode("append").parquet(source)
        got = incidents.run_incidents(spark, source, f"{state}/spans", f"{state}/checkpoint", fitted, max_files_per_trigger=1)
    same = incidents.run_incidents(spark, source, f"{state}/spans", f"{state}/checkpoint", fitted)
    scored = feeds.jobs.score_stream(raw, fitted).dropDuplicates(["conn_id"]).filter("predicted_label <> 'normal'")
    times: dict = {}
    for r in scored.collect():
        times.setdefault(r["predicted_label"], []).append(r["captured_at"])
    want = sorted((attack, *x) for attack, each in times.items() for x in joined(each))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, same.collect())) == want


def test_drift_of_made_up_months(spark):
    from tabloom.operators.drift import monthly_drift

    rows = [(1, "a", 1.0), (1, "b", 2.0), (2, "a", 2.0), (2, None, 3.0), (3, None, 1.0), (3, None, 1.0)]
    df = spark.createDataFrame(rows, "m int, k string, x double").select(F.make_date(F.lit(2025), "m", F.lit(1)).alias("month"), "k", "x")
    got = {(r["column_name"], r["month"].month): (r["drift"], r["unseen_rows"]) for r in monthly_drift(df, ["k"], ["x"], "month").collect()}
    assert got == {("k", 2): (0.5, 1), ("k", 3): (0.75, 0), ("x", 2): (0.5, 1), ("x", 3): (0.75, 0)}
    assert monthly_drift(df.limit(0), ["k"], ["x"], "month").count() == 0
