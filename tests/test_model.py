"""Encoding, the decision tree and its evaluation, on tables built here."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import bag
from tabloom.operators import encoding, model
from tabloom.operators.scaling import replicate
from tabloom.plans import connections
from tabloom.spec import CONNECTIONS, FeatureSpec

SPEC = FeatureSpec(name="golden", categorical=("k",), numeric=("x",), label="y", key="id")

GOLDEN = [
    (1, "a", 1.0, "no"),
    (2, "a", 2.0, "no"),
    (3, "b", 3.0, "no"),
    (4, "b", 4.0, "yes"),
    (5, "a", 5.0, "yes"),
    (6, "b", 6.0, "yes"),
    (7, "a", 7.0, "yes"),
    (8, "a", 8.0, None),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, "id long, k string, x double, y string")


@pytest.fixture(scope="module")
def fitted(golden):
    return model.fit(golden, SPEC)


def test_vocabulary_orders_by_count_then_value(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,), (None,), (None,)], "v string")
    vocab = {r["value"]: r["idx"] for r in encoding.vocabulary(df, ["v"]).collect()}
    assert vocab == {"b": 0, "a": 1, "c": 2}
    indexer = model.StringIndexer(inputCol="v", outputCol="i", handleInvalid="keep").fit(df)
    assert indexer.labels == ["b", "a", "c"]
    assert {r["i"] for r in indexer.transform(df).where(F.col("v").isNull()).collect()} == {3.0}


def test_label_index_gives_null_the_last_index(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "label string")
    got = {r["label_value"]: (r["rows"], r["idx"]) for r in encoding.label_index(df, "label").collect()}
    assert got == {"y": (2, 0), "x": (1, 1), None: (1, 2)}


def test_golden_tree(spark, fitted):
    tree = fitted.stages[-1]
    assert fitted.stages[0].labelsArray[-1] == ["yes", "no"]
    assert tree.numClasses == 3 and tree.depth == 2 and tree.numNodes == 5
    nodes = {r["node_id"]: r for r in model.tree_nodes(spark, fitted, SPEC).collect()}
    root = nodes[0]
    assert root["parent_id"] is None and root["depth"] == 0 and not root["is_leaf"]
    assert root["feature"] == "x" and root["threshold"] == 3.5 and root["rows"] == 8
    leaves = sorted((r["rows"], r["prediction"]) for r in nodes.values() if r["is_leaf"])
    assert leaves == [(1, 2.0), (3, 1.0), (4, 0.0)]


def test_tree_node_laws(spark, fitted):
    nodes = model.tree_nodes(spark, fitted, SPEC).collect()
    by_id = {r["node_id"]: r for r in nodes}
    for r in nodes:
        kids = [c for c in nodes if c["parent_id"] == r["node_id"]]
        if r["is_leaf"]:
            assert not kids and r["feature"] is None and r["threshold"] is None
        else:
            assert len(kids) == 2 and sum(c["rows"] for c in kids) == r["rows"]
            assert all(c["depth"] == r["depth"] + 1 for c in kids)
        assert r["parent_id"] is None or r["parent_id"] in by_id
    assert sum(r["rows"] for r in nodes if r["is_leaf"]) == len(GOLDEN)


def test_predictions_and_accuracy(spark, golden, fitted):
    scored = model.scored_rows(fitted, golden, SPEC).collect()
    assert all(abs(sum(r["probability"]) - 1.0) < 1e-9 for r in scored)
    assert all(len(r["probability"]) == 3 for r in scored)
    assert model.accuracy(model.predict(fitted, golden), SPEC.label_index) == 1.0


def test_accuracy_detects_wrong_labels(spark, golden, fitted):
    # Flip the label of two rows after training: accuracy must drop to 6/8.
    flipped = golden.withColumn(
        "y", F.when(F.col("id") == 1, "yes").when(F.col("id") == 4, "no").otherwise(F.col("y"))
    )
    scored = model.predict(fitted, flipped)
    assert model.accuracy(scored, SPEC.label_index) == pytest.approx(6 / 8)
    per_class = {r["y"]: r["train_accuracy"] for r in model.class_accuracy(scored, SPEC).collect()}
    assert per_class[None] == 1.0


def test_confusion_adds_up(spark, golden, fitted):
    conf = model.confusion(model.predict(fitted, golden), SPEC).collect()
    assert sum(r["rows"] for r in conf) == len(GOLDEN)
    assert bag(conf) == bag([(0.0, 0.0, 4), (1.0, 1.0, 3), (2.0, 2.0, 1)])


def test_too_many_categories_fail_early_with_the_name(spark):
    rows = [(i, f"c{i}", float(i), "a" if i % 2 else "b") for i in range(40)]
    df = spark.createDataFrame(rows, "id long, k string, x double, y string")
    with pytest.raises(ValueError, match="k"):
        model.fit(df, SPEC)


def test_strict_assembly_rejects_nan(spark):
    strict = FeatureSpec(name="s", categorical=("k",), numeric=("x",), label="y", key="id",
                         strict_assembly=True)
    df = spark.createDataFrame([(1, "a", float("nan"), "p"), (2, "b", 1.0, "q")],
                               "id long, k string, x double, y string")
    with pytest.raises(Exception):
        model.fit(df, strict)


def _tree_text(m):
    # The first line carries the model's uid; the rest is the tree itself.
    return m.stages[-1].toDebugString.split("\n", 1)[1]


def test_too_many_values_fail_by_name(spark, monkeypatch):
    spec = FeatureSpec(name="l", categorical=("c",), numeric=("x",), label="y")
    df = spark.range(2000).selectExpr("string(id) c", "double(id) x", "string(id) y")
    with pytest.raises(ValueError, match=r"c \(2000 values\), y \(2000 values\)"):
        model.fit(df, spec)
    # Encoding alone needs no bins, only vocabularies that fit in memory.
    assert model.feature_rows(model.fit_encoder(df, spec), df.withColumn("k", df.x), replace(spec, key="k")).count() == 2000
    monkeypatch.setattr(model, "MAX_VOCABULARY", 1999)
    with pytest.raises(ValueError, match=r"c \(2000 values\), y \(2000 values\)"):
        model.fit_encoder(df, spec)


def test_save_once_keeps_the_first_model(spark, golden, fitted, scratch):
    from tabloom.plans.fitted import save_once
    from tabloom.session import path_exists

    path = f"{scratch}/model"
    assert _tree_text(save_once(spark, fitted, path)) == _tree_text(fitted)
    shallow = model.fit(golden, SPEC, model.TreeSettings(max_depth=1))
    kept = save_once(spark, shallow, path)
    assert _tree_text(kept) == _tree_text(fitted) != _tree_text(shallow)
    assert path_exists(spark, f"{path}/metadata")


def test_lenient_assembly_turns_null_into_nan(spark):
    import math

    spec = FeatureSpec(name="l", categorical=(), numeric=("x", "z"), label="y")
    df = spark.createDataFrame([(1.0, None, "a")], "x double, z double, y string")
    row = model.assemble(spec).transform(df).first()
    assert row["features"][0] == 1.0 and math.isnan(row["features"][1])


@pytest.mark.parametrize("values, fits", [(31, True), (32, False)])
def test_bin_limit_boundary(spark, values, fits):
    rows = [(i, f"c{i % values}", float(i % 3), "a" if i % 2 else "b") for i in range(values * 2)]
    df = spark.createDataFrame(rows, "id long, k string, x double, y string")
    if fits:
        assert model.fit(df, SPEC).stages[-1].numFeatures == 2
    else:
        with pytest.raises(ValueError, match="k"):
            model.fit(df, SPEC)


def test_replication_keeps_vocabularies_and_accuracy(spark, golden, fitted):
    big = replicate(golden, 4)
    small_vocab = {(r["column_name"], r["value"], r["idx"]) for r in encoding.vocabulary(golden, ["k", "y"]).collect()}
    big_vocab = {(r["column_name"], r["value"], r["idx"]) for r in encoding.vocabulary(big, ["k", "y"]).collect()}
    assert small_vocab == big_vocab
    assert model.accuracy(model.predict(fitted, big), SPEC.label_index) == model.accuracy(
        model.predict(fitted, golden), SPEC.label_index
    )


def test_ranking_matches_sorting(spark):
    # Many values with tied counts, spread over several columns.
    rows = [(f"v{i % 37}", f"w{(i * 7) % 23}") for i in range(400)]
    df = spark.createDataFrame(rows, "a string, b string").repartition(5)
    got = {(r["column_name"], r["value"]): r["idx"] for r in encoding.vocabulary(df, ["a", "b"]).collect()}
    for k, name in enumerate("ab"):
        values = [r[k] for r in rows]
        order = sorted(set(values), key=lambda v: (-values.count(v), v))
        assert [got[name, v] for v in order] == list(range(len(order)))


def test_encodings_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, label string")
    assert encoding.vocabulary(empty, ["a"]).count() == 0
    assert encoding.label_index(empty, "label").count() == 0
    only_null = spark.createDataFrame([(None, None)], "a string, label string")
    rows = encoding.label_index(only_null, "label").collect()
    assert [(r["label_value"], r["rows"], r["share"], r["idx"]) for r in rows] == [(None, 1, 1.0, 0)]
