"""Model jobs over the real tables, checked by brute force and by their laws.

The tree returned node by node is replayed in Python over the encoded feature
vectors: every node's row count and every row's predicted class must agree.
"""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import odd_dir, sf_dir
from tabloom.plans import connections, viewing
from tabloom.spec import CONNECTIONS, VIEWING

CASES = {
    "viewing": (viewing, VIEWING, "view_id", viewing.viewing_tree, viewing.viewing_feature_vectors,
                viewing.viewing_predictions, viewing.viewing_label_index, viewing.viewing_confusion),
    "connections": (connections, CONNECTIONS, "conn_id", connections.connections_tree,
                    connections.connections_feature_vectors, connections.connections_predictions,
                    connections.connections_label_index, connections.connections_confusion),
}


def _walk(nodes, slots, features):
    """Node ids visited by one feature vector, root to leaf."""
    children = {}
    for n in sorted(nodes.values(), key=lambda r: r["node_id"]):
        if n["parent_id"] is not None:
            children.setdefault(n["parent_id"], []).append(n["node_id"])
    path, node = [], nodes[0]
    while True:
        path.append(node["node_id"])
        if node["is_leaf"]:
            return path
        left, right = children[node["node_id"]]
        value = features[slots.index(node["feature"])]
        if node["left_categories"] is not None:
            go_left = value in node["left_categories"]
        else:
            go_left = value <= node["threshold"]
        node = nodes[left if go_left else right]


@pytest.mark.parametrize("name", sorted(CASES))
def test_tree_replays_over_feature_vectors(spark, name):
    _, spec, key, tree_job, vec_job, pred_job, _, _ = CASES[name]
    data = sf_dir("0.001")
    nodes = {r["node_id"]: r for r in tree_job(spark, data).collect()}
    vectors = vec_job(spark, data).collect()
    preds = {}
    for r in pred_job(spark, data).collect():
        preds.setdefault(r[key], set()).add(r["prediction"])
    reached = Counter()
    for r in vectors:
        path = _walk(nodes, list(spec.slot_sources), r["features"])
        reached.update(path)
        assert preds[r[key]] == {nodes[path[-1]]["prediction"]}
    for node_id, node in nodes.items():
        assert reached[node_id] == node["rows"], node_id
        assert node["depth"] <= spec.max_depth


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", [sf_dir("0.01"), odd_dir()])
def test_prediction_laws(spark, name, data):
    _, spec, key, _, _, pred_job, label_job, confusion_job = CASES[name]
    labels = label_job(spark, data).collect()
    classes = len(labels) + (0 if any(r["label_value"] is None for r in labels) else 1)
    rows = pred_job(spark, data).collect()
    assert len(rows) == sum(r["rows"] for r in labels)
    for r in rows:
        p = r["probability"]
        assert len(p) == classes and abs(sum(p) - 1.0) < 1e-9 and min(p) >= 0.0
        assert r["prediction"] == float(p.index(max(p)))
    conf = confusion_job(spark, data).collect()
    per_label = Counter()
    for c in conf:
        per_label[c["label_idx"]] += c["rows"]
    assert per_label == Counter({float(r["idx"]): r["rows"] for r in labels})
    total = sum(c["rows"] for c in conf)
    diagonal = sum(c["rows"] for c in conf if c["label_idx"] == c["prediction"])
    assert diagonal / total >= max(r["share"] for r in labels) - 1e-12


def test_plan_accuracy_laws(spark):
    data = sf_dir("0.01")
    got = viewing.plan_accuracy(spark, data).collect()
    labels = {r["label_value"]: r for r in viewing.viewing_label_index(spark, data).collect()}
    assert sum(r["rows"] for r in got) == viewing.viewing_clean(spark, data).count()
    for r in got:
        assert labels[r["subscription_plan"]]["rows"] == r["rows"]
        assert labels[r["subscription_plan"]]["idx"] == r["label_idx"]
    weighted = sum(r["rows"] * r["train_accuracy"] for r in got) / sum(r["rows"] for r in got)
    assert max(r["share"] for r in labels.values()) <= weighted <= 1.0


def test_label_accuracy_matches_confusion(spark):
    data = sf_dir("0.001")
    acc = connections.connections_label_accuracy(spark, data).collect()
    conf = connections.connections_confusion(spark, data).collect()
    right = {c["label_idx"]: c["rows"] for c in conf if c["label_idx"] == c["prediction"]}
    for r in acc:
        assert r["train_accuracy"] == pytest.approx(right.get(r["label_idx"], 0) / r["rows"])


def test_a_rewritten_source_gives_new_results(spark, tmp_path):
    from tabloom.streaming.feeds import streaming_viewing_clean

    rows = spark.read.parquet(f"{sf_dir('0.001')}/viewing_log.parquet")
    for n in (300, 100):
        rows.limit(n).write.mode("overwrite").parquet(str(tmp_path / "viewing_log.parquet"))
        assert streaming_viewing_clean(spark, str(tmp_path)).count() == n
        assert sum(r["rows"] for r in viewing.plan_accuracy(spark, str(tmp_path)).collect()) == n
