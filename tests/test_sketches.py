"""Sketched statistics against exact brute force over the same cleaned rows."""

from __future__ import annotations

import bisect

import pytest

from conftest import odd_dir, sf_dir
from helpers import duck_rows
from tabloom.plans import checks, connections, viewing
from tabloom.spec import CONNECTIONS, VIEWING


@pytest.mark.parametrize("data", [sf_dir("0.01"), odd_dir()])
def test_deciles_are_within_one_percent_of_rank(spark, data):
    got = checks.approx_feature_quantiles(spark, data).collect()
    tables = {
        "viewing_log": (viewing.viewing_clean(spark, data), VIEWING),
        "net_connections": (connections.connections_clean(spark, data), CONNECTIONS),
    }
    columns = {}
    for table, (df, spec) in tables.items():
        rows = df.select(*spec.numeric_features).collect()
        for c in spec.numeric_features:
            columns[(table, c)] = sorted(r[c] for r in rows)
    assert len(got) == 9 * sum(len(s.numeric_features) for _, s in tables.values())
    last = {}
    for r in sorted(got, key=lambda r: (r["table_name"], r["column_name"], r["q"])):
        values = columns[(r["table_name"], r["column_name"])]
        n = len(values)
        # 1-based positions holding this value: first..last.
        first = bisect.bisect_left(values, r["value"]) + 1
        final = bisect.bisect_right(values, r["value"])
        assert first <= final, (r, "value not present")
        target = r["q"] * n
        nearest = min(max(target, first), final)
        assert abs(nearest - target) <= 0.01 * n, r
        key = (r["table_name"], r["column_name"])
        assert r["value"] >= last.get(key, float("-inf"))
        last[key] = r["value"]


@pytest.mark.parametrize("data", [sf_dir("0.01"), odd_dir()])
def test_distinct_estimates_within_five_percent(spark, data):
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"]
           for r in checks.approx_category_cardinality(spark, data).collect()}
    exact = {}
    for table, spec, cleaned_sql in (
        ("viewing_log", VIEWING, viewing.VIEWING_CLEAN_SQL),
        ("net_connections", CONNECTIONS, connections.CONNECTIONS_CLEAN_SQL),
    ):
        for c in (*spec.categorical, spec.label):
            _, rows = duck_rows(data, f"SELECT count(DISTINCT {c}) FROM ({cleaned_sql})")
            exact[(table, c)] = rows[0][0]
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key
