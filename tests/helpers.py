"""Comparison helpers: order-insensitive row multisets and DuckDB over Parquet."""

from __future__ import annotations

import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list]:
    """Run DuckDB SQL with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[: -len('.parquet')]} AS SELECT * FROM read_parquet('{data_dir}/{f}')"
            )
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_same(df, data_dir: str, sql: str) -> None:
    """The DataFrame equals the SQL result: columns, row count and row multiset."""
    cols, expected = duck_rows(data_dir, sql)
    got = df.collect()
    assert df.columns == cols
    assert len(got) == len(expected)
    assert bag(got) == bag(expected)
