"""Intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tabloom.session import fresh_path, remove_path

#: Paths of the tables that the open step has stored; null outside of :func:`finished`.
step_tables: ContextVar[list[str] | None] = ContextVar("step_tables", default=None)


def stored(df: DataFrame, kind: str, options: Mapping[str, int] | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    The plan that follows knows the table's true size, and a lost executor
    costs a read instead of a recomputation. ``options`` are the Parquet writer's.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.options(**options or {}).parquet(path)
    if (paths := step_tables.get()) is not None:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(step: Callable[[], DataFrame], kind: str) -> DataFrame:
    """Store the table that ``step`` returns, then remove the tables that were stored on the way to it.

    Steps may be nested: an inner step's result is removed once the outer one is
    stored. If a step fails, its tables stay for a look at what went wrong.
    """
    paths: list[str] = []
    outer = step_tables.set(paths)
    try:
        result = stored(step(), kind)
    finally:
        step_tables.reset(outer)
    *used, own = paths
    for path in used:
        remove_path(result.sparkSession, path)
    if (around := step_tables.get()) is not None:
        around.append(own)
    return result
