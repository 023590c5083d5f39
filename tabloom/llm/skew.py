"""Joins by keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows; there are fewer such keys than that.
OFTEN = 2_000


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` with the columns of their group; rows without a group are left out.

    ``groups`` has one row per key, and in ``count`` at least the number of rows
    with it. Joined by key, a frequent group's rows would all reach one task.
    There can only be a few such groups, so these are sent to all tasks instead.
    """
    most = max(1, rows.count() // OFTEN)
    often = F.broadcast(groups.filter(F.col(count) > most))
    seldom = rows.join(F.broadcast(often.select(*keys)), keys, "left_anti").join(groups.filter(F.col(count) <= most), keys)
    return rows.join(often, keys).unionByName(seldom)
