"""Column expressions for calendar periods that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_A_DAY = 86_400_000_000


def utc_month(time: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    day = F.floor(F.unix_micros(F.col(time) if isinstance(time, str) else time) / F.lit(MICROS_A_DAY))
    return F.trunc(F.date_from_unix_date(day.cast("int")), "month")
