"""Column expressions for reading dirty text as typed values.

Every function here returns a native Spark ``Column``: the work stays in the
JVM, inside whole-stage code generation, with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Category that stands in for a missing categorical value.
UNKNOWN = "unknown"

# Text forms read as true and as false by the lenient boolean cast
# (compared after trimming white space, case-insensitively).
TRUE_FORMS = ("t", "true", "y", "yes", "1")
FALSE_FORMS = ("f", "false", "n", "no", "0")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: ColumnOrName) -> Column:
    """Text to double; text that is not a number gives NULL instead of an error.

    Surrounding white space is ignored; signed decimals with an optional
    exponent and an optional trailing ``d``/``f`` parse; ``NaN`` and the
    infinity words parse case-insensitively; overflow gives an infinity.
    Hexadecimal numbers such as ``0x1p3`` are no decimals and give NULL.
    """
    text = _col(c)
    return F.when(~(text.contains("x") | text.contains("X")), text.try_cast("double"))


def lenient_boolean(c: ColumnOrName) -> Column:
    """Text to boolean: trimmed, case-insensitive t/true/y/yes/1 and
    f/false/n/no/0; any other text gives NULL."""
    return _col(c).try_cast("boolean")


def is_missing(c: ColumnOrName, numeric: bool = True) -> Column:
    """True for NULL, and for numeric columns also for NaN."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if numeric else col.isNull()


def indicator(c: ColumnOrName) -> Column:
    """1.0 where the boolean is true; 0.0 where it is false or NULL."""
    return F.when(_col(c), F.lit(1.0)).otherwise(F.lit(0.0))


def fill_numeric_value(c: ColumnOrName, value: float = 0.0) -> Column:
    """Replace NULL and NaN by ``value``; infinities are kept."""
    filler = F.lit(float(value))
    return F.coalesce(F.nanvl(_col(c), filler), filler)


def fill_categorical_value(c: ColumnOrName, value: str = UNKNOWN) -> Column:
    """Replace NULL by the constant category ``value``; other text is kept exactly."""
    return F.coalesce(_col(c), F.lit(value))


def is_infinite(c: ColumnOrName) -> Column:
    """True for positive or negative infinity."""
    col = _col(c)
    return col.isin(float("inf"), float("-inf"))
