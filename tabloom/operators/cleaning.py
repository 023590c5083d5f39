"""Projection and cleaning operators.

Cleaning never drops a row: numeric text is cast leniently and NULL/NaN become
``0.0``; boolean flags become 0/1 indicators; missing categories become
``'unknown'``; the label is never touched. :func:`clean` builds the whole step
as projections right after the scan, and only the columns the spec names are read
from storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.casts import (
    UNKNOWN,
    fill_categorical_value,
    fill_numeric_value,
    indicator,
    lenient_boolean,
    lenient_double,
)
from tabloom.spec import FeatureSpec


def project(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def derive(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(dict(exprs))


def drop(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns."""
    return df.drop(*cols)


def to_double(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast text columns to double leniently (malformed text gives NULL)."""
    return df.withColumns({c: lenient_double(c) for c in cols})


def to_boolean(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast text columns to boolean leniently (unrecognised text gives NULL)."""
    return df.withColumns({c: lenient_boolean(c) for c in cols})


def to_indicator(df: DataFrame, col: str, out: str) -> DataFrame:
    """Write ``out`` = 1.0 where ``col`` is true, 0.0 where false or NULL; drop ``col``."""
    return df.withColumn(out, indicator(col)).drop(col)


def fill_categorical(df: DataFrame, cols: Iterable[str], value: str = UNKNOWN) -> DataFrame:
    """Replace NULL by a constant category."""
    return df.withColumns({c: fill_categorical_value(c, value) for c in cols})


def fill_numeric(df: DataFrame, cols: Iterable[str], value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN by a constant; infinities stay."""
    return df.withColumns({c: fill_numeric_value(c, value) for c in cols})


# Transient column with all cleaned numbers of a row.
_NUMBERS = "__tabloom_numbers"


def clean_numbers(spec: FeatureSpec) -> Column:
    """The cleaned numeric features as one array, in the spec's order.

    One expression for all of them: with dozens of columns, an expression each
    makes generated code that is too long for the JVM to compile, and slow.
    """
    return F.transform(F.array(*spec.numeric), lambda text: fill_numeric_value(lenient_double(text)))


def cleaning_exprs(spec: FeatureSpec) -> dict[str, Column]:
    """The cleaned value of every spec column, keyed by output name, given :func:`clean_numbers`."""
    exprs: dict[str, Column] = {spec.label: F.col(spec.label)}
    for c in spec.categorical:
        exprs[c] = fill_categorical_value(c)
    for i, c in enumerate(spec.numeric):
        exprs[c] = F.col(_NUMBERS)[i]
    for c, out in zip(spec.boolean, spec.indicators):
        exprs[out] = indicator(lenient_boolean(c))
    return exprs


def clean(
    df: DataFrame, spec: FeatureSpec, with_key: bool = True, carry: Iterable[str] = ()
) -> DataFrame:
    """Cast and impute every feature of ``spec`` in one pass.

    Output columns follow :meth:`FeatureSpec.clean_columns`, with the ``carry``
    columns passed through unchanged right after the key. The key (if kept)
    and the label are copied unchanged. Row count is preserved.
    """
    exprs = cleaning_exprs(spec)
    names = list(spec.clean_columns(with_key=with_key))
    at = 1 if with_key and spec.key else 0
    names[at:at] = list(carry)
    return df.withColumn(_NUMBERS, clean_numbers(spec)).select(*[exprs[n].alias(n) if n in exprs else F.col(n) for n in names])


def clean_typed(df: DataFrame, spec: FeatureSpec, with_key: bool = True) -> DataFrame:
    """Clean a table whose features may already be typed (idempotent form).

    Numeric features that are already doubles are only imputed, indicator
    columns already present are kept, so ``clean_typed(clean(x)) == clean(x)``.
    """
    types = dict(df.dtypes)
    exprs: dict[str, Column] = {spec.label: F.col(spec.label)}
    for c in spec.categorical:
        exprs[c] = fill_categorical_value(c)
    for c in spec.numeric:
        value = F.col(c) if types.get(c) == "double" else lenient_double(c)
        exprs[c] = fill_numeric_value(value)
    for c, out in zip(spec.boolean, spec.indicators):
        if out in types:
            exprs[out] = fill_numeric_value(F.col(out).cast("double"))
        else:
            exprs[out] = indicator(lenient_boolean(c))
    cols = [exprs[n].alias(n) if n in exprs else F.col(n) for n in spec.clean_columns(with_key=with_key)]
    return df.select(*cols)
