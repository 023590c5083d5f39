"""Lenient casts, missing-value predicates and imputation expressions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabloom.functions import (
    fill_categorical_value,
    fill_numeric_value,
    indicator,
    is_missing,
    lenient_boolean,
    lenient_double,
)


# All cell values below are made up for the tests: deliberately malformed text
# of the kinds a CSV export delivers.


def _one_col(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_lenient_double_accepts_numbers_and_special_words(spark):
    got = _one_col(spark, ["1e3", " 2.5 ", "NaN", "inf", "-Infinity", "1.5f", "+3", "1e400"], lenient_double)
    assert got[0] == 1000.0 and got[1] == 2.5 and math.isnan(got[2])
    assert got[3] == float("inf") and got[4] == float("-inf")
    assert got[5] == 1.5 and got[6] == 3.0 and got[7] == float("inf")


def test_lenient_double_rejects_other_text(spark):
    got = _one_col(spark, ["abc", "", "1,5", "12O", "$13.99", "100%", "n/a", "0x1p3", "0X1.8p1", None], lenient_double)
    assert got == [None] * 10


def test_lenient_boolean_forms(spark):
    trues = ["true", "T", "yes", "y", "1", " True ", "TRUE"]
    falses = ["f", "no", "n", "0", "FALSE"]
    others = ["1.0", "abc", "", "maybe", None]
    got = _one_col(spark, trues + falses + others, lenient_boolean)
    assert got == [True] * len(trues) + [False] * len(falses) + [None] * len(others)


def test_indicator_treats_null_as_false(spark):
    got = _one_col(spark, [True, False, None], indicator, "s boolean")
    assert got == [1.0, 0.0, 0.0]


def test_fill_numeric_keeps_infinity(spark):
    got = _one_col(spark, [float("nan"), None, float("inf"), -2.0], fill_numeric_value, "s double")
    assert got == [0.0, 0.0, float("inf"), -2.0]


def test_is_missing_numeric_and_text(spark):
    nums = _one_col(spark, [float("nan"), None, 1.0], lambda c: is_missing(c, True), "s double")
    texts = _one_col(spark, ["", None, "x"], lambda c: is_missing(c, False))
    assert nums == [True, True, False]
    assert texts == [False, True, False]


def test_fill_categorical_keeps_text_exactly(spark):
    got = _one_col(spark, [None, "", " a ", "unknown"], fill_categorical_value)
    assert got == ["unknown", "", " a ", "unknown"]
