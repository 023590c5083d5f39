"""Property tests: the lenient cast against a plain Python statement of its
grammar, and cleaning laws on generated dirty rows."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import bag
from tabloom.functions import lenient_double
from tabloom.operators.cleaning import clean, clean_typed
from tabloom.operators.scaling import replicate
from tabloom.spec import VIEWING

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?")


def expected_double(text: str | None) -> float | None:
    """The documented grammar: trimmed signed decimal with optional exponent
    and d/f suffix, or a NaN / infinity word; anything else is NULL."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if NUMBER.fullmatch(t):
        return float(t.rstrip("dDfF"))
    low = t.lower()
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    if low == "nan" or t in ("+NaN", "-NaN"):
        return math.nan
    return None


# Generated cell text is made up for the tests and deliberately malformed.
texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eEdf ,$%na", max_size=8),
    st.sampled_from(["NaN", "nan", "inf", "-Infinity", "Infinity", "12O", "1,5", " 45.0 "]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=300))
def test_lenient_double_follows_grammar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(lenient_double(F.col("s"))).collect()]
    for v, g in zip(values, got):
        e = expected_double(v)
        if e is None or g is None:
            assert e is None and g is None, v
        elif math.isnan(e):
            assert math.isnan(g), v
        else:
            assert g == e, v


raw_rows = st.lists(
    st.tuples(
        st.integers(1, 50),
        st.sampled_from([None, "Basic", "basic", "Premium "]),
        *[st.sampled_from([None, "", "TV", " tv", "unknown"]) for _ in range(5)],
        *[texts for _ in range(4)],
        st.sampled_from([None, "True", " true ", "0", "maybe", "yes"]),
    ),
    min_size=0,
    max_size=60,
)

RAW_SCHEMA = (
    "view_id long, subscription_plan string, device_type string, action string, quality string, "
    "user_rating string, genre_primary string, watch_duration_minutes string, "
    "progress_percentage string, age string, monthly_spend string, is_active string"
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw_rows)
def test_cleaning_laws(spark, rows):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    cleaned = clean(df, VIEWING)
    once = cleaned.collect()
    assert len(once) == len(rows)
    assert bag(clean_typed(cleaned, VIEWING).collect()) == bag(once)
    for r in once:
        assert all(r[c] is not None for c in VIEWING.categorical)
        assert all(r[c] is not None and not math.isnan(r[c]) for c in VIEWING.numeric_features)
    big = replicate(cleaned, 3)
    counts = lambda t: bag(t.groupBy("device_type").count().collect())
    shares = [(k, n * 3) for k, n in counts(cleaned)]
    assert counts(big) == sorted(shares, key=repr)


NAMES = ["a", "b", "c", "x", "y"]
field = st.one_of(
    st.just(""),
    st.just('""'),
    st.text(alphabet="pq 12.N", min_size=1, max_size=5).filter(lambda t: t.strip() == t or t.strip()),
    st.text(alphabet="pq ,1", min_size=1, max_size=5).map(lambda t: f'"{t}"'),
)


@st.composite
def csv_files(draw):
    files = []
    for file_id in range(draw(st.integers(1, 3))):
        header = draw(st.permutations(NAMES))[: draw(st.integers(1, len(NAMES)))]
        lines = [",".join(header)]
        for _ in range(draw(st.integers(0, 6))):
            if draw(st.booleans()) and draw(st.booleans()):
                lines.append(draw(st.sampled_from(["", "  ", "\t"])))
                continue
            width = draw(st.integers(1, len(header) + 2))
            lines.append(",".join(draw(field) for _ in range(width)))
        files.append((file_id, lines))
    return files


def brute_force_records(files, wanted):
    import csv

    out = []
    for file_id, lines in files:
        header = lines[0].split(",")
        for line_no, line in enumerate(lines[1:], start=2):
            if not line.strip():
                continue
            fields = next(csv.reader([line]))
            values = []
            for name in wanted:
                pos = header.index(name) if name in header else -1
                v = fields[pos] if 0 <= pos < len(fields) else None
                values.append(v if v else None)
            out.append((file_id, line_no, *values))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(csv_files())
def test_csv_lines_match_python_csv(spark, files):
    from tabloom.sources.csv import read_csv_lines

    rows = [(fid, n, line) for fid, lines in files for n, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, "file_id long, line_no int, line string")
    wanted = ["a", "c", "y", "missing"]
    got = read_csv_lines(df, wanted).collect()
    assert bag(got) == bag(brute_force_records(files, wanted))
