"""CSV readers: header files, headerless files by position, and files as lines."""

from __future__ import annotations

import os

import pytest

from helpers import bag
from tabloom.sources.csv import read_csv, read_csv_lines, write_csv


# The CSV text and lines below are made up for the tests, with deliberately
# short, long, blank and quoted records.


def _write(path: str, text: str) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write(text)


def test_header_csv_reads_text_and_nulls(spark, tmp_path):
    path = str(tmp_path / "h")
    _write(path, 'a,b,c\n1,,""\n2, ,NA\n3\n4,x,y,z\n')
    got = read_csv(spark, path).collect()
    assert bag(got) == bag([("1", None, None), ("2", " ", "NA"), ("3", None, None), ("4", "x", "y")])


def test_positional_csv_names_columns(spark, tmp_path):
    path = str(tmp_path / "p")
    _write(path, "1,a,x\n2,b,y\n")
    df = read_csv(spark, path, names=["n", "s", "t"])
    assert df.columns == ["n", "s", "t"]
    assert df.count() == 2


def test_positional_csv_rejects_wrong_name_count(spark, tmp_path):
    path = str(tmp_path / "bad")
    _write(path, "1,a,x\n")
    with pytest.raises(ValueError):
        read_csv(spark, path, names=["n", "s"])


def test_round_trip_keeps_text(spark, scratch):
    rows = [("a,b", ' q"x ', None), ("", "plain", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    write_csv(df, scratch, options=options)
    back = read_csv(spark, scratch, names=["a", "b", "c"])
    # An empty text value comes back as NULL; everything else is unchanged.
    assert bag(back.collect()) == bag([("a,b", ' q"x ', None), (None, "plain", "z")])


def test_lines_are_read_by_each_files_header(spark):
    lines = [
        (1, 1, "b,a,extra"),
        (1, 2, 'x,"1,5",e'),
        (1, 3, "   "),
        (1, 4, "y"),
        (1, 5, 'z,"",e,more,fields'),
        (1, 6, "y"),
        (2, 1, "a"),
        (2, 2, " NA "),
        (2, 3, ""),
    ]
    df = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    got = read_csv_lines(df, ["a", "b", "missing"]).collect()
    expected = [
        (1, 2, "1,5", "x", None),
        (1, 4, None, "y", None),
        (1, 5, None, "z", None),
        (1, 6, None, "y", None),
        (2, 2, " NA ", None, None),
    ]
    assert bag(got) == bag(expected)
