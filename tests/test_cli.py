"""The command-line runner lists its jobs and writes a job's result."""

from __future__ import annotations

from conftest import sf_dir
from tabloom import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "train_and_evaluate" in names and "viewing_clean" in names


def test_writes_a_result(spark, scratch):
    out = f"{scratch}/labels"
    assert cli.main(["viewing_label_index", sf_dir("0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["label_value", "rows", "share", "idx"]
    assert written.count() > 0
