"""End-to-end jobs on the smallest tables: sizes, laws and run metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tabloom.plans import viewing


def _majority_share(spark, data_dir):
    shares = viewing.viewing_label_index(spark, data_dir).agg(F.max("share")).first()[0]
    return shares


def test_train_and_evaluate_reports_sizes_and_accuracy(spark):
    data = sf_dir("0.001")
    row = viewing.train_and_evaluate_viewing(spark, data).first()
    base = viewing.viewing_clean(spark, data).count()
    assert row["base_rows"] == base
    assert row["enlarged_rows"] == 32 * base and row["factor"] == 32.0
    assert row["fit_seconds"] > 0
    assert _majority_share(spark, data) <= row["train_accuracy"] <= 1.0


def test_csv_job_reads_every_record(spark):
    data = sf_dir("0.001")
    row = viewing.train_and_evaluate_csv(spark, data).first()
    assert row["base_rows"] == viewing.viewing_csv_ingest(spark, data).count()
    assert row["enlarged_rows"] == 32 * row["base_rows"]
