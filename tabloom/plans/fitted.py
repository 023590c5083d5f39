"""Fitting a spec's classifier on a whole cleaned table, and saving models."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabloom.operators import model
from tabloom.operators.distribution import materialize, rebalance
from tabloom.session import path_exists, publish, remove_path
from tabloom.spec import FeatureSpec


def fit_on(rows: DataFrame, spec: FeatureSpec, settings: model.TreeSettings | None = None) -> PipelineModel:
    """The model of ``spec`` fitted on ``rows``, a cleaned table.

    The rows are spread evenly and persisted for the passes of the fit, then released.
    """
    cached, _ = materialize(rebalance(rows))
    try:
        return model.fit(cached, spec, settings)
    finally:
        cached.unpersist()


def save_once(spark: SparkSession, fitted: PipelineModel, path: str) -> PipelineModel:
    """Save ``fitted`` at ``path`` unless a model is already there; return the
    model stored at ``path``.

    The model is written to a fresh folder first and then renamed into place,
    so a job that dies while saving never leaves a half-written model behind.
    """
    staged = f"{path}.staged-{uuid.uuid4().hex}"
    fitted.write().save(staged)
    if publish(spark, staged, path):
        return fitted
    remove_path(spark, staged)
    return PipelineModel.load(path)


def fitted_once(
    spark: SparkSession, base: Callable[[], DataFrame], spec: FeatureSpec, path: str
) -> PipelineModel:
    """The model saved at ``path``, or a new one fitted on ``base()`` and saved there.

    What is returned was read from storage. Saving before scoring starts means
    a restarted job scores with the very same model instead of refitting.
    """
    if not path_exists(spark, f"{path}/metadata"):
        save_once(spark, fit_on(base(), spec), path)
    return PipelineModel.load(path)
