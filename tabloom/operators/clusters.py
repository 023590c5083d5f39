"""Groups of similar rows, and how far each row lies from its group (MLlib k-means)."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.distribution import materialize, rebalance
from tabloom.operators.model import MAX_VOCABULARY, check_values
from tabloom.spec import FeatureSpec

#: Searches from different starts; the one with the closest groups is used.
STARTS = 3


def point_encoder(cleaned: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """What :func:`points` learns from ``cleaned``: the category values and every slot's deviation."""
    check_values(cleaned, dict.fromkeys(spec.categorical, MAX_VOCABULARY))
    slots = [f"{c}_slots" for c in spec.categorical]
    fitted = Pipeline(
        stages=[
            StringIndexer(inputCols=list(spec.categorical), outputCols=list(spec.index_columns)),
            OneHotEncoder(inputCols=list(spec.index_columns), outputCols=slots, dropLast=False),
            VectorAssembler(inputCols=[*slots, *spec.numeric_features], outputCol="slots"),
            StandardScaler(inputCol="slots", outputCol="point"),
        ]
    ).fit(cleaned)
    if not all(map(math.isfinite, fitted.stages[-1].std)):
        raise ValueError("infinite values have no distance")
    return fitted


def points(rows: DataFrame, spec: FeatureSpec, encoder: PipelineModel | None = None) -> DataFrame:
    """``rows`` with a vector ``point``: the numbers and a 0/1 slot per category value.

    Every slot is divided by its standard deviation; slots that never vary are 0.
    Values and deviations are learned from ``rows`` unless an ``encoder`` has them.
    """
    encoded = (encoder or point_encoder(rows, spec)).transform(rows)
    return encoded.drop("slots", *(f"{c}_slots" for c in spec.categorical), *spec.index_columns)


def distances(cleaned: DataFrame, spec: FeatureSpec, clusters: int = 50, seed: int = 42) -> DataFrame:
    """Each row's cluster and its distance from the mean of the cluster's rows.

    Labels play no part. Returns the columns of ``cleaned`` with ``cluster`` and
    ``distance``. Rows with equal features are grouped as one point with their
    number as its weight, so floods of equal rows cost little. A table without
    rows gives none; an infinite value is an error.
    """
    if cleaned.isEmpty():
        return cleaned.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    encoder = point_encoder(cleaned, spec)
    # Counted before they are encoded: counts are hashed, where carrying vectors would sort all rows.
    distinct = cleaned.groupBy(*spec.slot_sources).agg(F.count("*").cast("double").alias("weight"))
    kept, _ = materialize(rebalance(points(distinct, spec, encoder).select("point", "weight")))
    try:
        search = KMeans(k=clusters, featuresCol="point", weightCol="weight", predictionCol="cluster", maxIter=200, tol=1e-6)
        fitted = min((search.copy({search.seed: seed + i}).fit(kept) for i in range(STARTS)), key=lambda m: m.summary.trainingCost)
        grouped = fitted.transform(kept)
        means = grouped.groupBy("cluster").agg(Summarizer.mean(F.col("point"), F.col("weight")).alias("mean")).collect()
    finally:
        kept.unpersist()
    centres = cleaned.sparkSession.createDataFrame([(r["cluster"], r["mean"].toArray().tolist()) for r in means], "cluster int, mean array<double>")
    apart = F.zip_with(vector_to_array("point"), "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x))
    # At most one mean per cluster.
    placed = fitted.transform(points(cleaned, spec, encoder)).join(F.broadcast(centres), "cluster")
    return placed.select(*cleaned.columns, "cluster", distance.alias("distance"))
