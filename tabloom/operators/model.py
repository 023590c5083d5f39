"""Encoding, assembly, decision-tree training, scoring and evaluation (MLlib).

A job's model is three stages: one multi-column string indexer that learns
every category vocabulary and the label index in a single pass, a vector
assembler (categories first, then numerics), and a Gini decision tree. Tree
training is MLlib's: binned features, one distributed pass per tree level
aggregating split statistics, so only split statistics and the finished tree
reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.session import fresh_path, remove_path
from tabloom.operators.encoding import distinct_counts
from tabloom.spec import FeatureSpec

FEATURES = "features"
PREDICTION = "prediction"
PROBABILITY = "probability"

# Most distinct values of a label for which a classifier is fitted.
MAX_CLASSES = 1_000

# Most distinct values of a column that is only encoded; a vocabulary is held in memory.
MAX_VOCABULARY = 1_000_000


@dataclass(frozen=True)
class TreeSettings:
    """Decision-tree parameters (Gini impurity)."""

    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0

    @classmethod
    def of(cls, spec: FeatureSpec) -> "TreeSettings":
        return cls(max_depth=spec.max_depth, max_bins=spec.max_bins, seed=spec.seed)


def index_categories(spec: FeatureSpec) -> StringIndexer:
    """One indexer for every categorical feature and the label.

    Frequency-descending order, ties alphabetical; ``keep`` gives NULL and
    unseen values the extra index ``k``.
    """
    return StringIndexer(
        inputCols=list(spec.categorical) + [spec.label],
        outputCols=list(spec.index_columns) + [spec.label_index],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def assemble(spec: FeatureSpec, on_invalid: str | None = None) -> VectorAssembler:
    """Category indices, then numeric features, into one ``features`` vector.

    ``keep`` turns a NULL slot into NaN; ``error`` fails on NULL or NaN.
    """
    mode = on_invalid or ("error" if spec.strict_assembly else "keep")
    return VectorAssembler(
        inputCols=list(spec.index_columns) + list(spec.numeric_features),
        outputCol=FEATURES,
        handleInvalid=mode,
    )


def decision_tree(spec: FeatureSpec, settings: TreeSettings | None = None) -> DecisionTreeClassifier:
    """A Gini decision tree predicting the spec's label index."""
    s = settings or TreeSettings.of(spec)
    return DecisionTreeClassifier(
        labelCol=spec.label_index,
        featuresCol=FEATURES,
        predictionCol=PREDICTION,
        probabilityCol=PROBABILITY,
        impurity="gini",
        maxDepth=s.max_depth,
        maxBins=s.max_bins,
        minInstancesPerNode=s.min_instances_per_node,
        minInfoGain=s.min_info_gain,
        seed=s.seed,
    )


def unfitted_model(spec: FeatureSpec, settings: TreeSettings | None = None) -> Pipeline:
    """The unfitted three-stage model of a spec."""
    return Pipeline(stages=[index_categories(spec), assemble(spec), decision_tree(spec, settings)])


def check_values(df: DataFrame, most: Mapping[str, int]) -> None:
    """Fail, naming the columns, if a column has more distinct values than ``most`` allows.

    The values are counted on the executors, so an oversized vocabulary never
    reaches Spark's driver.
    """
    too_many = [
        f"{r['column_name']} ({r['distinct_values']} values)"
        for r in distinct_counts(df, list(most)).collect()
        if r["distinct_values"] > most[r["column_name"]]
    ]
    if too_many:
        raise ValueError("columns with too many distinct values: " + ", ".join(sorted(too_many)))


def check_bins(df: DataFrame, spec: FeatureSpec, settings: TreeSettings | None = None) -> None:
    """Fail, naming the columns, if a category can't fit the tree's bins or the label has too many classes.

    A feature needs a bin more than it has values, for NULL and unseen ones.
    """
    bins = (settings or TreeSettings.of(spec)).max_bins
    check_values(df, {c: bins - 1 for c in spec.categorical} | {spec.label: MAX_CLASSES})


def fit(df: DataFrame, spec: FeatureSpec, settings: TreeSettings | None = None) -> PipelineModel:
    """Fit indexer, assembler and tree on ``df`` (a cleaned table) as one model.

    A category that cannot fit the tree's bins is reported by name first.
    """
    check_bins(df, spec, settings)
    return fit_checked(df, spec, settings)


def fit_checked(
    df: DataFrame, spec: FeatureSpec, settings: TreeSettings | None = None, encoder: PipelineModel | None = None
) -> PipelineModel:
    """:func:`fit` without its check, for rows whose values passed :func:`check_bins` already.

    Vocabularies are learned from ``df`` unless an ``encoder`` that has them is given.
    """
    encoder = encoder or encoder_of(df, spec)
    return PipelineModel(stages=[*encoder.stages, decision_tree(spec, settings).fit(encoder.transform(df))])


def encoder_of(df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """The indexer, fitted on ``df``, and the assembler: a spec's model without the tree."""
    return PipelineModel(stages=[index_categories(spec).fit(df), assemble(spec)])


def counted_encoder(counts: Mapping[str, Mapping[str, int]], spec: FeatureSpec) -> PipelineModel:
    """What :func:`encoder_of` learns from rows in which each column's values occur ``counts`` times."""
    names = zip([*spec.categorical, spec.label], [*spec.index_columns, spec.label_index])
    indexers = []
    for column, index in names:
        seen = counts.get(column, {})
        ordered = sorted(seen, key=lambda value: (-seen[value], value))
        indexers.append(StringIndexerModel.from_labels(ordered, column, index, handleInvalid="keep"))
    return PipelineModel(stages=[*indexers, assemble(spec)])


def fit_encoder(df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """:func:`encoder_of`, for rows whose vocabularies may be too large to hold: that fails, naming the columns."""
    check_values(df, dict.fromkeys([*spec.categorical, spec.label], MAX_VOCABULARY))
    return encoder_of(df, spec)


def encode(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply only the indexer and assembler stages of a fitted model."""
    indexer, assembler = model.stages[0], model.stages[1]
    return assembler.transform(indexer.transform(df))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add category and label indices, ``features``, ``rawPrediction``,
    ``probability`` and ``prediction`` (a class index, never label text)."""
    return model.transform(df)


def predicted_label(model: PipelineModel) -> Column:
    """The label text of the predicted class; NULL for the extra class of NULL and unseen labels."""
    labels = F.array(*map(F.lit, model.stages[0].labelsArray[-1])).cast("array<string>")
    return F.try_element_at(labels, (F.col(PREDICTION) + 1).cast("int"))


def accuracy(scored: DataFrame, label_col: str, prediction_col: str = PREDICTION) -> float:
    """Share of rows whose prediction equals the label index (NaN when empty)."""
    value = scored.agg(
        F.avg((F.col(label_col) == F.col(prediction_col)).cast("double")).alias("a")
    ).first()["a"]
    return float("nan") if value is None else float(value)


def class_accuracy(scored: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows and training accuracy per label value as stored (NULL its own row).

    Columns: <label>, label_idx, rows, train_accuracy.
    """
    correct = (F.col(spec.label_index) == F.col(PREDICTION)).cast("double")
    return scored.groupBy(spec.label).agg(
        F.first(spec.label_index).alias("label_idx"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(correct).alias("train_accuracy"),
    )


def confusion(scored: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows per (label index, predicted index) pair that occurs."""
    return scored.groupBy(
        F.col(spec.label_index).alias("label_idx"), F.col(PREDICTION).alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def scored_rows(model: PipelineModel, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Key, label index, prediction and class probabilities of every row."""
    scored = predict(model, df)
    return scored.select(
        F.col(spec.key),
        F.col(spec.label_index).alias("label_idx"),
        F.col(PREDICTION).alias("prediction"),
        vector_to_array(PROBABILITY).alias("probability"),
    )


def feature_rows(model: PipelineModel, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Key, label index and the feature vector as an array of doubles."""
    encoded = encode(model, df)
    return encoded.select(
        F.col(spec.key),
        F.col(spec.label_index).alias("label_idx"),
        vector_to_array(FEATURES).alias("features"),
    )


TREE_NODE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.IntegerType(), False),
        T.StructField("parent_id", T.IntegerType(), True),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("is_leaf", T.BooleanType(), False),
        T.StructField("feature", T.StringType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("left_categories", T.ArrayType(T.DoubleType()), True),
        T.StructField("prediction", T.DoubleType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("impurity", T.DoubleType(), False),
    ]
)


def tree_nodes(spark: SparkSession, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """The fitted tree node by node, with the training rows that reached each node.

    The tree is saved with MLlib's own writer and its node table read back, so
    split statistics come from the model itself. A tree has at most
    ``2 ** (maxDepth + 1) - 1`` nodes, so it is small enough to walk on the driver
    to add parent ids and depths.
    """
    tree: DecisionTreeClassificationModel = model.stages[-1]
    path = fresh_path(spark, "trees")
    tree.write().save(path)
    try:
        nodes = {
            r["id"]: r
            for r in spark.read.parquet(f"{path}/data")
            .select("id", "prediction", "impurity", "impurityStats", "rawCount",
                    "leftChild", "rightChild", "split")
            .collect()
        }
    finally:
        remove_path(spark, path)
    parent: dict[int, int | None] = {}
    depth: dict[int, int] = {}
    root = min(nodes)
    stack = [(root, None, 0)]
    rows = []
    while stack:
        node_id, parent_id, d = stack.pop()
        node = nodes[node_id]
        parent[node_id], depth[node_id] = parent_id, d
        leaf = node["leftChild"] < 0
        feature = threshold = left = None
        if not leaf:
            split = node["split"]
            feature = spec.slot_sources[split["featureIndex"]]
            values = [float(v) for v in split["leftCategoriesOrThreshold"]]
            if split["numCategories"] >= 0:
                left = sorted(values)
            else:
                threshold = values[0]
            stack.append((node["rightChild"], node_id, d + 1))
            stack.append((node["leftChild"], node_id, d + 1))
        counts = node["impurityStats"] or []
        rows.append(
            (
                int(node_id),
                parent_id,
                d,
                leaf,
                feature,
                threshold,
                left,
                float(node["prediction"]),
                int(round(sum(counts))) if counts else int(node["rawCount"]),
                float(node["impurity"]),
            )
        )
    rows.sort(key=lambda r: r[0])
    return spark.createDataFrame(rows, TREE_NODE_SCHEMA)


def feature_importance(nodes: DataFrame, spec: FeatureSpec) -> DataFrame:
    """How much of the impurity a tree removes is removed by splits on each feature.

    ``nodes`` is the result of :func:`tree_nodes`. Returns one row per feature of
    the spec, used or not: feature, importance (adds up to 1, or 0 for a tree
    without splits) and splits.
    """
    weight = F.col("rows") * F.col("impurity")
    below = nodes.groupBy(F.col("parent_id").alias("node_id")).agg(F.sum(weight).alias("below"))
    removed = F.greatest(weight - F.col("below"), F.lit(0.0))  # never negative but for rounding
    splits = nodes.join(below, "node_id").groupBy("feature").agg(F.sum(removed).alias("removed"), F.count("*").alias("splits"))
    features = nodes.sparkSession.createDataFrame([(f,) for f in spec.slot_sources], "feature string")
    everything = Window.partitionBy()  # one row per feature
    return features.join(splits, "feature", "left").select(
        "feature",
        F.coalesce(F.try_divide("removed", F.sum("removed").over(everything)), F.lit(0.0)).alias("importance"),
        F.coalesce("splits", F.lit(0)).cast("int").alias("splits"),
    )
