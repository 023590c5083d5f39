"""Judging classifiers on rows that they were not fitted on.

``backtest`` refits on everything that had arrived before each month and scores
the month. ``tune_tree`` compares tree settings over folds, and
``compare_classifiers`` compares kinds of classifier on one split.
``recall_on_unseen_records`` keeps equal records on one side of it. All of them
learn vocabularies, label indices and models from the training rows only, so a
value that only the scored rows have is unseen, as it would be in use.

Splits follow a column's value, never a random draw: copies of a row stay on one
side, and running a job again gives the same split. Several fits run at a time on
a small table, since one leaves most of a cluster idle. On a large table they run
one after another: each stores a binned copy of its rows, and several of those
would push one another out of memory.
"""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.dates import utc_month
from tabloom.operators.distribution import materialize, rebalance, settle
from tabloom.operators.encoding import value_counts
from tabloom.operators.model import (
    FEATURES,
    PREDICTION,
    TreeSettings,
    check_bins,
    counted_encoder,
    decision_tree,
    encoder_of,
    fit,
    fit_checked,
    predict,
)
from tabloom.session import default_parallelism
from tabloom.spec import FeatureSpec

#: Fits that run at a time on a small table.
PARALLEL = 4

#: Rows per core from which one fit keeps a cluster busy.
BUSY_ROWS = 400_000

BACKTEST = "month date, train_rows long, test_rows long, baseline_accuracy double, test_accuracy double"
TUNING = "max_depth int, max_bins int, mean_accuracy double, min_accuracy double, chosen boolean"
COMPARISON = "classifier string, train_rows long, test_rows long, fit_seconds double, train_accuracy double, test_accuracy double"


@contextmanager
def kept(df: DataFrame):
    """``df`` spread evenly and persisted while the block runs."""
    cached, _ = materialize(rebalance(df))
    try:
        yield cached
    finally:
        cached.unpersist()


def at_once(spark: SparkSession, work: Callable, items: Iterable, rows: int) -> list:
    """``work`` of every item, in order, with the session's local properties.

    Several run at a time if ``rows``, the size of the table they read, is small.
    """
    busy = rows >= BUSY_ROWS * default_parallelism(spark)
    with ThreadPool(1 if busy else PARALLEL) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items, chunksize=1)


def earlier_counts(rows: DataFrame, columns: Sequence[str], months: Sequence) -> list[dict[str, Counter]]:
    """For each of the ordered ``months``, how often each column's values occur in earlier ones.

    One pass counts the values of every month; NULL isn't counted.
    """
    before = rows.filter(F.col("_month") < F.lit(months[-1]))
    counted = value_counts(before, columns, by=["_month"]).filter(F.col("value").isNotNull()).collect()
    of_month = defaultdict(lambda: defaultdict(Counter))
    for month, column, value, n in counted:
        of_month[month][column][value] = n
    total = {c: Counter() for c in columns}
    result = []
    for month in months:
        result.append(total)
        total = {c: total[c] + of_month[month][c] for c in columns}
    return result


def share(condition: Column) -> Column:
    """The share of rows for which a condition holds."""
    return F.avg(condition.cast("double"))


def backtest(cleaned: DataFrame, spec: FeatureSpec, arrived: str, settings: TreeSettings | None = None) -> DataFrame:
    """Each month's rows scored by a classifier fitted on all rows that arrived earlier.

    ``cleaned`` has a timestamp column ``arrived``; months are UTC calendar
    months, and rows without a time are left out. Returns one row per month with rows except the earliest: month (its first day),
    train_rows, test_rows, baseline_accuracy (share of the month's rows with the
    most frequent label of the training rows) and test_accuracy.
    """
    month = utc_month(arrived).alias("_month")
    columns = spec.clean_columns(with_key=False)
    with kept(cleaned.filter(F.col(arrived).isNotNull()).select(*columns, month)) as rows:
        sizes = sorted(map(tuple, rows.groupBy("_month").count().collect()))
        counts = []
        if len(sizes) > 1:
            check_bins(rows.filter(F.col("_month") < F.lit(sizes[-1][0])), spec, settings)
            counts = earlier_counts(rows, [*spec.categorical, spec.label], [day for day, _ in sizes])

        def judge(k: int) -> tuple:
            first_day, size = sizes[k]
            training = rows.filter(F.col("_month") < F.lit(first_day))
            fitted = fit_checked(training, spec, settings, counted_encoder(counts[k], spec))
            label = F.col(spec.label_index)
            scored = predict(fitted, rows.filter(F.col("_month") == F.lit(first_day)))
            shares = scored.agg(share(label == 0), share(label == F.col(PREDICTION))).first()
            return first_day, sum(n for _, n in sizes[:k]), size, *shares

        months = at_once(rows.sparkSession, judge, range(1, len(sizes)), sum(n for _, n in sizes))
    return cleaned.sparkSession.createDataFrame(months, BACKTEST)


def tune_tree(
    cleaned: DataFrame, spec: FeatureSpec, depths: Sequence[int], bins: Sequence[int], fold: Column, folds: int = 3
) -> DataFrame:
    """Accuracy on held-out rows for every pair of tree depth and bin count.

    ``fold`` gives each row's fold, from 0. Every fold is scored by trees fitted
    on the others; folds without rows, or without rows to train on, are left out.
    Returns one row per pair: max_depth, max_bins, mean_accuracy and min_accuracy
    over the folds, and chosen, true for the highest mean (of equal ones, for the
    smallest depth, then the fewest bins).

    A fold's rows are encoded once for all its trees, and one pass scores them all.
    """
    grid = [replace(TreeSettings.of(spec), max_depth=d, max_bins=b) for d, b in product(sorted(depths), sorted(bins))]
    scores: list[list[float]] = []
    with kept(cleaned.select(*spec.clean_columns(with_key=False), fold.alias("_fold"))) as rows:
        check_bins(rows, spec, replace(grid[0], max_bins=min(bins)))
        there = {r["_fold"]: r["count"] for r in rows.groupBy("_fold").count().collect()}
        for k in range(folds if len(there) > 1 else 0):
            if k not in there:
                continue
            training, test = rows.filter(F.col("_fold") != k), rows.filter(F.col("_fold") == k)
            encoder = encoder_of(training, spec)
            with kept(encoder.transform(training).select(FEATURES, spec.label_index)) as encoded:
                trees = at_once(encoded.sparkSession, lambda s: decision_tree(spec, s).fit(encoded), grid, sum(there.values()))
            scored = encoder.transform(test).select(FEATURES, spec.label_index)
            for i, tree in enumerate(trees):
                tree.setPredictionCol(f"{PREDICTION}_{i}").setProbabilityCol("").setRawPredictionCol("")
                scored = tree.transform(scored)
            scores.append(list(scored.agg(*(share(F.col(spec.label_index) == F.col(f"{PREDICTION}_{i}")) for i in range(len(grid)))).first()))
    means = [sum(s[i] for s in scores) / len(scores) if scores else None for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: (means[i] or 0.0, -i))
    results = [
        (s.max_depth, s.max_bins, means[i], min((f[i] for f in scores), default=None), i == best) for i, s in enumerate(grid)
    ]
    return cleaned.sparkSession.createDataFrame(results, TUNING)


def distinct_records(cleaned: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows with equal features as one record: the features, label, id and keys.

    ``id`` is the record's smallest key and ``keys`` its number of distinct keys.
    The label is the one that most of those keys have; NULL is a label, and of
    equally frequent ones the first in code-point order counts, NULL last. Counting
    per label first keeps a record that floods the table out of a single task.
    """
    features, label = spec.slot_sources, F.col(spec.label)
    labelled = cleaned.groupBy(*features, spec.label).agg(F.min(spec.key).alias("id"), F.count_distinct(spec.key).alias("keys"))
    order = F.struct(-F.col("keys"), label.isNull(), label)
    return labelled.groupBy(*features).agg(F.min_by(label, order).alias(spec.label), F.min("id").alias("id"), F.sum("keys").alias("keys"))


def recall_on_unseen_records(cleaned: DataFrame, spec: FeatureSpec, held_out: Callable[[Column], Column]) -> DataFrame:
    """How many records of each label a classifier recognises that never saw them.

    Rows with equal features are one record, so none is on both sides of the split;
    ``held_out`` decides by a record's id. Returns one row per label, NULL included:
    the label, keys (distinct keys of its records), train_records, test_records and
    recall (NULL if none is held out).
    """
    held = held_out(F.col("id"))
    with kept(distinct_records(cleaned, spec).withColumn("_held_out", held)) as records:
        training = records.filter(~F.col("_held_out"))
        scored = predict(fit(training, spec), records)
        right = F.when(F.col("_held_out"), (F.col(spec.label_index) == F.col(PREDICTION)).cast("double"))
        result = scored.groupBy(spec.label).agg(
            F.sum("keys").alias("keys"),
            F.count_if(~F.col("_held_out")).alias("train_records"),
            F.count_if("_held_out").alias("test_records"),
            F.avg(right).alias("recall"),
        )
        return settle(result)


def random_forest(spec: FeatureSpec, trees: int = 20) -> Estimator:
    """A forest of trees with the settings of the spec's tree."""
    return RandomForestClassifier(
        labelCol=spec.label_index, featuresCol=FEATURES, predictionCol=PREDICTION,
        numTrees=trees, maxDepth=spec.max_depth, maxBins=spec.max_bins, seed=spec.seed,
    )


def logistic_regression(spec: FeatureSpec) -> Estimator:
    """Multinomial regression on 0/1 slots for the category values and on the numbers.

    A little regularisation keeps the weights finite where a slot decides the class.
    """
    slots = [f"{c}_slots" for c in spec.categorical]
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=list(spec.index_columns), outputCols=slots, dropLast=False),
            VectorAssembler(inputCols=[*slots, *spec.numeric_features], outputCol="slots"),
            LogisticRegression(labelCol=spec.label_index, featuresCol="slots", predictionCol=PREDICTION, family="multinomial", regParam=1e-4),
        ]
    )


def compare_classifiers(cleaned: DataFrame, spec: FeatureSpec, held_out: Column) -> DataFrame:
    """A decision tree, a random forest and a logistic regression on one split.

    All three are fitted on the rows for which ``held_out`` isn't true. Returns one
    row per classifier: classifier, train_rows, test_rows, fit_seconds (wall time
    of its fit alone, on encoded rows that are already in memory), train_accuracy
    and test_accuracy (null if no row is held out). The fits run one after
    another, so their times can be compared.
    """
    kinds = {"decision_tree": decision_tree(spec), "random_forest": random_forest(spec), "logistic_regression": logistic_regression(spec)}
    held = F.coalesce(held_out, F.lit(False)).alias("_held_out")
    results = []
    with kept(cleaned.select(*spec.clean_columns(with_key=False), held)) as rows:
        training = rows.filter(~F.col("_held_out"))
        check_bins(training, spec)
        columns = [FEATURES, *spec.index_columns, *spec.numeric_features, spec.label_index, "_held_out"]
        with kept(encoder_of(training, spec).transform(rows).select(*columns)) as encoded:
            size = {r["_held_out"]: r["count"] for r in encoded.groupBy("_held_out").count().collect()}
            for name, classifier in kinds.items():
                start = time.perf_counter()
                fitted = classifier.fit(encoded.filter(~F.col("_held_out")))
                seconds = time.perf_counter() - start
                right = share(F.col(spec.label_index) == F.col(PREDICTION))
                scored = {r["_held_out"]: r["right"] for r in fitted.transform(encoded).groupBy("_held_out").agg(right.alias("right")).collect()}
                results.append((name, size.get(False, 0), size.get(True, 0), seconds, scored.get(False), scored.get(True)))
    return cleaned.sparkSession.createDataFrame(results, COMPARISON)
