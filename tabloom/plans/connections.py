"""Jobs over network connection records.

Input in a data folder: ``net_connections``, one row per captured connection
with the 42 fields of the classic connection-record layout as text. Each public
function takes ``(spark, data_dir)`` and returns a DataFrame; constants ending
in ``_SQL`` state the same result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import encoding, model, profiling
from tabloom.operators.cleaning import clean
from tabloom.operators.clusters import distances
from tabloom.operators.distribution import rebalance
from tabloom.operators.scaling import first_rows, replicate
from tabloom.plans import duckdb_text as sql
from tabloom.plans.jobs import SWEEP_MULTIPLIERS, scaling_sweep, train_and_evaluate
from tabloom.plans.fitted import fit_on
from tabloom.plans.validation import compare_classifiers, recall_on_unseen_records, tune_tree
from tabloom.sources.tables import read_table
from tabloom.spec import CONNECTION_FIELDS, CONNECTIONS

TABLE = "net_connections"

# Rows in the sweep's fixed-size base.
BASE_ROWS = 50_000

# Copies made by the single-step enlargement when no multiplier is given.
DEFAULT_COPIES = 8


def raw(spark: SparkSession, data_dir: str, with_key: bool = True) -> DataFrame:
    """The 42 layout fields as text, in layout order (and the capture id)."""
    cols = ([CONNECTIONS.key] if with_key else []) + list(CONNECTION_FIELDS)
    return read_table(spark, data_dir, TABLE, cols)


def connections_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connection with its 37 numeric fields cast and imputed and its four
    categories imputed; the label untouched; no row dropped."""
    return clean(raw(spark, data_dir), CONNECTIONS)


CONNECTIONS_CLEAN_SQL = sql.cleaned_select(
    CONNECTIONS.key, CONNECTIONS.label, CONNECTIONS.categorical, CONNECTIONS.numeric, (),
    CONNECTIONS.label_first, TABLE,
)


def connections_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unparsable, NaN and replaced cells of the 42 raw fields."""
    return profiling.column_profile(
        raw(spark, data_dir, with_key=False),
        numeric=CONNECTIONS.numeric,
        categorical=CONNECTIONS.categorical,
        untouched=[CONNECTIONS.label],
        order=CONNECTION_FIELDS,
    )


CONNECTIONS_COLUMN_PROFILE_SQL = sql.column_profile(
    CONNECTIONS.numeric, (), CONNECTIONS.categorical, [CONNECTIONS.label], CONNECTION_FIELDS, TABLE,
)


def connections_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and frequency-ordered index of every cleaned category value."""
    cleaned = clean(raw(spark, data_dir, with_key=False), CONNECTIONS, with_key=False)
    return encoding.vocabulary(cleaned, CONNECTIONS.categorical)


CONNECTIONS_CATEGORY_VOCABULARY_SQL = (
    f"WITH x AS ({CONNECTIONS_CLEAN_SQL}) SELECT * FROM (" + sql.vocabulary(CONNECTIONS.categorical, "x") + ")"
)


def connections_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection label classes with counts, shares and indices (NULL gets k)."""
    labels = read_table(spark, data_dir, TABLE, [CONNECTIONS.label])
    return encoding.label_index(labels, CONNECTIONS.label)


CONNECTIONS_LABEL_INDEX_SQL = sql.label_index(CONNECTIONS.label, TABLE)


def connections_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """41-slot feature vector and label index of every cleaned row; a NULL or
    NaN slot fails the job (strict assembly)."""
    cleaned = connections_clean(spark, data_dir)
    return model.feature_rows(model.fit_encoder(cleaned, CONNECTIONS), cleaned, CONNECTIONS)


CONNECTIONS_FEATURE_VECTORS_SQL = sql.feature_vectors(
    CONNECTIONS.key, CONNECTIONS.label, CONNECTIONS.categorical, CONNECTIONS.numeric_features,
    CONNECTIONS_CLEAN_SQL,
)


def connections_base(spark: SparkSession, data_dir: str, n: int = BASE_ROWS) -> DataFrame:
    """The sweep's fixed-size base: the first ``n`` cleaned rows by capture id.

    Rows sharing a capture id are copies of each other, so a tie at the cut
    does not change the result.
    """
    return first_rows(connections_clean(spark, data_dir), n, CONNECTIONS.key)


CONNECTIONS_BASE_SQL = f"SELECT * FROM ({CONNECTIONS_CLEAN_SQL}) ORDER BY conn_id LIMIT {BASE_ROWS}"


def enlarge_connections_cross(
    spark: SparkSession, data_dir: str, copies: int = DEFAULT_COPIES
) -> DataFrame:
    """The base with every row ``copies`` times; columns unchanged."""
    return replicate(rebalance(connections_base(spark, data_dir)), copies)


ENLARGE_CONNECTIONS_CROSS_SQL = (
    f"SELECT * EXCLUDE (copy) FROM (SELECT *, unnest(range({DEFAULT_COPIES})) AS copy "
    f"FROM ({CONNECTIONS_BASE_SQL}))"
)


def _fit_on_clean(spark: SparkSession, data_dir: str):
    """The classifier fitted on all cleaned rows (no enlargement), and the
    (lazy) cleaned rows to score; scoring is a narrow projection."""
    cleaned = connections_clean(spark, data_dir)
    return fit_on(cleaned, CONNECTIONS), cleaned


def connections_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connection-label classifier's decision tree, one row per node."""
    fitted, _ = _fit_on_clean(spark, data_dir)
    return model.tree_nodes(spark, fitted, CONNECTIONS)


def connections_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and class probabilities of every cleaned row."""
    fitted, cleaned = _fit_on_clean(spark, data_dir)
    return model.scored_rows(fitted, cleaned, CONNECTIONS)


def connections_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and training accuracy per connection label (NULL its own row)."""
    fitted, cleaned = _fit_on_clean(spark, data_dir)
    return model.class_accuracy(model.predict(fitted, cleaned), CONNECTIONS).select(
        "label", "label_idx", "rows", "train_accuracy"
    )


def connections_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (true label index, predicted index) on the training rows."""
    fitted, cleaned = _fit_on_clean(spark, data_dir)
    return model.confusion(model.predict(fitted, cleaned), CONNECTIONS)


def connections_train_and_evaluate(
    spark: SparkSession, data_dir: str, factor: int = 32
) -> DataFrame:
    """The training job's flow on connections: clean, enlarge 32 times, fit,
    report sizes, fit time and training accuracy."""
    cleaned = clean(raw(spark, data_dir, with_key=False), CONNECTIONS, with_key=False)
    return train_and_evaluate(cleaned, CONNECTIONS, factor=factor)


def connections_scaling_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep: a 50,000-row cleaned base enlarged 1 to 256 times, a fresh
    fit at every size, each fit timed alone. An untimed fit on the base runs
    first, so the first timed fit does not carry JVM warm-up."""
    base = connections_base(spark, data_dir).drop(CONNECTIONS.key)
    return scaling_sweep(base, CONNECTIONS, multipliers=SWEEP_MULTIPLIERS, warm_up=True)


def connections_tree_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree depth and bin count that predict held-out connections best, over
    three folds that keep copies of a capture together."""
    fold = F.pmod(F.col(CONNECTIONS.key), F.lit(3))
    return tune_tree(connections_clean(spark, data_dir), CONNECTIONS, depths=(3, 5, 10), bins=(64, 128), fold=fold)


def connections_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit time and accuracy of a decision tree, a random forest and a logistic
    regression; every fifth capture id is held out."""
    held_out = F.pmod(F.col(CONNECTIONS.key), F.lit(5)) == 0
    return compare_classifiers(connections_clean(spark, data_dir), CONNECTIONS, held_out)


def connections_distinct_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per label on records that the classifier has never seen: floods of
    equal connections count as one record, and every fifth record is held out."""
    held_out = lambda record: F.pmod(record, F.lit(5)) == 0
    return recall_on_unseen_records(connections_clean(spark, data_dir), CONNECTIONS, held_out).withColumnRenamed("keys", "connections")


def connections_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every connection lies from the group of similar connections it belongs to."""
    return distances(connections_clean(spark, data_dir), CONNECTIONS).select(CONNECTIONS.key, CONNECTIONS.label, "cluster", "distance")
