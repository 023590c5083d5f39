"""Jobs over subscriber viewing records.

Inputs in a data folder: ``viewing_log`` (one row per viewing event, every
feature as delivered text) and ``viewing_csv_lines`` (exported CSV files as a
table of lines). Each public function takes ``(spark, data_dir)`` and returns
a DataFrame; constants ending in ``_SQL`` state the same result in DuckDB SQL
over the same tables, for tests.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import encoding, model, profiling
from tabloom.operators.cleaning import clean
from tabloom.operators.scaling import double, first_rows, union_all
from tabloom.plans import duckdb_text as sql
from tabloom.plans.jobs import partition_sweep, scaling_sweep, train_and_evaluate
from tabloom.session import fresh_path
from tabloom.sources.csv import check_csv_lines, read_csv_lines
from tabloom.plans.fitted import fit_on, fitted_once
from tabloom.plans.validation import backtest
from tabloom.sources.tables import read_table
from tabloom.spec import VIEWING

TABLE = "viewing_log"
LINES = "viewing_csv_lines"

# Multipliers of the viewing sweep: 1, 2, 4, 8, 16, 32.
VIEWING_SWEEP_MULTIPLIERS = (1, 2, 4, 8, 16, 32)

# Base size of a sweep: the first rows by key.
SWEEP_BASE_ROWS = 50_000


def raw(spark: SparkSession, data_dir: str, with_key: bool = True) -> DataFrame:
    """The eleven raw viewing columns as text (and the event id)."""
    cols = ([VIEWING.key] if with_key else []) + list(VIEWING.raw_columns)
    return read_table(spark, data_dir, TABLE, cols)


def viewing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewing event with its features cast and imputed; no row dropped."""
    return clean(raw(spark, data_dir), VIEWING)


VIEWING_CLEAN_SQL = sql.cleaned_select(
    VIEWING.key, VIEWING.label, VIEWING.categorical, VIEWING.numeric, VIEWING.boolean,
    VIEWING.label_first, TABLE,
)


def viewing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unparsable, NaN and replaced cells of the eleven raw columns."""
    order = [VIEWING.label, *VIEWING.numeric, *VIEWING.categorical, *VIEWING.boolean]
    return profiling.column_profile(
        raw(spark, data_dir, with_key=False),
        numeric=VIEWING.numeric,
        boolean=VIEWING.boolean,
        categorical=VIEWING.categorical,
        untouched=[VIEWING.label],
        order=order,
    )


VIEWING_COLUMN_PROFILE_SQL = sql.column_profile(
    VIEWING.numeric, VIEWING.boolean, VIEWING.categorical, [VIEWING.label],
    [VIEWING.label, *VIEWING.numeric, *VIEWING.categorical, *VIEWING.boolean], TABLE,
)


def is_active_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct raw ``is_active`` text is read and encoded as 0/1."""
    audit = profiling.boolean_audit(read_table(spark, data_dir, TABLE, ["is_active"]), "is_active")
    return audit.select("raw_value", "as_boolean", F.col("num").alias("is_active_num"), "rows")


IS_ACTIVE_ENCODING_SQL = (
    f"SELECT is_active AS raw_value, {sql.lenient_boolean('is_active')} AS as_boolean, "
    f"(CASE WHEN {sql.lenient_boolean('is_active')} THEN 1.0 ELSE 0.0 END)::DOUBLE AS is_active_num, "
    f"count(*) AS rows FROM {TABLE} GROUP BY is_active"
)


def viewing_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and frequency-ordered index of every cleaned category value."""
    cleaned = clean(raw(spark, data_dir, with_key=False), VIEWING, with_key=False)
    return encoding.vocabulary(cleaned, VIEWING.categorical)


VIEWING_CATEGORY_VOCABULARY_SQL = (
    f"WITH x AS ({VIEWING_CLEAN_SQL}) SELECT * FROM (" + sql.vocabulary(VIEWING.categorical, "x") + ")"
)


def viewing_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription plan classes with counts, shares and indices (NULL gets k)."""
    labels = read_table(spark, data_dir, TABLE, [VIEWING.label])
    return encoding.label_index(labels, VIEWING.label)


VIEWING_LABEL_INDEX_SQL = sql.label_index(VIEWING.label, TABLE)


def viewing_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-slot feature vector and label index of every cleaned row."""
    cleaned = viewing_clean(spark, data_dir)
    return model.feature_rows(model.fit_encoder(cleaned, VIEWING), cleaned, VIEWING)


VIEWING_FEATURE_VECTORS_SQL = sql.feature_vectors(
    VIEWING.key, VIEWING.label, VIEWING.categorical, VIEWING.numeric_features,
    VIEWING_CLEAN_SQL,
)


def _fit_on_clean(spark: SparkSession, data_dir: str):
    """The classifier fitted on all cleaned rows (no enlargement), and the
    (lazy) cleaned rows to score; scoring is a narrow projection."""
    cleaned = viewing_clean(spark, data_dir)
    return fit_on(cleaned, VIEWING), cleaned


def plan_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and training accuracy per subscription plan (NULL its own row)."""
    fitted, cleaned = _fit_on_clean(spark, data_dir)
    result = model.class_accuracy(model.predict(fitted, cleaned), VIEWING)
    return result.select(
        F.col(VIEWING.label).alias("subscription_plan"), "label_idx", "rows", "train_accuracy"
    )


def viewing_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would the plan classifier have held each following month? Refitted on all
    events that had arrived before a month, it scores those of the month."""
    columns = [VIEWING.key, "ingested_at", *VIEWING.raw_columns]
    return backtest(clean(read_table(spark, data_dir, TABLE, columns), VIEWING, carry=["ingested_at"]), VIEWING, "ingested_at")


def viewing_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan classifier's decision tree, one row per node."""
    fitted, _ = _fit_on_clean(spark, data_dir)
    return model.tree_nodes(spark, fitted, VIEWING)


def viewing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and class probabilities of every cleaned row, by the model
    fitted on those same rows."""
    fitted, cleaned = _fit_on_clean(spark, data_dir)
    return model.scored_rows(fitted, cleaned, VIEWING)


def viewing_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (true plan index, predicted index) on the training rows."""
    fitted, cleaned = _fit_on_clean(spark, data_dir)
    return model.confusion(model.predict(fitted, cleaned), VIEWING)


def enlarge_viewing_doubling(spark: SparkSession, data_dir: str, times: int = 5) -> DataFrame:
    """The cleaned table enlarged by ``times`` doublings (32 copies of every row).

    Whatever action runs the result also reports the input and enlarged row
    counts, as the observed metrics ``base_rows`` and ``enlarged_rows``.
    """
    rows = F.count(F.lit(1)).alias("rows")
    return double(viewing_clean(spark, data_dir).observe("base_rows", rows), times).observe("enlarged_rows", rows)


ENLARGE_VIEWING_DOUBLING_SQL = (
    f"SELECT * EXCLUDE (copy) FROM (SELECT *, unnest(range(32)) AS copy FROM ({VIEWING_CLEAN_SQL}))"
)


def train_and_evaluate_viewing(spark: SparkSession, data_dir: str, factor: int = 32) -> DataFrame:
    """The training job: clean the eleven viewing columns, enlarge 32 times,
    fit the plan classifier, report sizes, fit time and training accuracy."""
    cleaned = clean(raw(spark, data_dir, with_key=False), VIEWING, with_key=False)
    return train_and_evaluate(cleaned, VIEWING, factor=factor)


def viewing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the exported viewing CSV files, read by each file's own header,
    as the eleven named text columns."""
    lines = read_table(spark, data_dir, LINES, ["file_id", "line_no", "line"])
    return read_csv_lines(lines, VIEWING.raw_columns)


_LINES_FIELDS = sql.csv_fields("line")
VIEWING_CSV_INGEST_SQL = (
    f"WITH h AS (SELECT file_id, string_split(line, ',') AS names FROM {LINES} WHERE line_no = 1), "
    f"r AS (SELECT file_id, line_no, {_LINES_FIELDS} AS fields FROM {LINES} "
    "WHERE line_no > 1 AND NOT regexp_full_match(line, '\\s*')) "
    "SELECT r.file_id, r.line_no, "
    + ", ".join(
        f"{sql.csv_value('r.fields', f'list_position(h.names, {chr(39)}{c}{chr(39)})')} AS {c}"
        for c in VIEWING.raw_columns
    )
    + " FROM r JOIN h ON r.file_id = h.file_id"
)


def viewing_csv_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported files with records that reading would pad or cut, or without a
    column that training needs; all files are listed with their counts."""
    return check_csv_lines(read_table(spark, data_dir, LINES, ["file_id", "line_no", "line"]), VIEWING.raw_columns)


_BARE_FIELDS = "length(regexp_replace(line, '\"[^\"]*\"|[^\",]', '', 'g')) + 1"
VIEWING_CSV_STRUCTURE_CHECK_SQL = (
    f"WITH l AS (SELECT *, {_BARE_FIELDS} AS fields, regexp_full_match(line, '\\s*') AS blank FROM {LINES}), "
    "h AS (SELECT file_id, fields AS width, string_split(line, ',') AS names FROM l WHERE line_no = 1) "
    "SELECT h.file_id, any_value(width)::INT AS header_fields, "
    "count(*) FILTER (line_no > 1 AND NOT blank) AS records, count(*) FILTER (line_no > 1 AND blank) AS blank_lines, "
    "count(*) FILTER (line_no > 1 AND NOT blank AND fields < width) AS short_records, "
    "count(*) FILTER (line_no > 1 AND NOT blank AND fields > width) AS long_records, "
    f"list_filter({list(VIEWING.raw_columns)}, lambda c: NOT list_contains(any_value(names), c)) AS missing_columns "
    "FROM l JOIN h ON l.file_id = h.file_id GROUP BY h.file_id"
)


def _csv_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(viewing_csv_ingest(spark, data_dir), VIEWING, with_key=False)


def viewing_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union by column name of cleaned rows from the table and the CSV files."""
    table_rows = clean(raw(spark, data_dir, with_key=False), VIEWING, with_key=False)
    csv_rows = _csv_cleaned(spark, data_dir)
    columns = ["source", *VIEWING.clean_columns(with_key=False)]
    return union_all(
        table_rows.withColumn("source", F.lit("table")),
        csv_rows.withColumn("source", F.lit("csv")),
    ).select(*columns)


VIEWING_UNION_SOURCES_SQL = (
    f"SELECT 'table' AS source, * EXCLUDE ({VIEWING.key}) FROM ({VIEWING_CLEAN_SQL}) "
    "UNION ALL BY NAME "
    "SELECT 'csv' AS source, * FROM ("
    + sql.cleaned_select(
        None, VIEWING.label, VIEWING.categorical, VIEWING.numeric, VIEWING.boolean,
        VIEWING.label_first, f"({VIEWING_CSV_INGEST_SQL})",
    )
    + ")"
)


def train_and_evaluate_csv(spark: SparkSession, data_dir: str, factor: int = 32) -> DataFrame:
    """The training job from the exported CSV files: read each file by its own
    header, clean, enlarge 32 times, fit, report."""
    return train_and_evaluate(_csv_cleaned(spark, data_dir), VIEWING, factor=factor)


def score_viewing_exports(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The plan predicted for every exported CSV record by a saved model.

    The plan classifier is fitted on the viewing table, saved, and read back for
    scoring. Given the path of a model that an earlier call saved, that one scores.
    """
    path = model_path or fresh_path(spark, "models")
    fitted = fitted_once(spark, lambda: viewing_clean(spark, data_dir), VIEWING, path)
    records = clean(viewing_csv_ingest(spark, data_dir), VIEWING, with_key=False, carry=["file_id", "line_no"])
    return model.predict(fitted, records).select(
        "file_id", "line_no", VIEWING.label, model.PREDICTION, model.predicted_label(fitted).alias("predicted_plan")
    )


def subscriber_plan_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers who watch as if on another plan than theirs.

    The plan classifier without the price, which would give the plan away, scores
    every event; a subscriber's suggestion is the plan with the highest mean
    probability over their events. A redelivered event counts once.
    """
    spec = replace(VIEWING, numeric=tuple(c for c in VIEWING.numeric if c != "monthly_spend"))
    columns = [spec.key, "user_id", "watched_at", *spec.raw_columns]
    events = clean(read_table(spark, data_dir, TABLE, columns), spec, carry=["user_id", "watched_at"])
    fitted = fit_on(events, spec)
    scored = model.predict(fitted, events.dropDuplicates([spec.key]))
    plan = F.col(spec.label)
    latest = F.when(plan.isNotNull(), F.struct("watched_at", spec.key))
    users = scored.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.max_by(plan, latest).alias("current_plan"),
        vector_to_array(Summarizer.mean(F.col(model.PROBABILITY))).alias("chances"),
    )
    best = (F.array_position("chances", F.array_max("chances")) - 1).cast("double").alias(model.PREDICTION)
    suggested = users.select("*", best).withColumn("suggested_plan", model.predicted_label(fitted))
    bare = lambda c: F.lower(F.btrim(c, F.lit(" \t\n\x0b\x0c\r")))
    return suggested.select(
        "user_id", "events", "current_plan", "suggested_plan", (bare("current_plan") != bare("suggested_plan")).alias("differs")
    )


def viewing_partition_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit time of the training job's table, enlarged 32 times and spread over 1, 2, 4 and 8 partitions per core."""
    return partition_sweep(clean(raw(spark, data_dir, with_key=False), VIEWING, with_key=False), VIEWING)


def viewing_base(spark: SparkSession, data_dir: str, n: int = SWEEP_BASE_ROWS) -> DataFrame:
    """The first ``n`` cleaned viewing rows in event-id order."""
    return first_rows(viewing_clean(spark, data_dir), n, VIEWING.key)


def viewing_scaling_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the plan classifier on a 50,000-row base enlarged 1 to 32 times
    (after an untimed warm-up fit on the base)."""
    base = viewing_base(spark, data_dir).drop(VIEWING.key)
    return scaling_sweep(base, VIEWING, multipliers=VIEWING_SWEEP_MULTIPLIERS, warm_up=True)


def viewing_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription plan labels that differ only in case or surrounding space,
    with the spelling each would merge into (its most frequent variant)."""
    labels = read_table(spark, data_dir, TABLE, [VIEWING.label])
    return profiling.spelling_variants(labels, VIEWING.label)


VIEWING_LABEL_VARIANTS_SQL = (
    f"WITH c AS (SELECT {VIEWING.label} AS raw_value, count(*) AS rows FROM {TABLE} GROUP BY 1), "
    "n AS (SELECT *, lower(trim(raw_value)) AS normalized FROM c), "
    "r AS (SELECT *, first(raw_value) OVER (PARTITION BY normalized "
    "ORDER BY rows DESC, raw_value ASC NULLS FIRST) AS canonical_value FROM n) "
    "SELECT raw_value, normalized, canonical_value, rows, "
    "coalesce(raw_value = canonical_value, true) AS is_canonical FROM r"
)
