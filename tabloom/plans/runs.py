"""Jobs over logged training runs (``fit_runs``): the data behind scaling charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans.jobs import core_scaling, failure_report, partition_effect, scaling_metrics, sweep_summary
from tabloom.sources.tables import read_table

TABLE = "fit_runs"


def sweep_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput and size and time relative to each sweep's first ok run."""
    runs = read_table(
        spark, data_dir, TABLE,
        ["run_id", "sweep_id", "dataset", "multiplier", "est_gb", "fit_seconds", "status"],
    )
    return scaling_metrics(runs)


SCALING_METRICS_SQL = (
    "WITH ok AS (SELECT DISTINCT ON (run_id) run_id, sweep_id, dataset, multiplier, est_gb, "
    f"fit_seconds FROM {TABLE} WHERE status = 'ok'), "
    "ref AS (SELECT sweep_id, arg_min(est_gb, (multiplier, run_id)) AS ref_gb, "
    "arg_min(fit_seconds, (multiplier, run_id)) AS ref_seconds FROM ok GROUP BY sweep_id) "
    "SELECT ok.sweep_id, run_id, dataset, multiplier, est_gb, fit_seconds, "
    "CASE WHEN fit_seconds <> 0 THEN est_gb / fit_seconds END AS gb_per_second, "
    "CASE WHEN ref_gb <> 0 THEN est_gb / ref_gb END AS size_factor, "
    "CASE WHEN ref_seconds <> 0 THEN fit_seconds / ref_seconds END AS time_factor "
    "FROM ok JOIN ref ON ok.sweep_id = ref.sweep_id"
)


def sweep_scaling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sweep: runs finished, largest size reached, first failure, total fit
    time, and the exponent of fit-time growth against size."""
    runs = read_table(
        spark, data_dir, TABLE,
        ["run_id", "sweep_id", "dataset", "multiplier", "est_gb", "fit_seconds", "status"],
    )
    return sweep_summary(runs)


SWEEP_SCALING_SUMMARY_SQL = (
    f"WITH once AS (SELECT DISTINCT ON (run_id) * FROM {TABLE}), "
    "u AS (SELECT *, status = 'ok' AND fit_seconds > 0 AND est_gb > 0 AS usable FROM once) "
    "SELECT sweep_id, max(dataset) AS dataset, "
    "count(*) FILTER (status = 'ok') AS ok_runs, "
    "max(multiplier) FILTER (status = 'ok') AS largest_ok_multiplier, "
    "min(multiplier) FILTER (status IN ('failed', 'timeout')) AS first_failed_multiplier, "
    "sum(fit_seconds) FILTER (status = 'ok') AS total_fit_seconds, "
    "round(CASE WHEN var_pop(CASE WHEN usable THEN ln(est_gb) END) > 0 "
    "THEN regr_slope(CASE WHEN usable THEN ln(fit_seconds) END, "
    "CASE WHEN usable THEN ln(est_gb) END) END, 6) AS scaling_exponent "
    "FROM u GROUP BY sweep_id"
)


def sweep_partition_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit time of finished runs by dataset, multiplier, cores and partitions."""
    runs = read_table(
        spark, data_dir, TABLE,
        ["run_id", "dataset", "multiplier", "est_gb", "fit_seconds", "status", "cores", "partitions"],
    )
    return partition_effect(runs)


SWEEP_PARTITION_EFFECT_SQL = (
    f"WITH once AS (SELECT DISTINCT ON (run_id) * FROM {TABLE}), "
    "ok AS (SELECT * FROM once WHERE status = 'ok' AND fit_seconds IS NOT NULL) "
    "SELECT dataset, multiplier, cores, partitions, count(*) AS runs, "
    "round(avg(fit_seconds), 6) AS mean_fit_seconds, min(fit_seconds) AS min_fit_seconds, "
    "max(fit_seconds) AS max_fit_seconds, "
    "round(avg(CASE WHEN fit_seconds <> 0 THEN est_gb / fit_seconds END), 6) AS mean_gb_per_second "
    "FROM ok GROUP BY dataset, multiplier, cores, partitions"
)


def sweep_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed or timed-out runs with the last size their sweep finished and the
    cores and partitions they had."""
    runs = read_table(
        spark, data_dir, TABLE,
        ["run_id", "sweep_id", "dataset", "multiplier", "status", "cores", "partitions"],
    )
    return failure_report(runs)


SWEEP_FAILURE_REPORT_SQL = (
    f"WITH once AS (SELECT DISTINCT ON (run_id) * FROM {TABLE}), "
    "s AS (SELECT * FROM once WHERE status IN ('failed', 'timeout')), "
    "ok AS (SELECT sweep_id, multiplier FROM once WHERE status = 'ok') "
    "SELECT s.sweep_id, s.run_id, s.dataset, s.multiplier, s.status, s.cores, s.partitions, "
    "(SELECT max(ok.multiplier) FROM ok WHERE ok.sweep_id = s.sweep_id "
    "AND ok.multiplier < s.multiplier) AS last_ok_multiplier FROM s"
)


def core_scaling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether more cores pay: throughput, speedup and efficiency of logged runs."""
    columns = ["run_id", "dataset", "multiplier", "cores", "row_count", "fit_seconds", "status"]
    return core_scaling(read_table(spark, data_dir, TABLE, columns))


CORE_SCALING_EFFICIENCY_SQL = (
    f"WITH ok AS (SELECT DISTINCT ON (run_id) * FROM {TABLE} WHERE status = 'ok' AND row_count IS NOT NULL AND fit_seconds IS NOT NULL), "
    "g AS (SELECT dataset, multiplier, cores, count(*) AS runs, sum(row_count) / nullif(sum(fit_seconds), 0) AS rows_per_second FROM ok GROUP BY ALL), "
    "r AS (SELECT *, first(rows_per_second) OVER w AS slowest, first(cores) OVER w AS fewest FROM g WINDOW w AS (PARTITION BY dataset, multiplier ORDER BY cores)) "
    "SELECT dataset, multiplier, cores, runs, rows_per_second, rows_per_second / nullif(slowest, 0) AS speedup, "
    "rows_per_second / nullif(slowest, 0) * fewest / nullif(cores, 0) AS efficiency FROM r"
)
