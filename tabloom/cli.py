"""Run a job over a data folder from the command line.

    python -m tabloom.cli JOB DATA_DIR [--out PATH] [--show N]
    spark-submit --py-files tabloom.zip tabloom/cli.py JOB DATA_DIR --out PATH

Without ``--out`` the first rows are printed; with it the result is written as
Parquet (the path must not exist yet). ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tabloom.plans import checks, connections, features, runs, viewing
from tabloom.streaming import feeds

JOBS = {
    "viewing_clean": viewing.viewing_clean,
    "viewing_column_profile": viewing.viewing_column_profile,
    "viewing_category_vocabulary": viewing.viewing_category_vocabulary,
    "viewing_label_index": viewing.viewing_label_index,
    "viewing_label_variants": viewing.viewing_label_variants,
    "viewing_feature_vectors": viewing.viewing_feature_vectors,
    "viewing_csv_ingest": viewing.viewing_csv_ingest,
    "viewing_union_sources": viewing.viewing_union_sources,
    "is_active_encoding": viewing.is_active_encoding,
    "train_and_evaluate": viewing.train_and_evaluate_viewing,
    "train_and_evaluate_csv": viewing.train_and_evaluate_csv,
    "viewing_scaling_sweep": viewing.viewing_scaling_sweep,
    "plan_accuracy": viewing.plan_accuracy,
    "viewing_tree": viewing.viewing_tree,
    "viewing_predictions": viewing.viewing_predictions,
    "viewing_confusion": viewing.viewing_confusion,
    "connections_clean": connections.connections_clean,
    "connections_column_profile": connections.connections_column_profile,
    "connections_category_vocabulary": connections.connections_category_vocabulary,
    "connections_label_index": connections.connections_label_index,
    "connections_feature_vectors": connections.connections_feature_vectors,
    "connections_base": connections.connections_base,
    "connections_train_and_evaluate": connections.connections_train_and_evaluate,
    "scaling_sweep": connections.connections_scaling_sweep,
    "connections_tree": connections.connections_tree,
    "connections_predictions": connections.connections_predictions,
    "connections_label_accuracy": connections.connections_label_accuracy,
    "connections_confusion": connections.connections_confusion,
    "viewing_monthly_backtest": viewing.viewing_monthly_backtest,
    "viewing_partition_sweep": viewing.viewing_partition_sweep,
    "viewing_csv_structure_check": viewing.viewing_csv_structure_check,
    "score_viewing_exports": viewing.score_viewing_exports,
    "subscriber_plan_suggestions": viewing.subscriber_plan_suggestions,
    "connections_tree_tuning": connections.connections_tree_tuning,
    "connections_classifier_comparison": connections.connections_classifier_comparison,
    "connections_distinct_training": connections.connections_distinct_training,
    "connections_anomalies": connections.connections_anomalies,
    "tree_feature_importance": features.tree_feature_importance,
    "feature_drift": features.feature_drift,
    "category_bin_check": checks.category_bin_check,
    "nonfinite_feature_check": checks.nonfinite_feature_check,
    "approx_category_cardinality": checks.approx_category_cardinality,
    "approx_feature_quantiles": checks.approx_feature_quantiles,
    "scaling_metrics": runs.sweep_metrics,
    "sweep_scaling_summary": runs.sweep_scaling_summary,
    "sweep_partition_effect": runs.sweep_partition_effect,
    "sweep_failure_report": runs.sweep_failure_report,
    "core_scaling_efficiency": runs.core_scaling_efficiency,
    "streaming_attack_incidents": feeds.streaming_attack_incidents,
    "streaming_viewing_clean": feeds.streaming_viewing_clean,
    "streaming_category_counts": feeds.streaming_category_counts,
    "streaming_connection_scoring": feeds.streaming_connection_scoring,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet file per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = SparkSession.builder.appName(f"tabloom-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
