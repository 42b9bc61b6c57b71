"""Every query that SQL can state matches its DuckDB reference, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from helpers import duck, rows_of
from pawtrail.plans import corpus_jobs as C
from pawtrail.plans import scoring_jobs as S
from pawtrail.plans import tracking_jobs as T

CASES = {
    "scan_class_folders": (C.scan_class_folders, C.SCAN_CLASS_FOLDERS_SQL),
    "filter_image_names": (C.filter_image_names, C.FILTER_IMAGE_NAMES_SQL),
    "class_folder_inventory": (C.class_folder_inventory, C.CLASS_FOLDER_INVENTORY_SQL),
    "resolve_source_path": (C.resolve_source_path, C.RESOLVE_SOURCE_PATH_SQL),
    "output_path": (C.output_path, C.OUTPUT_PATH_SQL),
    "holdout_split": (C.holdout_split, C.HOLDOUT_SPLIT_SQL),
    "train_val_test_split": (C.train_val_test_split, C.TRAIN_VAL_TEST_SPLIT_SQL),
    "union_splits": (C.union_splits, C.UNION_SPLITS_SQL),
    "split_counts": (C.split_counts, C.SPLIT_COUNTS_SQL),
    "threshold_split": (C.threshold_split, C.THRESHOLD_SPLIT_SQL),
    "cross_class_name_collisions": (C.cross_class_name_collisions, C.CROSS_CLASS_NAME_COLLISIONS_SQL),
    "validate_histories": (T.validate_histories, T.VALIDATE_HISTORIES_SQL),
    "project_params": (T.project_params, T.PROJECT_PARAMS_SQL),
    "unpivot_history": (T.unpivot_history, T.UNPIVOT_HISTORY_SQL),
    "final_metric": (T.final_metric, T.FINAL_METRIC_SQL),
    "active_runs": (T.active_runs, T.ACTIVE_RUNS_SQL),
    "runs_of_experiment": (T.runs_of_experiment, T.RUNS_OF_EXPERIMENT_SQL),
    "latest_metrics": (T.latest_metrics, T.LATEST_METRICS_SQL),
    "best_run": (T.best_run, T.BEST_RUN_SQL),
    "best_run_per_experiment": (T.best_run_per_experiment, T.BEST_RUN_PER_EXPERIMENT_SQL),
    "best_run_lowest_loss": (T.best_run_lowest_loss, T.BEST_RUN_LOWEST_LOSS_SQL),
    "run_leaderboard": (T.run_leaderboard, T.RUN_LEADERBOARD_SQL),
    "metric_step_conflicts": (T.metric_step_conflicts, T.METRIC_STEP_CONFLICTS_SQL),
    "experiment_summary": (T.experiment_summary, T.EXPERIMENT_SUMMARY_SQL),
    "diverged_runs": (T.diverged_runs, T.DIVERGED_RUNS_SQL),
    "early_stopping_report": (T.early_stopping_report, T.EARLY_STOPPING_REPORT_SQL),
    "ensure_experiments": (T.ensure_experiments, T.ENSURE_EXPERIMENTS_SQL),
    "merge_params": (T.merge_params, T.MERGE_PARAMS_SQL),
    "merge_metrics": (T.merge_metrics, T.MERGE_METRICS_SQL),
    "record_runs": (T.record_runs, T.RECORD_RUNS_SQL),
    "append_runs": (T.append_runs, T.APPEND_RUNS_SQL),
    "record_and_select": (T.record_and_select, T.RECORD_AND_SELECT_SQL),
    "peak_metric_per_run": (T.peak_metric_per_run, T.PEAK_METRIC_PER_RUN_SQL),
    "param_sweep_summary": (T.param_sweep_summary, T.PARAM_SWEEP_SUMMARY_SQL),
    "latest_model_version": (S.latest_model_version, S.LATEST_MODEL_VERSION_SQL),
    "pinned_model_version": (S.pinned_model_version, S.PINNED_MODEL_VERSION_SQL),
    "resolve_request_models": (S.resolve_request_models, S.RESOLVE_REQUEST_MODELS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    assert rows_of(job(spark, tables)) == duck(tables, sql)
