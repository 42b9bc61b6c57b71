"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python."""

from __future__ import annotations
from pawtrail.plans import corpus_jobs, scoring_jobs, tracking_jobs
from pawtrail.sources.catalog import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_scan_reads_no_bytes(spark, sf01):
    plan = _plan(corpus_jobs.train_val_test_split(spark, sf01))
    assert "content" not in plan
    assert "PushedFilters: [IsNotNull(label), IsNotNull(file_name)" in plan


def test_no_row_at_a_time_python(spark, sf01):
    for df in (scoring_jobs.classify_request_batches(spark, sf01), scoring_jobs.classify_image_files(spark, sf01),
               corpus_jobs.split_counts(spark, sf01), tracking_jobs.best_run_per_experiment(spark, sf01)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan


def test_model_runs_once_per_row(spark, sf01):
    plan = _plan(scoring_jobs.predict_scores(spark, sf01))
    assert plan.count("ArrowEvalPython") == 2


def test_top_k_uses_group_limit(spark, sf01):
    assert "WindowGroupLimit" in _plan(tracking_jobs.run_leaderboard(spark, sf01))
