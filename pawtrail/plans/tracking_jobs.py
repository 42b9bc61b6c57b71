"""Entry points over a folder of input tables: logging, store merges and selection.

Each function takes ``(spark, tables_dir)``. Read-only reports use the store
tables in that folder directly. Jobs that write add their rows in a new folder
under the session's checkpoint root, which is read on top of those tables, so
the input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawtrail.operators import runs as R
from pawtrail.plans import tracking
from pawtrail.sources.catalog import fresh_location, read_table
from pawtrail.sources.store import TrackingStore

EXPERIMENT = "pets-baseline"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def working_store(spark: SparkSession, tables_dir: str) -> TrackingStore:
    """The store of the given tables, with a new folder for what jobs add to it."""
    return TrackingStore(spark, fresh_location(spark, "tracking-store"), tables_dir)


def validate_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending training result, deduplicated, with whether it can be logged and why not."""
    return R.validate_histories(_t(spark, tables_dir, "run_histories"))


def ensure_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experiments after the job, with the created names added to the store."""
    store = working_store(spark, tables_dir)
    before = store.read("experiments")
    experiments = R.ensure_experiments(before, _t(spark, tables_dir, "run_histories"))
    commit = store.commit(experiments=experiments.where("created").drop("created"))
    return before.withColumn("created", F.lit(False)).unionByName(
        store.read_commit("experiments", commit).withColumn("created", F.lit(True)))


def project_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight logged parameters of each valid run: seven required keys and the framework."""
    return R.project_params(R.valid_histories(_t(spark, tables_dir, "run_histories")))


def unpivot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid run's four per-epoch series as metric rows, steps counted from one."""
    return R.unpivot_history(R.valid_histories(_t(spark, tables_dir, "run_histories")))


def final_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid run's test accuracy as one metric row at step zero."""
    return R.final_metric(R.valid_histories(_t(spark, tables_dir, "run_histories")))


def record_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log the pending results; return the run rows this added."""
    return tracking.record_runs(_t(spark, tables_dir, "run_histories"), working_store(spark, tables_dir))


def append_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log the pending results; return the run table afterwards."""
    store = working_store(spark, tables_dir)
    tracking.record_runs(_t(spark, tables_dir, "run_histories"), store)
    return store.read("tracked_runs")


def merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the metric rows that the store lacks; return them."""
    store = working_store(spark, tables_dir)
    valid = R.valid_histories(_t(spark, tables_dir, "run_histories"))
    missing = tracking.missing_metrics(valid, store.read("tracked_metrics"))
    commit = store.commit(tracked_metrics=tracking.with_log_time(missing))
    return store.read_commit("tracked_metrics", commit).drop("logged_at")


def merge_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the parameter rows that the store lacks; return them."""
    store = working_store(spark, tables_dir)
    valid = R.valid_histories(_t(spark, tables_dir, "run_histories"))
    commit = store.commit(tracked_params=tracking.missing_params(valid, store.read("tracked_params")))
    return store.read_commit("tracked_params", commit)


def active_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs not deleted; failed, killed and running runs stay eligible."""
    return R.active_runs(_t(spark, tables_dir, "tracked_runs"))


def runs_of_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All runs of the experiment named pets-baseline, resolved through its id."""
    return R.runs_of_experiment(_t(spark, tables_dir, "experiments"), _t(spark, tables_dir, "tracked_runs"),
                                EXPERIMENT)


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and metric key, the value logged at the last step."""
    return R.latest_metrics(_t(spark, tables_dir, "tracked_metrics"))


def _store_tables(spark: SparkSession, tables_dir: str):
    return (_t(spark, tables_dir, "experiments"), _t(spark, tables_dir, "tracked_runs"),
            _t(spark, tables_dir, "tracked_metrics"))


def best_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployment pick: the best active ``pets-baseline`` run by latest val_acc."""
    exps, runs, metrics = _store_tables(spark, tables_dir)
    one = exps.where(exps.name == EXPERIMENT)
    return R.best_runs(one, runs, metrics, "val_acc").select("experiment_id", "run_id", "start_time", "value")


def best_run_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best active run of every experiment by latest validation accuracy."""
    return R.best_runs(*_store_tables(spark, tables_dir), metric="val_acc")


def best_run_lowest_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best active run of every experiment by lowest latest validation loss."""
    return R.best_runs(*_store_tables(spark, tables_dir), metric="val_loss", ascending=True)


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best active runs of each experiment by latest validation accuracy, ranked."""
    cands = R.ranked_candidates(*_store_tables(spark, tables_dir), "val_acc")
    return R.top_runs(cands, 5).select("experiment_id", "rank", "run_id", "value")


def record_and_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log a whole sweep, then pick each experiment's best run from the store."""
    store = working_store(spark, tables_dir)
    tracking.record_runs(_t(spark, tables_dir, "run_histories"), store)
    return tracking.select_best(store, "val_acc")


def peak_metric_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the best validation accuracy reached, the first step reaching it and the last value."""
    return R.peak_metric_per_run(_t(spark, tables_dir, "tracked_metrics"))


def diverged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending results whose loss went to NaN or infinity, with the first such epoch."""
    return R.diverged_runs(_t(spark, tables_dir, "run_histories"))


def param_sweep_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, parameter and value: active runs using it and their mean latest validation accuracy."""
    return R.param_sweep_summary(_t(spark, tables_dir, "tracked_runs"), _t(spark, tables_dir, "tracked_params"),
                                 _t(spark, tables_dir, "tracked_metrics"))


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, runs by lifecycle and status and how many logged validation accuracy."""
    return R.experiment_summary(*_store_tables(spark, tables_dir))


def metric_step_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric steps a run logged more than once, with the spread of values and the one that counts."""
    return R.metric_step_conflicts(_t(spark, tables_dir, "tracked_metrics"))


# DuckDB SQL stating the same results over the input tables, used as test
# oracles. Valid pending results, one row per run id.
_CHECKED_SQL = """
WITH h AS (SELECT DISTINCT ON (run_id) * FROM run_histories ORDER BY run_id)
SELECT *, CASE
  WHEN params IS NULL THEN 'no_params'
  WHEN NOT (map_contains(params, 'model_type') AND map_contains(params, 'img_size')
            AND map_contains(params, 'augment') AND map_contains(params, 'optimizer')
            AND map_contains(params, 'dropout') AND map_contains(params, 'dense_units')
            AND map_contains(params, 'bath_norm')) THEN 'missing_param'
  WHEN accuracy IS NULL OR val_accuracy IS NULL OR loss IS NULL OR val_loss IS NULL
       OR len(val_accuracy) < len(accuracy) OR len(loss) < len(accuracy)
       OR len(val_loss) < len(accuracy) THEN 'short_series'
  END AS reason
FROM h
"""

VALIDATE_HISTORIES_SQL = f"""
SELECT run_id, experiment, len(accuracy)::INTEGER AS epochs, reason IS NULL AS valid, reason
FROM ({_CHECKED_SQL})
"""

_VALID_SQL = f"SELECT * FROM ({_CHECKED_SQL}) WHERE reason IS NULL"

PROJECT_PARAMS_SQL = f"""
SELECT run_id, k AS key, params[k] AS value
FROM ({_VALID_SQL}), unnest(['model_type', 'img_size', 'augment', 'optimizer', 'dropout',
                             'dense_units', 'bath_norm']) AS u(k)
UNION ALL
SELECT run_id, 'framework', 'pytorch' FROM ({_VALID_SQL})
"""

UNPIVOT_HISTORY_SQL = f"""
WITH e AS (SELECT run_id, accuracy, val_accuracy, loss, val_loss,
                  generate_series(1, len(accuracy)) AS steps FROM ({_VALID_SQL})),
s AS (SELECT run_id, accuracy, val_accuracy, loss, val_loss, unnest(steps) AS step FROM e)
SELECT run_id, 'train_acc' AS key, step::INTEGER AS step, accuracy[step] AS value FROM s
UNION ALL SELECT run_id, 'val_acc', step::INTEGER, val_accuracy[step] FROM s
UNION ALL SELECT run_id, 'train_loss', step::INTEGER, loss[step] FROM s
UNION ALL SELECT run_id, 'val_loss', step::INTEGER, val_loss[step] FROM s
"""

FINAL_METRIC_SQL = f"""
SELECT run_id, 'test_acc' AS key, 0 AS step, test_acc AS value FROM ({_VALID_SQL}) WHERE test_acc IS NOT NULL
"""

ACTIVE_RUNS_SQL = "SELECT * FROM tracked_runs WHERE lifecycle = 'active'"

RUNS_OF_EXPERIMENT_SQL = """
SELECT r.run_id, r.experiment_id, r.start_time, r.lifecycle, r.status
FROM tracked_runs r JOIN experiments e ON r.experiment_id = e.experiment_id WHERE e.name = 'pets-baseline'
"""

LATEST_METRICS_SQL = """
SELECT run_id, key, step, value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, key
                               ORDER BY step DESC, logged_at DESC, value DESC) AS n
  FROM tracked_metrics) WHERE n = 1
"""

_CANDIDATES_SQL = f"""
SELECT r.experiment_id, e.name, r.run_id, r.start_time,
       CASE WHEN isnan(m.value) THEN NULL ELSE m.value END AS value
FROM tracked_runs r JOIN experiments e ON r.experiment_id = e.experiment_id
LEFT JOIN ({LATEST_METRICS_SQL}) m ON m.run_id = r.run_id AND m.key = '{{metric}}'
WHERE r.lifecycle = 'active'
"""


def _ranked(metric: str, direction: str) -> str:
    return f"""
SELECT *, row_number() OVER (PARTITION BY experiment_id
                             ORDER BY value {direction} NULLS LAST, start_time DESC, run_id) AS rank
FROM ({_CANDIDATES_SQL.replace('{metric}', metric)})
"""


BEST_RUN_PER_EXPERIMENT_SQL = f"""
SELECT experiment_id, name, run_id, start_time, value FROM ({_ranked('val_acc', 'DESC')}) WHERE rank = 1
"""

BEST_RUN_SQL = f"""
SELECT experiment_id, run_id, start_time, value FROM ({_ranked('val_acc', 'DESC')})
WHERE rank = 1 AND name = 'pets-baseline'
"""

BEST_RUN_LOWEST_LOSS_SQL = f"""
SELECT experiment_id, name, run_id, start_time, value FROM ({_ranked('val_loss', 'ASC')}) WHERE rank = 1
"""

RUN_LEADERBOARD_SQL = f"""
SELECT experiment_id, rank::INTEGER AS rank, run_id, value FROM ({_ranked('val_acc', 'DESC')}) WHERE rank <= 5
"""

METRIC_STEP_CONFLICTS_SQL = """
SELECT run_id, key, step, count(*)::INTEGER AS n_rows,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       arg_max(value, (logged_at, CASE WHEN isnan(value) THEN 1 ELSE 0 END, value)) AS kept_value
FROM tracked_metrics GROUP BY run_id, key, step HAVING count(*) > 1
"""

EXPERIMENT_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT run_id FROM tracked_metrics WHERE key = 'val_acc')
SELECT e.experiment_id, e.name, count(r.run_id) AS n_runs,
       count(*) FILTER (WHERE r.lifecycle = 'active') AS n_active,
       count(*) FILTER (WHERE r.lifecycle = 'deleted') AS n_deleted,
       count(*) FILTER (WHERE r.status = 'FINISHED') AS n_finished,
       count(v.run_id) AS n_with_val_acc
FROM experiments e LEFT JOIN tracked_runs r ON r.experiment_id = e.experiment_id
LEFT JOIN v ON v.run_id = r.run_id
GROUP BY e.experiment_id, e.name
"""

DIVERGED_RUNS_SQL = """
WITH h AS (SELECT DISTINCT ON (run_id) run_id, experiment, loss, val_loss FROM run_histories ORDER BY run_id),
b AS (SELECT run_id, experiment,
             list_position(list_transform(loss, lambda x: isnan(x) OR isinf(x)), true) AS a,
             list_position(list_transform(val_loss, lambda x: isnan(x) OR isinf(x)), true) AS b FROM h)
SELECT run_id, experiment, least(a, b)::INTEGER AS first_bad_epoch FROM b WHERE least(a, b) IS NOT NULL
"""

ENSURE_EXPERIMENTS_SQL = """
SELECT experiment_id, name, false AS created FROM experiments
UNION ALL
SELECT md5(experiment), experiment, true FROM (SELECT DISTINCT experiment FROM run_histories)
WHERE experiment NOT IN (SELECT name FROM experiments)
"""

MERGE_PARAMS_SQL = f"""
SELECT c.run_id, c.key, c.value FROM ({PROJECT_PARAMS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM tracked_params p WHERE p.run_id = c.run_id AND p.key = c.key)
"""

MERGE_METRICS_SQL = f"""
SELECT c.run_id, c.key, c.step, c.value FROM ({UNPIVOT_HISTORY_SQL} UNION ALL {FINAL_METRIC_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM tracked_metrics m
                  WHERE m.run_id = c.run_id AND m.key = c.key AND m.step = c.step)
"""

_EXPERIMENTS_AFTER_SQL = f"SELECT experiment_id, name FROM ({ENSURE_EXPERIMENTS_SQL})"

RECORD_RUNS_SQL = f"""
SELECT v.run_id, e.experiment_id, v.start_time, 'active' AS lifecycle, 'FINISHED' AS status, v.model_uri
FROM ({_VALID_SQL}) v JOIN ({_EXPERIMENTS_AFTER_SQL}) e ON e.name = v.experiment
WHERE v.run_id NOT IN (SELECT run_id FROM tracked_runs)
"""

APPEND_RUNS_SQL = f"""
SELECT run_id, experiment_id, start_time, lifecycle, status, model_uri FROM tracked_runs
UNION ALL {RECORD_RUNS_SQL}
"""

PEAK_METRIC_PER_RUN_SQL = f"""
WITH v AS (SELECT * FROM tracked_metrics WHERE key = 'val_acc'),
p AS (SELECT run_id, max(value) FILTER (WHERE NOT isnan(value)) AS peak,
             count(DISTINCT step)::INTEGER AS n_steps FROM v GROUP BY run_id)
SELECT p.run_id, p.peak,
       (SELECT min(step) FROM v WHERE v.run_id = p.run_id AND v.value = p.peak)::INTEGER AS peak_step,
       l.value AS last_value, p.n_steps
FROM p JOIN ({LATEST_METRICS_SQL}) l ON l.run_id = p.run_id AND l.key = 'val_acc'
"""

PARAM_SWEEP_SUMMARY_SQL = f"""
WITH l AS (SELECT run_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS latest
           FROM ({LATEST_METRICS_SQL}) WHERE key = 'val_acc')
SELECT r.experiment_id, p.key, p.value, count(*) AS n_runs, avg(l.latest) AS mean_val_acc
FROM tracked_runs r JOIN tracked_params p ON p.run_id = r.run_id
LEFT JOIN l ON l.run_id = r.run_id
WHERE r.lifecycle = 'active'
  AND p.key IN ('model_type', 'img_size', 'augment', 'optimizer', 'dropout', 'dense_units', 'bath_norm')
GROUP BY r.experiment_id, p.key, p.value
"""

_STORE_RUNS_AFTER_SQL = APPEND_RUNS_SQL

_METRICS_AFTER_SQL = f"""
SELECT run_id, key, step, value, logged_at FROM tracked_metrics
UNION ALL SELECT run_id, key, step, value, TIMESTAMPTZ '2100-01-01 00:00:00+00' FROM ({MERGE_METRICS_SQL})
"""

RECORD_AND_SELECT_SQL = f"""
WITH runs AS ({_STORE_RUNS_AFTER_SQL}),
exps AS ({_EXPERIMENTS_AFTER_SQL}),
latest AS (SELECT run_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, logged_at DESC, value DESC) AS n
    FROM ({_METRICS_AFTER_SQL}) WHERE key = 'val_acc') WHERE n = 1),
c AS (SELECT r.experiment_id, e.name, r.run_id, r.start_time,
             CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS value
      FROM runs r JOIN exps e ON e.experiment_id = r.experiment_id
      LEFT JOIN latest l ON l.run_id = r.run_id WHERE r.lifecycle = 'active'),
k AS (SELECT *, row_number() OVER (PARTITION BY experiment_id
                                   ORDER BY value DESC NULLS LAST, start_time DESC, run_id) AS rank FROM c)
SELECT experiment_id, name, run_id, start_time, value FROM k WHERE rank = 1
"""


def early_stopping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked run, the early-stopping point by validation loss and the overfitting gap at the end."""
    return R.early_stopping_report(_t(spark, tables_dir, "tracked_metrics"))


EARLY_STOPPING_REPORT_SQL = """
WITH c AS (
  SELECT run_id, key, step, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, key, step ORDER BY logged_at DESC, value DESC) AS n
    FROM tracked_metrics WHERE key IN ('val_loss', 'val_acc', 'train_acc')) WHERE n = 1),
s AS (
  SELECT run_id, step,
         max(value) FILTER (WHERE key = 'val_loss') AS val_loss,
         max(value) FILTER (WHERE key = 'val_acc') AS val_acc,
         max(value) FILTER (WHERE key = 'train_acc') AS train_acc
  FROM c GROUP BY run_id, step),
b AS (SELECT run_id, min(val_loss) FILTER (WHERE NOT isnan(val_loss)) AS best_val_loss,
             max(step) AS last_step FROM s GROUP BY run_id),
bs AS (SELECT s.run_id, min(s.step) AS best_step FROM s JOIN b ON s.run_id = b.run_id
       AND s.val_loss = b.best_val_loss GROUP BY s.run_id)
SELECT b.run_id, bs.best_step, b.best_val_loss, sb.val_acc AS val_acc_at_best, b.last_step,
       sl.train_acc AS last_train_acc, sl.val_acc AS last_val_acc,
       sl.train_acc - sl.val_acc AS last_gap, b.last_step - bs.best_step AS steps_after_best
FROM b LEFT JOIN bs ON bs.run_id = b.run_id
LEFT JOIN s sb ON sb.run_id = b.run_id AND sb.step = bs.best_step
JOIN s sl ON sl.run_id = b.run_id AND sl.step = b.last_step
"""
