"""Training results and the tracking store: validate, flatten, rank, select.

Pending results (``run_histories``) carry per-epoch series as arrays and the
hyperparameters as a map. They become store rows: one experiment per name,
one run row, eight parameter rows and ``4 * epochs + 1`` metric rows.

Selection ranks a run by the value of a metric at its **last** step (latest
``logged_at`` on a repeated step, then the larger value, NaN largest), not by
its best value. NaN or never-logged values count as missing and rank last;
ties go to the newer run, then the smaller run id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The hyperparameters every run must log, in logging order ("bath_norm" is the
# key as training code writes it).
REQUIRED_PARAMS = ["model_type", "img_size", "augment", "optimizer", "dropout", "dense_units", "bath_norm"]
# Constant parameter logged with every run.
FRAMEWORK = ("framework", "pytorch")
# History series and the metric keys they are logged under.
SERIES_KEYS = [("accuracy", "train_acc"), ("val_accuracy", "val_acc"), ("loss", "train_loss"),
               ("val_loss", "val_loss")]
FINAL_KEY = "test_acc"
ACTIVE, DELETED, FINISHED = "active", "deleted", "FINISHED"


def distinct_histories(histories: DataFrame) -> DataFrame:
    """One row per run id; rows sharing a run id are copies. (Maps cannot be compared, so key on the id.)"""
    return histories.dropDuplicates(["run_id"])


def _present(col: str) -> Column:
    return F.col(col).isNotNull()


def check_histories(histories: DataFrame) -> DataFrame:
    """Add ``epochs``, ``valid`` and ``reason`` to deduplicated histories."""
    epochs = F.when(_present("accuracy"), F.size("accuracy"))
    missing = ~_all([F.map_contains_key("params", F.lit(k)) for k in REQUIRED_PARAMS])
    short = ~_present("accuracy")
    for series, _ in SERIES_KEYS[1:]:
        short = short | ~_present(series) | (F.size(series) < F.size("accuracy"))
    reason = (F.when(~_present("params"), F.lit("no_params"))
              .when(missing, F.lit("missing_param"))
              .when(short, F.lit("short_series")))
    return (histories.withColumn("epochs", epochs.cast("int")).withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull()))


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def validate_histories(histories: DataFrame) -> DataFrame:
    return check_histories(distinct_histories(histories)).select("run_id", "experiment", "epochs", "valid",
                                                                 "reason")


def valid_histories(histories: DataFrame) -> DataFrame:
    return check_histories(distinct_histories(histories)).where("valid")


def ensure_experiments(experiments: DataFrame, names: DataFrame) -> DataFrame:
    """The experiments table after creating unseen names (id = MD5 of the name).

    Names match exactly. Existing rows come back with ``created`` false.
    """
    new = (names.select(F.col("experiment").alias("name")).distinct()
           .join(experiments.select("name"), "name", "left_anti")
           .select(F.md5("name").alias("experiment_id"), "name", F.lit(True).alias("created")))
    return experiments.select("experiment_id", "name", F.lit(False).alias("created")).unionByName(new)


def project_params(valid: DataFrame, keys: list[str] = REQUIRED_PARAMS) -> DataFrame:
    """Eight rows per valid run: the required keys as given plus the framework."""
    pairs = [F.struct(F.lit(k).alias("key"), F.col("params")[k].alias("value")) for k in keys]
    pairs.append(F.struct(F.lit(FRAMEWORK[0]).alias("key"), F.lit(FRAMEWORK[1]).alias("value")))
    return valid.select("run_id", F.explode(F.array(*pairs)).alias("p")).select("run_id", "p.key", "p.value")


def unpivot_history(valid: DataFrame) -> DataFrame:
    """Four metric rows per epoch, steps from 1; ``accuracy`` sets the epoch count."""
    epochs = valid.select("run_id", *[s for s, _ in SERIES_KEYS[1:]],
                          F.posexplode("accuracy").alias("pos", "accuracy"))
    rows = F.array(*[F.struct(F.lit(key).alias("key"),
                              (F.col(s) if s == "accuracy" else F.get(F.col(s), F.col("pos"))).alias("value"))
                     for s, key in SERIES_KEYS])
    return epochs.select("run_id", (F.col("pos") + 1).cast("int").alias("step"),
                         F.explode(rows).alias("m")).select("run_id", "m.key", "step", "m.value")


def final_metric(valid: DataFrame) -> DataFrame:
    """One ``test_acc`` row at step 0 per valid run with a test accuracy."""
    return valid.where(_present("test_acc")).select(
        "run_id", F.lit(FINAL_KEY).alias("key"), F.lit(0).alias("step"), F.col("test_acc").alias("value"))


def metric_rows(valid: DataFrame) -> DataFrame:
    return unpivot_history(valid).unionByName(final_metric(valid))


def new_run_rows(valid: DataFrame, experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Run rows for valid results not yet in ``runs``: active, finished, with their model URI."""
    fresh = valid.join(runs.select("run_id"), "run_id", "left_anti")
    ids = experiments.select(F.col("name").alias("experiment"), "experiment_id")
    return fresh.join(ids, "experiment").select(
        "run_id", "experiment_id", "start_time", F.lit(ACTIVE).alias("lifecycle"),
        F.lit(FINISHED).alias("status"), "model_uri")


def active_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("lifecycle") == ACTIVE)


def runs_of_experiment(experiments: DataFrame, runs: DataFrame, name: str) -> DataFrame:
    """All runs of the experiment with exactly this name; an unknown name gives none."""
    ids = experiments.where(F.col("name") == name).select("experiment_id")
    return runs.join(ids, "experiment_id").select("run_id", "experiment_id", "start_time", "lifecycle", "status")


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Value at the largest step per (run, key); a repeated step keeps the latest log, then the larger value.

    One aggregation with map-side partial maxima; Spark orders NaN above every
    number, which is the tie rule wanted.
    """
    last = F.max(F.struct("step", "logged_at", "value"))
    return (metrics.groupBy("run_id", "key").agg(last.alias("_m"))
            .select("run_id", "key", F.col("_m.step").alias("step"), F.col("_m.value").alias("value")))


def ranked_candidates(experiments: DataFrame, runs: DataFrame, metrics: DataFrame, metric: str) -> DataFrame:
    """Active runs with their experiment's name and the latest metric value (NaN as missing)."""
    latest = latest_metrics(metrics.where(F.col("key") == metric)).select(
        "run_id", F.nanvl("value", F.lit(None).cast("double")).alias("value"))
    return (active_runs(runs).join(experiments.select("experiment_id", "name"), "experiment_id")
            .join(latest, "run_id", "left")
            .select("experiment_id", "name", "run_id", "start_time", "value"))


def selection_order(ascending: bool = False) -> list[Column]:
    value = F.col("value").asc_nulls_last() if ascending else F.col("value").desc_nulls_last()
    return [value, F.col("start_time").desc(), F.col("run_id").asc()]


def top_runs(candidates: DataFrame, n: int, ascending: bool = False) -> DataFrame:
    """The first ``n`` runs per experiment with ``rank`` 1..n.

    ``row_number() <= n`` is planned as a window group limit: each task keeps
    only its local top ``n`` per experiment before the shuffle, so an
    experiment holding most runs never lands whole in one task.
    """
    w = Window.partitionBy("experiment_id").orderBy(*selection_order(ascending))
    return candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def best_runs(experiments: DataFrame, runs: DataFrame, metrics: DataFrame, metric: str = "val_acc",
              ascending: bool = False) -> DataFrame:
    cands = ranked_candidates(experiments, runs, metrics, metric)
    return top_runs(cands, 1, ascending).select("experiment_id", "name", "run_id", "start_time", "value")


def peak_metric_per_run(metrics: DataFrame, metric: str = "val_acc") -> DataFrame:
    """Best non-NaN value, the first step reaching it, the last value and the step count."""
    rows = metrics.where(F.col("key") == metric)
    finite = F.when(~F.isnan("value"), F.col("value"))
    peak = F.max(F.struct(finite.alias("v"), (-F.col("step")).alias("neg_step")))
    last = F.max(F.struct("step", "logged_at", "value"))
    agg = rows.groupBy("run_id").agg(peak.alias("_p"), last.alias("_l"),
                                     F.count_distinct("step").cast("int").alias("n_steps"))
    return agg.select("run_id", F.col("_p.v").alias("peak"),
                      F.when(F.col("_p.v").isNotNull(), -F.col("_p.neg_step")).cast("int").alias("peak_step"),
                      F.col("_l.value").alias("last_value"), "n_steps")


def _first_bad(series: str) -> Column:
    flags = F.transform(F.col(series), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    pos = F.array_position(flags, True)
    return F.when(pos > 0, pos)


def diverged_runs(histories: DataFrame) -> DataFrame:
    """Runs whose loss or validation loss holds NaN or an infinity, with the first such epoch."""
    d = distinct_histories(histories)
    first = F.least(_first_bad("loss"), _first_bad("val_loss"))
    return d.select("run_id", "experiment", first.cast("int").alias("first_bad_epoch")).where(
        F.col("first_bad_epoch").isNotNull())


def param_sweep_summary(runs: DataFrame, params: DataFrame, metrics: DataFrame,
                        keys: list[str] = REQUIRED_PARAMS, metric: str = "val_acc") -> DataFrame:
    """Per experiment, parameter and value: active runs using it and their mean latest metric."""
    latest = latest_metrics(metrics.where(F.col("key") == metric)).select(
        "run_id", F.nanvl("value", F.lit(None).cast("double")).alias("latest"))
    used = (active_runs(runs).select("run_id", "experiment_id")
            .join(params.where(F.col("key").isin(keys)).select("run_id", "key", "value"), "run_id")
            .join(latest, "run_id", "left"))
    return used.groupBy("experiment_id", "key", "value").agg(
        F.count("*").alias("n_runs"), F.avg("latest").alias("mean_val_acc"))


def experiment_summary(experiments: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Run counts per experiment by lifecycle and status, and runs with a logged val_acc."""
    logged = metrics.where(F.col("key") == "val_acc").select("run_id").distinct().withColumn("_v", F.lit(True))
    per_exp = (runs.join(logged, "run_id", "left").groupBy("experiment_id").agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("lifecycle") == ACTIVE).alias("n_active"),
        F.count_if(F.col("lifecycle") == DELETED).alias("n_deleted"),
        F.count_if(F.col("status") == FINISHED).alias("n_finished"),
        F.count_if(F.coalesce("_v", F.lit(False))).alias("n_with_val_acc")))
    counts = ["n_runs", "n_active", "n_deleted", "n_finished", "n_with_val_acc"]
    return experiments.select("experiment_id", "name").join(per_exp, "experiment_id", "left").select(
        "experiment_id", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def metric_step_conflicts(metrics: DataFrame) -> DataFrame:
    """Steps logged more than once: row count, spread of non-NaN values, and the value kept."""
    finite = F.when(~F.isnan("value"), F.col("value"))
    kept = F.max(F.struct("logged_at", "value"))
    return (metrics.groupBy("run_id", "key", "step")
            .agg(F.count("*").cast("int").alias("n_rows"), F.min(finite).alias("min_value"),
                 F.max(finite).alias("max_value"), kept.alias("_k"))
            .where(F.col("n_rows") > 1)
            .select("run_id", "key", "step", "n_rows", "min_value", "max_value",
                    F.col("_k.value").alias("kept_value")))


EARLY_STOPPING_KEYS = ("val_loss", "val_acc", "train_acc")


def early_stopping_report(metrics: DataFrame) -> DataFrame:
    """Per run: where validation loss bottomed out, and how far training went past it.

    Each (run, step) first resolves its counted value per key (latest log,
    then the larger value), pivoted into one row per step; then per run the
    step with the lowest non-NaN validation loss (earliest on ties) with its
    validation accuracy, the last step with its train and validation
    accuracy, their gap, and the steps run after the best one. Two
    aggregations with map-side partial results; no run is gathered whole.
    """
    rows = metrics.where(F.col("key").isin(*EARLY_STOPPING_KEYS))
    counted = [F.max(F.when(F.col("key") == k, F.struct("logged_at", "value"))).getField("value").alias(k)
               for k in EARLY_STOPPING_KEYS]
    steps = rows.groupBy("run_id", "step").agg(*counted)
    finite_loss = F.when(~F.isnan("val_loss"), F.col("val_loss"))
    best = F.min(F.when(finite_loss.isNotNull(), F.struct(
        finite_loss.alias("loss"), F.col("step").alias("step"), F.col("val_acc").alias("acc"))))
    last = F.max(F.struct("step", "train_acc", "val_acc"))
    per_run = steps.groupBy("run_id").agg(best.alias("_b"), last.alias("_l"))
    return per_run.select(
        "run_id", F.col("_b.step").alias("best_step"), F.col("_b.loss").alias("best_val_loss"),
        F.col("_b.acc").alias("val_acc_at_best"), F.col("_l.step").alias("last_step"),
        F.col("_l.train_acc").alias("last_train_acc"), F.col("_l.val_acc").alias("last_val_acc"),
        (F.col("_l.train_acc") - F.col("_l.val_acc")).alias("last_gap"),
        (F.col("_l.step") - F.col("_b.step")).alias("steps_after_best"))
