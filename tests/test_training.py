"""The training job and the drift report on made-up images and on the tables."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import functions as F

from pawtrail.operators import runs, splits
from pawtrail.plans import drift, training
from test_requests import py_first_delivery, py_kind


def made_up_images(spark, test_pixels: float = 0.0):
    """Cats are bluish and dogs reddish; ``test_pixels`` shifts the Test images alone."""
    draw, rows = np.random.default_rng(3), []
    for k in range(300):
        label, split = ("Cat", "Dog")[k % 2], ("Train", "Train", "Train", "Validation", "Test")[k // 2 % 5]
        colour = np.array([150, 100, 100] if label == "Cat" else [100, 100, 150], float)
        pixels = draw.normal(colour[:, None], 40, (3, 256)) + (test_pixels if split == "Test" else 0)
        rows.append((label, f"{k}.jpg", split, pixels.reshape(-1).tolist()))
    return spark.createDataFrame(rows, "label string, file_name string, split string, tensor array<float>")


def test_training_learns_and_hands_over_model_and_result(spark, scratch):
    images = made_up_images(spark)
    trained = training.train_classifier(images, f"{scratch}/a")
    rows = trained.predictions.collect()
    accuracy = np.mean([r.label == r.class_name for r in rows])
    assert len(rows) == 60 and accuracy > 0.9
    checked = runs.validate_histories(trained.result).first()
    result = trained.result.first()
    assert checked.valid and checked.epochs == training.EPOCHS and result.test_acc == accuracy
    assert result.val_loss[0] >= min(result.val_loss) and result.model_uri == trained.model_uri
    # Other Test pixels leave the model as it was.
    other = training.train_classifier(made_up_images(spark, 50.0), f"{scratch}/b")
    first, second = (MultilayerPerceptronClassificationModel.load(t.model_uri).weights.toArray() for t in (trained, other))
    np.testing.assert_allclose(first, second, rtol=1e-6)
    assert training.train_classifier(images.where("label = 'Cat' OR split = 'Test'"), f"{scratch}/c") is None


def test_features_are_cell_means(spark):
    pixels = np.random.default_rng(1).uniform(0, 255, (3, 16, 16))
    found = spark.createDataFrame([(pixels.reshape(-1).tolist(),)], "tensor array<double>").select(training.image_features("tensor")).first()[0]
    np.testing.assert_allclose(found.toArray(), ((pixels.reshape(3, 4, 4, 4, 4).mean((2, 4)) - 128) / 64).reshape(-1))


def distance(served: np.ndarray, trained: np.ndarray) -> float:
    places = np.r_[served, trained]
    share = lambda values: np.searchsorted(np.sort(values), places, "right") / len(values)
    return float(np.abs(share(served) - share(trained)).max())


def test_drift_is_the_largest_distance_of_distributions(spark):
    """Made-up values between, at and beyond the whole numbers that training pixels take."""
    draw = np.random.default_rng(8)
    trained = draw.integers(0, 256, (5, 3, 256)).astype(float)
    served = np.round(draw.normal(90, 60, (4, 3, 256)) * 2) / 2
    served[0, 0, :4] = [np.nan, np.inf, -np.inf, 1e300]
    frame = lambda x: spark.createDataFrame([("m", None, t.reshape(-1).tolist()) for t in x], "model_name string, month date, tensor array<double>")
    counts = drift.pixel_counts(frame(served), ["model_name", "month"], F.lit(False)).withColumn("month", F.lit("2026-01-01").cast("date"))
    found = {r.channel: r for r in drift.drift(counts, drift.pixel_counts(frame(trained), [], F.lit(False))).collect()}
    for k, channel in enumerate("BGR"):
        own = served[:, k][np.isfinite(served[:, k])]
        assert found[channel].n_values == len(own)
        assert found[channel].drift == pytest.approx(distance(own, trained[:, k].reshape(-1)))
        assert found[channel].mean_served == pytest.approx(own.mean()) and found[channel].mean_trained == pytest.approx(trained[:, k].mean())
    alone = drift.drift(counts, drift.pixel_counts(frame(trained).limit(0), [], F.lit(False))).collect()
    assert len(alone) == 3 and all(r.mean_trained is None and r.drift is None and r.n_values for r in alone)


def test_drift_report_matches_a_loop(spark, sf01):
    trained = [np.array(r.tensor).reshape(3, -1) for r in training.cat_and_dog_images(spark, sf01).where(F.col("split") == splits.TRAIN).collect()]
    served = defaultdict(list)
    for row in py_first_delivery(pq.read_table(os.path.join(sf01, "score_requests.parquet")).to_pylist()).values():
        if py_kind(row["payload"], row["model_name"] == "petnet-keras") == "none":
            for k, channel in enumerate("BGR"):
                served[row["model_name"], row["received_at"].date().replace(day=1), channel].append(
                    np.array(json.loads(row["payload"])["data"], float)[..., k].reshape(-1))
    found = {(r.model_name, r.month, r.channel): r for r in drift.input_drift_report(spark, sf01).collect()}
    assert found.keys() == served.keys()
    for key, values in served.items():
        own = np.concatenate(values)
        own = own[np.isfinite(own)]
        learned = np.concatenate([t["BGR".index(key[2])] for t in trained])
        assert found[key].n_values == len(own) and found[key].drift == pytest.approx(distance(own, learned))
