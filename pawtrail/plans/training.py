"""Training the cat-or-dog classifier on the prepared split, as a whole Spark job.

Each image becomes the mean colours of a grid over its 16 x 16 pixels. A small
neural network from Spark ML is fitted to all Train images, some steps at a
time; each such epoch continues from the weights of the last. Validation chooses
the epoch, and the Test images are looked at once, by the chosen model.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawtrail.functions.image_udfs import tensor_column
from pawtrail.functions.tensors import CLASS_NAMES
from pawtrail.operators import scoring, splits
from pawtrail.plans import preparation
from pawtrail.plans.corpus_jobs import CORPUS_ROOT
from pawtrail.sources.catalog import fresh_location, read_table, written

CELL = 4
HIDDEN = 12
EPOCHS = 8
STEPS = 12
SEED = 7
HISTORY = ("experiment string, run_id string, start_time timestamp, params map<string,string>, accuracy array<double>, "
           "val_accuracy array<double>, loss array<double>, val_loss array<double>, test_acc double, model_uri string")


@dataclass
class Trained:
    """The Test images with their predicted class, the saved model's folder, and the training result as one row to log."""

    predictions: DataFrame
    model_uri: str
    result: DataFrame


def image_features(tensor: str) -> F.Column:
    """The mean of each cell and channel of a channels-first image, near 0 and of order 1."""
    height, width, channels = scoring.IMAGE_SHAPE
    cells = [[channel * height * width + (y + dy) * width + x + dx for dy in range(CELL) for dx in range(CELL)]
             for channel in range(channels) for y in range(0, height, CELL) for x in range(0, width, CELL)]
    places = F.array(*(F.array(*map(F.lit, cell)) for cell in cells))
    total = F.transform(places, lambda cell: F.aggregate(cell, F.lit(0.0), lambda s, at: s + F.get(tensor, at)))
    return array_to_vector(F.transform(total, lambda s: (s / CELL ** 2 - 128) / 64))


def _judged(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Accuracy and mean log loss of each split in ``rows``."""
    right = F.get(vector_to_array("probability"), F.col("class_id").cast("int"))
    found = model.transform(rows).groupBy("split").agg(
        F.avg((F.col("prediction") == F.col("class_id")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(right, F.lit(1e-12)))).alias("loss")).collect()
    return {r.split: (r.accuracy, r.loss) for r in found}


def train_classifier(images: DataFrame, out_dir: str, experiment: str = "pets-grid") -> Trained | None:
    """Fit, choose and measure a classifier on ``label, file_name, split, tensor`` and save it below ``out_dir``.

    None if Train lacks a class. Without Validation images the last epoch is chosen.
    """
    spark = images.sparkSession
    class_id = F.array_position(F.array(*map(F.lit, CLASS_NAMES)), F.col("label")) - 1
    rows = written(images.select("label", "file_name", "split", class_id.cast("double").alias("class_id"), image_features("tensor").alias("features")),
                   "features")
    # Dealt by name, so that what lies in other splits doesn't change the order of sums.
    train = written(rows.where(F.col("split") == splits.TRAIN).repartition("file_name").sortWithinPartitions("file_name", "label"), "train")
    if train.select("class_id").distinct().count() < len(CLASS_NAMES):
        return None
    begun = spark.sql("SELECT current_timestamp()").first()[0]
    size = (scoring.IMAGE_SHAPE[0] // CELL) * (scoring.IMAGE_SHAPE[1] // CELL) * scoring.IMAGE_SHAPE[2]
    model, models, history = None, [], []
    for _ in range(EPOCHS):
        learner = MultilayerPerceptronClassifier(labelCol="class_id", layers=[size, HIDDEN, len(CLASS_NAMES)], maxIter=STEPS, seed=SEED,
                                                 **({"initialWeights": model.weights} if model else {}))
        model = learner.fit(train)
        models.append(model)
        history.append(_judged(model, rows.where(F.col("split") != splits.TEST)))
    unknown = (float("nan"), float("nan"))
    losses = [h.get(splits.VALIDATION, unknown)[1] for h in history]
    best = min(range(EPOCHS), key=lambda k: (losses[k], k)) if losses[0] == losses[0] else EPOCHS - 1

    model_uri = f"{out_dir}/model"
    models[best].write().save(model_uri)
    chosen = models[best].transform(rows.where(F.col("split") == splits.TEST))
    predictions = written(chosen.select("label", "file_name", F.get(F.array(*map(F.lit, CLASS_NAMES)), F.col("prediction").cast("int")).alias("class_name")),
                          "test-predictions")
    test = predictions.agg(F.avg((F.col("label") == F.col("class_name")).cast("double"))).first()[0]
    params = {"model_type": "multilayer_perceptron", "img_size": str(scoring.IMAGE_SHAPE[0]), "augment": "False", "optimizer": "l-bfgs",
              "dropout": "0", "dense_units": str(HIDDEN), "bath_norm": "False", "epoch": str(best + 1)}
    series = [[h.get(split, unknown)[k] for h in history] for k in (0, 1) for split in (splits.TRAIN, splits.VALIDATION)]
    result = spark.createDataFrame([(experiment, hashlib.md5(model_uri.encode()).hexdigest(), begun, params, *series, test, model_uri)], HISTORY)
    result.write.parquet(f"{out_dir}/result")
    return Trained(predictions, model_uri, spark.read.parquet(f"{out_dir}/result"))


def cat_and_dog_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label, file_name, split, tensor`` of the decodable cats and dogs of the corpus."""
    files = read_table(spark, tables_dir, "image_files").where(F.col("label").isin(CLASS_NAMES))
    tensor = tensor_column(F.col("content"), scoring.IMAGE_SHAPE[:2])["tensor"]
    return (preparation.split_files_with_content(files, CORPUS_ROOT)
            .select("label", "file_name", "split", tensor.alias("tensor")).where(F.col("tensor").isNotNull()))


def train_corpus_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the corpus's cats and dogs; the held-out Test images with the class that the saved model gives them."""
    trained = train_classifier(cat_and_dog_images(spark, tables_dir), fresh_location(spark, "classifier"))
    return trained.predictions if trained else spark.createDataFrame([], "label string, file_name string, class_name string")
