"""Entry points over a folder of input tables: request scoring and the registry.

Each function takes ``(spark, tables_dir)`` and reads ``score_requests``,
``model_versions``, ``model_files`` or ``image_files`` there. The stand-in
classifier scores 16 x 16 x 3 inputs; ``classify_with_trained_model`` runs the
same jobs with a registered model, loaded once per executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawtrail.functions import tensors as T
from pawtrail.functions.image_udfs import tensor_column
from pawtrail.functions.models import Loader, OnnxModel, score_column
from pawtrail.operators import registry, scoring
from pawtrail.plans.corpus_jobs import CORPUS_ROOT
from pawtrail.sources import corpus
from pawtrail.sources.catalog import fresh_location, read_table

PINNED_NAME, PINNED_VERSION = "petnet-torch", 7


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the single-image service's requests and write the predictions table."""
    out = fresh_location(spark, "predictions")
    scoring.classify_single(_requests(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def classify_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch service over every request: one result per image of a valid batch, one error row otherwise."""
    return scoring.classify_batches(_requests(spark, tables_dir))


def decode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request body parsed to a tensor shape and flat values, or an error kind, without scoring."""
    return scoring.decode_requests(_requests(spark, tables_dir))


def to_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid single image laid out channels first as floats; grey images gain a channel axis."""
    return scoring.to_tensor(_requests(spark, tables_dir))


def batch_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input shape the model receives per item: a leading batch axis of one, or one row per batch item."""
    return scoring.batch_axis(_requests(spark, tables_dir))


def argmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based position of the largest value of each decoded request, first position winning ties."""
    return scoring.argmax_scores(_requests(spark, tables_dir))


def _both_services(spark: SparkSession, tables_dir: str, keep=()) -> tuple[DataFrame, DataFrame]:
    requests = _requests(spark, tables_dir)
    return (scoring.classify_single(requests, keep=keep), scoring.classify_batches(requests, keep=keep))


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class names per item of both services; errors and unknown ids have no name."""
    single, batch = _both_services(spark, tables_dir)
    return scoring.decode_labels(scoring.labelled_items(single, batch))


def predict_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw class scores of the model for every valid item of both services."""
    single, batch = _both_services(spark, tables_dir)
    rows = single.select("request_id", F.lit(0).alias("item"), "scores", "error").unionByName(
        batch.select("request_id", "item", "scores", "error"))
    return rows.where(F.col("error").isNull()).select("request_id", "item", "scores")


def capture_scoring_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error kind of every request that cannot be scored, one row per request."""
    return scoring.capture_scoring_errors(_requests(spark, tables_dir))


def request_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model name, distinct requests that are valid and that fail for each error kind."""
    return scoring.request_error_report(_requests(spark, tables_dir))


def regroup_batch_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per batch request: predicted class ids in item order, as the batch service replies."""
    return scoring.regroup_batch_predictions(scoring.classify_batches(_requests(spark, tables_dir)))


def prediction_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored images per model name and predicted class across both services."""
    single, batch = _both_services(spark, tables_dir)
    rows = (single.where(F.col("error").isNull()).select(F.lit(scoring.SINGLE_MODEL).alias("model_name"),
                                                          "class_name")
            .unionByName(batch.where(F.col("error").isNull())
                         .select(F.lit(scoring.BATCH_MODEL).alias("model_name"), "class_name")))
    return rows.groupBy("model_name", "class_name").agg(F.count("*").alias("n_items"))


def score_image_files(files: DataFrame, loader: Loader = scoring.STAND_IN) -> DataFrame:
    """Decode, resize to the model input and score every kept file; rejects keep an error."""
    h, w, _ = scoring.IMAGE_SHAPE
    kept = corpus.scan_class_folders(files, CORPUS_ROOT, with_content=True)
    t = kept.select("label", "file_name", tensor_column(F.col("content"), (h, w)).alias("_t"))
    scored = t.withColumn("_s", score_column(F.col("_t.tensor"), loader))
    class_id = T.argmax(F.col("_s.scores"))
    return scored.select("label", "file_name", F.col("_s.scores").alias("scores"),
                         class_id.alias("class_id"), T.class_name(class_id).alias("class_name"),
                         F.coalesce(F.col("_t.error"), F.col("_s.error")).alias("error"))


def classify_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept corpus image resized to the model input, scored and named."""
    return score_image_files(read_table(spark, tables_dir, "image_files"))


def latest_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest registered version of each model name, with its artifact location."""
    return registry.latest_model_version(read_table(spark, tables_dir, "model_versions"))


def pinned_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artifact of one model at a pinned version, or no row if that version does not exist."""
    return registry.pinned_model_version(read_table(spark, tables_dir, "model_versions"),
                                         PINNED_NAME, PINNED_VERSION)


def resolve_request_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with the newest registered version of the model it names."""
    requests = scoring.first_delivery(_requests(spark, tables_dir))
    return registry.resolve_request_models(requests, read_table(spark, tables_dir, "model_versions"))


def classify_with_model(spark: SparkSession, tables_dir: str, model: bytes | str) -> DataFrame:
    """Score both services' requests and the corpus images with an ONNX classifier (bytes, or a file's path).

    It must take ``(batch, 3, 16, 16)`` float32 inputs, channels first.
    Single requests are laid out channels first by the request decoder; batch
    items arrive channels last and the loader transposes them in the task.
    Returns ``source, id, item, scores, class_id, class_name, error`` where
    ``source`` is ``request`` or ``image`` and an image's id is ``label/file_name``.
    """
    h, w, c = scoring.IMAGE_SHAPE
    first = OnnxModel(model, (c, h, w))
    last = OnnxModel(model, (c, h, w), channels_last=True)
    requests = _requests(spark, tables_dir)
    cols = ("scores", "class_id", "class_name", "error")
    single = scoring.classify_single(requests, loader=first).select(
        F.lit("request").alias("source"), F.col("request_id").alias("id"), F.lit(0).alias("item"), *cols)
    batch = scoring.classify_batches(requests, loader=last).select(
        F.lit("request").alias("source"), F.col("request_id").alias("id"), "item", *cols)
    images = score_image_files(read_table(spark, tables_dir, "image_files"), first).select(
        F.lit("image").alias("source"), F.concat_ws("/", "label", "file_name").alias("id"),
        F.lit(0).alias("item"), *cols)
    return single.unionByName(batch).unionByName(images)


TRAINED_MODEL_NAME = "petnet-onnx"


def classify_with_trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with the team's trained model: the newest registered version of ``petnet-onnx``.

    Only that model reaches the driver. Without one the job fails, as a scoring
    job whose model cannot load must.
    """
    own = read_table(spark, tables_dir, "model_files").where(F.col("name") == TRAINED_MODEL_NAME)
    newest = own.orderBy(F.desc("version")).select("content").first()
    if newest is None:
        raise LookupError(f"no registered version of {TRAINED_MODEL_NAME}")
    return classify_with_model(spark, tables_dir, bytes(newest.content))


# DuckDB SQL stating the same results over the input tables, used as test oracles.
LATEST_MODEL_VERSION_SQL = """
SELECT name, max(version) AS version, arg_max(model_uri, version) AS model_uri,
       arg_max(created_at, version) AS created_at
FROM model_versions GROUP BY name
"""

PINNED_MODEL_VERSION_SQL = """
SELECT DISTINCT name, version, model_uri, created_at FROM model_versions
WHERE name = 'petnet-torch' AND version = 7
"""

RESOLVE_REQUEST_MODELS_SQL = f"""
WITH r AS (SELECT request_id, model_name FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, payload) AS n
    FROM score_requests) WHERE n = 1)
SELECT r.request_id, r.model_name, v.version, v.model_uri
FROM r LEFT JOIN ({LATEST_MODEL_VERSION_SQL}) v ON v.name = r.model_name
"""


# Delay beyond which a request counts as late (client clock to arrival).
LATE_AFTER_SECONDS = 3600


def request_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model name: distinct requests, repeated deliveries and client-to-arrival delay.

    ``n_repeated`` counts ids delivered more than once (duplicates and client
    retries); delays use each id's first delivery and skip a missing client
    time. ``p95_delay_s`` is an approximate percentile (bounded sketch per
    model), the rest are exact.
    """
    requests = _requests(spark, tables_dir)
    deliveries = requests.groupBy("request_id").agg(F.count("*").alias("_n"))
    first = scoring.first_delivery(requests).join(deliveries, "request_id")
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return (first.withColumn("_d", delay).groupBy("model_name").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("_n") > 1).alias("n_repeated"),
        F.count("_d").alias("n_with_client_time"),
        F.avg("_d").alias("mean_delay_s"),
        F.max("_d").alias("max_delay_s"),
        F.percentile_approx("_d", 0.95, 10000).alias("p95_delay_s"),
        F.count_if(F.col("_d") > LATE_AFTER_SECONDS).alias("n_late")))
