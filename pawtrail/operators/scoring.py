"""Scoring operators: requests to tensors, model scores, class ids and names.

Two services are modelled. The single-image service takes one image per
request, ``[H][W][C]`` (or grey ``[H][W]``), and feeds it channels first with a
batch axis of one. The batch service takes ``[N][H][W][C]`` and scores each
item channels last, as sent. Every request gets exactly one decision: a bad
request becomes an error row and never fails the batch it travels in.

The only shuffle is the deduplication of request ids; parsing, validation,
layout and argmax are JVM expressions, and only the model call runs in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawtrail.functions import tensors as T
from pawtrail.functions.models import Loader, LinearStandIn, score_column

SINGLE_MODEL = "petnet-torch"
BATCH_MODEL = "petnet-keras"
IMAGE_SHAPE = (16, 16, 3)
STAND_IN = LinearStandIn(n_inputs=16 * 16 * 3, n_classes=2)


def first_delivery(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: its earliest ``received_at``, ties by the smaller payload.

    A per-id top-1 window; Spark plans it with a partial group limit before the
    shuffle, so repeated deliveries collapse map-side.
    """
    w = Window.partitionBy("request_id").orderBy("received_at", "payload")
    return requests.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def decoded(requests: DataFrame, model_name: str | None = None) -> DataFrame:
    """Deduplicated requests (of one model, if named) with the parsed tensor columns ``t_*``.

    The first delivery is chosen among all deliveries of an id before the
    model filter: an id first sent to another model is not this model's.
    A stream must have chosen it already.
    """
    first = requests if requests.isStreaming else first_delivery(requests)
    if model_name is not None:
        first = first.where(F.col("model_name") == model_name)
    return T.with_tensor(first)


def decode_requests(requests: DataFrame) -> DataFrame:
    """Shape and flat values of every request of rank 2, 3 or 4, or an error."""
    d = decoded(requests)
    ok = F.col("t_kind").isNull() & F.col("t_rank").isin(2, 3, 4)
    error = F.coalesce(F.col("t_kind"), F.concat(F.lit("rank "), F.col("t_rank").cast("string"),
                                                 F.lit(" is not 2, 3 or 4")))
    return d.select("request_id", F.when(ok, F.col("t_shape")).alias("shape"),
                    F.when(ok, F.col("t_values")).alias("values"),
                    F.when(~ok, error).alias("error"))


def valid_decoded(requests: DataFrame) -> DataFrame:
    return decoded(requests).where(F.col("t_kind").isNull() & F.col("t_rank").isin(2, 3, 4))


def to_tensor(requests: DataFrame) -> DataFrame:
    """Single images channels first as float32: ``[C, H, W]``; grey gains ``C = 1``."""
    d = valid_decoded(requests).where(F.col("t_rank").isin(2, 3))
    shape, values = T.channels_first()
    return d.select("request_id", shape.alias("shape"), values.cast("array<float>").alias("values"))


def batch_axis(requests: DataFrame) -> DataFrame:
    """What the model receives: ``[1, C, H, W]`` for one image, one row per item of a batch."""
    d = valid_decoded(requests)
    chw_shape, _ = T.channels_first()
    single = d.where(F.col("t_rank").isin(2, 3)).select(
        "request_id", F.lit(0).alias("item"), F.lit(1).alias("n_items"),
        F.array_prepend(chw_shape, F.lit(1)).alias("input_shape"))
    batch = d.where(F.col("t_rank") == 4).select(
        "request_id", F.posexplode(F.array_repeat(F.slice("t_shape", 2, 3), F.get(F.col("t_shape"), 0))),
        F.get(F.col("t_shape"), 0).alias("n_items")).select(
        "request_id", F.col("pos").alias("item"), "n_items", F.col("col").alias("input_shape"))
    return single.unionByName(batch)


def argmax_scores(requests: DataFrame) -> DataFrame:
    """Position and value of the largest flat value of each decoded request."""
    d = valid_decoded(requests)
    return d.select("request_id", T.argmax(F.col("t_values")).alias("argmax"),
                    F.array_max("t_values").alias("max_value"))


def _with_prediction(df: DataFrame, tensor: F.Column, kind: F.Column, loader: Loader) -> DataFrame:
    scored = df.withColumn("_kind", kind).withColumn(
        "_s", score_column(F.when(F.col("_kind").isNull(), tensor), loader))
    class_id = T.argmax(F.col("_s.scores"))
    return (scored.withColumn("scores", F.col("_s.scores"))
            .withColumn("class_id", class_id)
            .withColumn("class_name", T.class_name(F.col("class_id")))
            .withColumn("error", F.coalesce(F.col("_kind"), F.col("_s.error")))
            .drop("_s", "_kind"))


def classify_single(requests: DataFrame, model_name: str = SINGLE_MODEL, loader: Loader = STAND_IN,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The single-image service: one row per request with scores, class and error."""
    d = decoded(requests, model_name)
    h, w, c = IMAGE_SHAPE
    _, chw = T.channels_first()
    out = _with_prediction(d, chw, T.single_image_kind(c, h, w), loader)
    return out.select("request_id", *keep, "scores", "class_id", "class_name", "error")


def classify_batches(requests: DataFrame, model_name: str = BATCH_MODEL, loader: Loader = STAND_IN,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """The batch service: one row per item of a valid request, one error row otherwise."""
    d = decoded(requests, model_name)
    h, w, c = IMAGE_SHAPE
    size = h * w * c
    d = d.withColumn("_kind", T.batch_kind(c, h, w))
    values = F.col("t_values")
    items = F.when(F.col("_kind").isNull(), F.transform(
        F.sequence(F.lit(0), F.floor(F.size(values) / size).cast("int") - 1),
        lambda n: F.slice(values, n * size + 1, size)))
    exploded = d.select("request_id", *keep, "_kind", F.posexplode_outer(items).alias("item", "_x"))
    out = _with_prediction(exploded, F.col("_x"), F.col("_kind"), loader)
    return out.select("request_id", *keep, F.col("item").cast("int").alias("item"),
                      "scores", "class_id", "class_name", "error")


def valid_items(requests: DataFrame, batch_model: str = BATCH_MODEL, keep: tuple[str, ...] = ()) -> DataFrame:
    """``request_id, model_name, item, tensor`` and the columns to ``keep`` for every image that its service accepts.

    Images sent to ``batch_model`` follow the batch rules and keep their channels
    last; all others follow the single-image rules and have their channels first.
    """
    h, w, c = IMAGE_SHAPE
    size = h * w * c
    values = F.col("t_values")
    _, channels_first = T.channels_first()
    batched = F.col("model_name") == batch_model
    places = F.sequence(F.lit(0), F.floor(F.size(values) / size).cast("int") - 1)
    items = (F.when(batched & T.batch_kind(c, h, w).isNull(), F.transform(places, lambda n: F.slice(values, n * size + 1, size)))
             .when(~batched & T.single_image_kind(c, h, w).isNull(), F.array(channels_first)))
    return decoded(requests).select("request_id", "model_name", *keep, F.posexplode(items).alias("item", "tensor"))


def error_kinds(requests: DataFrame, batch_model: str = BATCH_MODEL) -> DataFrame:
    """``request_id, model_name, error_kind`` for every distinct request; ``none`` if valid."""
    d = decoded(requests)
    h, w, c = IMAGE_SHAPE
    kind = F.when(F.col("model_name") == batch_model, T.batch_kind(c, h, w)) \
        .otherwise(T.single_image_kind(c, h, w))
    return d.select("request_id", "model_name", F.coalesce(kind, F.lit("none")).alias("error_kind"))


def capture_scoring_errors(requests: DataFrame) -> DataFrame:
    return error_kinds(requests).where(F.col("error_kind") != "none")


def request_error_report(requests: DataFrame) -> DataFrame:
    return (error_kinds(requests).groupBy("model_name", "error_kind")
            .agg(F.count("*").alias("n_requests")))


def regroup_batch_predictions(items: DataFrame) -> DataFrame:
    """One answer per batch request: class ids and names in item order.

    Items are gathered per request with their position and sorted by it, so
    the order never depends on how rows were processed. A request holds a
    bounded number of items (its own batch).
    """
    grouped = items.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("item").isNotNull(),
                                           F.struct("item", "class_id", "class_name")))).alias("_items"),
        F.max("error").alias("error"))
    has_items = F.size("_items") > 0
    return grouped.select(
        "request_id",
        F.when(has_items, F.col("_items.class_id")).alias("class_ids"),
        F.when(has_items, F.col("_items.class_name")).alias("class_names"),
        F.size("_items").cast("int").alias("n_items"), "error")


def labelled_items(single: DataFrame, batch: DataFrame) -> DataFrame:
    """Both services' rows as ``request_id, item, class_id, class_name``."""
    return single.select("request_id", F.lit(0).alias("item"), "class_id", "class_name").unionByName(
        batch.select("request_id", "item", "class_id", "class_name"))


def decode_labels(rows: DataFrame) -> DataFrame:
    """Class names per item: 0 is Cat, 1 is Dog, anything else or an error has none."""
    return rows.select("request_id", "item", "class_id", T.class_name(F.col("class_id")).alias("class_name"))
