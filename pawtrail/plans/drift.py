"""Whether the images sent for scoring still look like those the model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawtrail.operators import scoring, splits
from pawtrail.plans.training import cat_and_dog_images
from pawtrail.sources.catalog import read_table, written

CHANNELS = ["B", "G", "R"]
GROUP = ["model_name", "month", "channel"]


def pixel_counts(items: DataFrame, group: list[str], channels_last: F.Column) -> DataFrame:
    """``group, channel, below, n, total``: pixel values counted between whole numbers.

    Training pixels are whole numbers from 0 to 255, so where exactly a value lies
    between two of them makes no difference to a comparison. ``below`` is twice
    a whole value, and odd for what lies above it; everything outside shares an
    end. So a group has at most 514 rows, whatever was sent. Values that aren't
    finite are left out.
    """
    height, width, channels = scoring.IMAGE_SHAPE
    values = items.select(*group, channels_last.alias("_last"), F.posexplode("tensor").alias("_at", "_value"))
    values = values.where(~F.isnan("_value") & (F.abs("_value") != float("inf")))
    channel = F.when(F.col("_last"), F.col("_at") % channels).otherwise(F.expr(f"_at div {height * width}"))
    inside = F.least(F.greatest("_value", F.lit(-0.5)), F.lit(255.5))
    below = 2 * F.floor(inside) + (inside != F.floor(inside)).cast("int")
    return values.groupBy(*group, F.get(F.array(*map(F.lit, CHANNELS)), channel.cast("int")).alias("channel"), below.cast("int").alias("below")).agg(
        F.count("*").alias("n"), F.sum(F.col("_value").cast("double")).alias("total"))


def drift(served: DataFrame, trained: DataFrame) -> DataFrame:
    """Per group of ``served``, the means of both and the largest distance between their distributions.

    Both come from ``pixel_counts``; ``trained`` has no groups but channels.
    Without training pixels, ``mean_trained`` and ``drift`` are null.
    """
    sums = served.groupBy(*GROUP).agg(F.sum("n").alias("n_values"), F.sum("total").alias("_served"))
    learned = trained.groupBy("channel").agg(F.sum("n").alias("_n_trained"), F.sum("total").alias("_trained"))
    # Each group gets the training counts of its channel beside its own.
    both = served.select(*GROUP, "below", F.col("n").alias("s"), F.lit(0).alias("t")).unionByName(
        sums.select(*GROUP).join(trained.select("channel", "below", F.col("n").alias("t")), "channel").withColumn("s", F.lit(0)))
    upto = Window.partitionBy(*GROUP).orderBy("below")
    shares = (both.groupBy(*GROUP, "below").agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
              .select(*GROUP, F.sum("s").over(upto).alias("s"), F.sum("t").over(upto).alias("t"))
              .join(sums, GROUP).join(learned, "channel"))
    apart = shares.groupBy(*GROUP).agg(F.max(F.abs(F.col("s") / F.col("n_values") - F.col("t") / F.col("_n_trained"))).alias("drift"))
    return (sums.join(learned, "channel", "left").join(apart, GROUP, "left")
            .select(*GROUP, "n_values", (F.col("_served") / F.col("n_values")).alias("mean_served"),
                    (F.col("_trained") / F.col("_n_trained")).alias("mean_trained"), "drift"))


def input_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, month (UTC) and colour channel, how far the requests' pixels are from those of the Train images."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    items = scoring.valid_items(read_table(spark, tables_dir, "score_requests"), keep=("received_at",))
    served = pixel_counts(items.withColumn("month", F.trunc(day, "month")), ["model_name", "month"], F.col("model_name") == scoring.BATCH_MODEL)
    trained = pixel_counts(cat_and_dog_images(spark, tables_dir).where(F.col("split") == splits.TRAIN), [], F.lit(False))
    # Small tables by now; written, so that nothing above is read or decoded twice.
    return drift(written(served, "served-pixels"), written(trained, "trained-pixels"))
