"""A corpus that lies in storage as image files, one folder for each class.

Names come from the folders themselves, so hidden and empty files, which
Spark's file sources pass over, are listed like all others. Pixels come from
Spark's ``image`` source, which decodes JPEG, PNG and BMP in the JVM whatever the
name says; photos are then turned upright by the orientation in their header.

Both need a root that executors can open as a folder (a shared mount).
"""

from __future__ import annotations

import os
import re
import shutil
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawtrail.functions.image_udfs import upright_column
from pawtrail.functions.paths import PREPARED_FOLDER
from pawtrail.sources.catalog import local_path
from pawtrail.sources.corpus import NAME_PATTERN

LISTING = "path string, file_name string, label string, length long"
# File sources skip names that start like this; copies under a plain name stand in for them.
_HIDDEN = r"^[._]"
_SHOWN = "shown "


def list_class_folders(spark: SparkSession, root: str) -> DataFrame:
    """The files right inside each class folder: ``path, file_name, label, length``.

    One task reads one folder, name by name. ``Preprocessed`` is no class.
    """
    top = local_path(root)
    labels = sorted(entry.name for entry in os.scandir(top) if entry.is_dir() and entry.name != PREPARED_FOLDER)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for label in (name for batch in batches for name in batch.label):
            found = []
            for entry in os.scandir(os.path.join(top, label)):
                if entry.is_file():
                    found.append((entry.path, entry.name, label, entry.stat().st_size))
                if len(found) == 10_000:
                    yield pd.DataFrame(found, columns=["path", "file_name", "label", "length"])
                    found = []
            yield pd.DataFrame(found, columns=["path", "file_name", "label", "length"])

    folders = spark.createDataFrame([(name,) for name in labels], "label string")
    return folders.repartition(max(1, len(labels))).mapInPandas(scan, LISTING)


def _shown_copies(hidden: DataFrame, folder: str) -> None:
    """Copy hidden files to ``folder`` under names that file sources read."""

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, name, label in zip(batch.path, batch.file_name, batch.label):
                os.makedirs(os.path.join(folder, _SHOWN + label), exist_ok=True)
                shutil.copyfile(path, os.path.join(folder, _SHOWN + label, _SHOWN + name))
            yield batch[["path"]]

    hidden.mapInPandas(copy, "path string").count()


def read_images(listing: DataFrame, root: str, scratch: str) -> DataFrame:
    """``label, file_name, height, width, data`` of each decodable file of ``listing``.

    Pixels are B, G, R, upright. ``listing`` must be a written table, as it is read
    three times; ``scratch`` is a new folder for copies of hidden files.
    """
    spark, top, shown = listing.sparkSession, local_path(root), local_path(scratch)
    hidden = F.col("label").rlike(_HIDDEN) | F.col("file_name").rlike(_HIDDEN)
    os.makedirs(shown)
    _shown_copies(listing.where(hidden), shown)
    folders = [os.path.join(top, r.label) for r in listing.where(~hidden).select("label").distinct().collect()]
    folders += [entry.path for entry in os.scandir(shown)]
    if not folders:
        return spark.createDataFrame([], "label string, file_name string, height int, width int, data binary")
    images = (spark.read.format("image").option("dropInvalid", "true").option("pathGlobFilter", f"*{NAME_PATTERN}*")
              .load([re.sub(r"([\\*?\[\]{}])", r"\\\1", f) for f in folders]).select("image.*"))
    # The origin is a URI: a plus stands for itself there, which url_decode would make a space.
    path = F.url_decode(F.replace(F.regexp_replace("origin", "^file:/*", "/"), F.lit("+"), F.lit("%2B")))
    images = images.withColumn("_path", path).withColumn("_upright", upright_column("_path", "height", "width", "nChannels", "data"))
    parts, is_copy = F.split("_path", "/"), F.col("_path").startswith(shown + "/")

    def name(from_end: int):
        found = F.get(parts, F.size(parts) - from_end)
        return F.when(is_copy, F.regexp_replace(found, f"^{_SHOWN}", "")).otherwise(found)

    return images.select(name(2).alias("label"), name(1).alias("file_name"), "_upright.*")
