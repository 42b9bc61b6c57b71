"""Model registry lookups: newest version per name, a pinned version, request routing.

Names match exactly: case and spelling make different models. Versions are
compared as numbers, so 10 is newer than 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_model_version(versions: DataFrame) -> DataFrame:
    """Newest version per name with its artifact location and registration time."""
    newest = F.max_by(F.struct("version", "model_uri", "created_at"), "version")
    return (versions.groupBy("name").agg(newest.alias("_v"))
            .select("name", "_v.version", "_v.model_uri", "_v.created_at"))


def pinned_model_version(versions: DataFrame, name: str, version: int) -> DataFrame:
    """The row of ``name`` at ``version``, or no row."""
    return (versions.where((F.col("name") == name) & (F.col("version") == version))
            .select("name", "version", "model_uri", "created_at").distinct())


def resolve_request_models(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the newest registered version of the model each request names.

    The registry side is one row per model name; AQE broadcasts it when its
    measured size is small and otherwise joins by shuffle.
    """
    latest = latest_model_version(versions).select(
        F.col("name").alias("model_name"), "version", "model_uri")
    return requests.select("request_id", "model_name").join(latest, "model_name", "left").select(
        "request_id", "model_name", "version", "model_uri")
