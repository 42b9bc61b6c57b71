"""Locating input tables and scratch space.

Input tables live in one folder as ``<folder>/<name>.parquet``. Jobs that must
write (prepared datasets, a tracking store, stream sinks and checkpoints) put
their output under the shared folder named by the session's checkpoint
directory, so every executor can reach it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
    Only a local-mode session without one gets a fresh temporary folder, which
    is then registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="pawtrail-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back: its lineage ends
    there, and the planner knows its size."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as ``written`` gives it, for the time of the block; then its folder goes."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(fresh_location(spark, name))
    df.write.parquet(folder.toString())
    try:
        yield spark.read.schema(df.schema).parquet(folder.toString())
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def local_path(uri: str) -> str:
    """File-system path of a ``file:`` URI or an absolute path, for Python writers.

    Raises FileNotFoundError for any other storage, which Python can't open as a file.
    """
    path = uri[len("file:"):] if uri.startswith("file:") else uri
    if not path.startswith("/"):
        raise FileNotFoundError(f"{uri} does not lie in a mounted folder, where Python can open single files")
    return "/" + path.lstrip("/")
