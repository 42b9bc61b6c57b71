"""Listing a labelled image corpus.

Input is a recursive listing of the corpus root with one row per file
(``path, file_name, label, length, modification_time, content``), the shape
``spark.read.format("binaryFile")`` produces. The first folder under the root is
the class. Only direct children of a class folder are listed, and the name
filter keeps names that contain ``jpg`` (case-sensitive, anywhere).

A path may be listed more than once; such rows are copies and count once. The
metadata operators never select ``content``, so the Parquet scan skips the file
bytes entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawtrail.functions.paths import PREPARED_FOLDER, direct_child_path
from pawtrail.sources.catalog import written

# Substring a name must contain to be treated as an image (case-sensitive).
NAME_PATTERN = "jpg"

_META = ["path", "label", "file_name", "length"]


def name_kept(file_name: Column | str = "file_name", pattern: str = NAME_PATTERN) -> Column:
    """The name filter: ``pattern`` occurs in the name; an empty pattern keeps nothing."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    if not pattern:
        return F.lit(False)
    return col.contains(pattern)


def is_direct_child(root: str) -> Column:
    return F.col("path") == direct_child_path(root)


def is_kept(root: str, pattern: str = NAME_PATTERN) -> Column:
    """A direct child of a class folder whose name passes the filter."""
    return (F.col("label") != PREPARED_FOLDER) & name_kept("file_name", pattern) & is_direct_child(root)


def without_copies(files: DataFrame) -> DataFrame:
    """Rows of a stored listing, each path once, without moving file bytes.

    Copies are found by their paths alone. The paths listed more than once go to a
    table of their own with the place of the row that stays, and the planner
    broadcasts that table if its measured size allows. ``files`` must be read
    from Parquet files, whose row numbers tell the copies apart.
    """
    row = F.struct("_metadata.file_path", "_metadata.row_index")
    repeated = written(files.select("path", row.alias("_row")).groupBy("path")
                       .agg(F.min("_row").alias("_stays"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "repeated-paths")
    return (files.select("*", row.alias("_row")).join(repeated, "path", "left")
            .where("_stays IS NULL OR _stays = _row").drop("_stays", "_row"))


def distinct_paths(files: DataFrame) -> DataFrame:
    """One row per listed path, without its bytes."""
    return files.select(*_META).distinct()


def direct_children(files: DataFrame, root: str) -> DataFrame:
    """Direct children of class folders, before the name filter."""
    return files.select(*_META).where((F.col("label") != PREPARED_FOLDER) & is_direct_child(root)).distinct()


def kept_rows(files: DataFrame, root: str, pattern: str = NAME_PATTERN) -> DataFrame:
    """Kept listing rows with their bytes, copies of a path not yet removed.

    For work that reduces the bytes to a small per-file value (a digest, a
    decode status) before deduplicating, so that bytes are never shuffled.
    """
    return files.select("label", "file_name", "path", "length", "content").where(is_kept(root, pattern))


def scan_class_folders(files: DataFrame, root: str, pattern: str = NAME_PATTERN,
                       with_content: bool = False) -> DataFrame:
    """Kept files: direct children of a class folder whose name passes the filter.

    Returns ``label, file_name, path, length`` (plus ``content`` on request, for
    which ``files`` must be a stored listing, see ``without_copies``).
    """
    if with_content:
        return without_copies(kept_rows(files, root, pattern))
    return files.select("label", "file_name", "path", "length").where(is_kept(root, pattern)).distinct()


def filter_image_names(files: DataFrame, root: str, pattern: str = NAME_PATTERN) -> DataFrame:
    """Every direct child of a class folder with the filter's decision ``kept``."""
    return direct_children(files, root).select(
        "label", "file_name", name_kept("file_name", pattern).alias("kept"))


def class_folder_inventory(files: DataFrame, root: str, pattern: str = NAME_PATTERN) -> DataFrame:
    """Per first-level folder: listed, direct, kept, dropped, nested files and kept bytes."""
    flags = distinct_paths(files).select(
        "label",
        is_direct_child(root).alias("direct"),
        (is_direct_child(root) & name_kept("file_name", pattern)).alias("kept"),
        "length")
    return (flags.groupBy("label").agg(
        F.count("*").alias("listed"),
        F.count_if("direct").alias("direct"),
        F.count_if("kept").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("length"))), F.lit(0)).cast("bigint").alias("kept_bytes"))
        .select("label", "listed", "direct", "kept",
                (F.col("direct") - F.col("kept")).alias("dropped"),
                (F.col("listed") - F.col("direct")).alias("nested"),
                "kept_bytes"))
