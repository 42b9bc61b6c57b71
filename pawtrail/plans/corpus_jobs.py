"""Entry points over a folder of input tables: listing and split reports.

Each function takes ``(spark, tables_dir)``, reads ``image_files`` from that
folder and returns a DataFrame. ``CORPUS_ROOT`` is the URI the listing was
taken under; every path in ``image_files`` starts with it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawtrail.functions import paths
from pawtrail.operators import splits
from pawtrail.sources import corpus
from pawtrail.sources.catalog import fresh_location, read_table

log = logging.getLogger(__name__)

CORPUS_ROOT = "dbfs:/mnt/prod/images/pets"


def kept_files(spark: SparkSession, tables_dir: str, with_content: bool = False) -> DataFrame:
    """Kept corpus files (class-folder children whose name contains jpg), one row per path."""
    return corpus.scan_class_folders(read_table(spark, tables_dir, "image_files"), CORPUS_ROOT,
                                     with_content=with_content)


def scan_class_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing of every class folder: label, file name and path of each kept file, without reading bytes."""
    return kept_files(spark, tables_dir)


def filter_image_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every direct child of a class folder with whether the name filter keeps it."""
    return corpus.filter_image_names(read_table(spark, tables_dir, "image_files"), CORPUS_ROOT)


def class_folder_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-level corpus folder: files, direct children, kept and dropped names, deeper files, kept bytes."""
    return corpus.class_folder_inventory(read_table(spark, tables_dir, "image_files"), CORPUS_ROOT)


def resolve_source_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept file with the local mount path the decoder opens (storage scheme replaced by the mount)."""
    return kept_files(spark, tables_dir).select(
        "label", "file_name", "path", paths.source_path(CORPUS_ROOT).alias("source_path"))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded holdout of ceil(fraction x class size) files per class; the rest are kept."""
    return splits.holdout_split(kept_files(spark, tables_dir).select("label", "file_name"))


def train_val_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept file of a splittable class in exactly one of Train, Validation and Test, with exact seeded sizes.

    Classes too small to split are reported in a folder of their own below the
    checkpoint folder, whose path is logged.
    """
    report = fresh_location(spark, "too-small-classes")
    too_small_classes(spark, tables_dir).write.parquet(report)
    log.info("classes too small to split: %s", report)
    return splits.train_val_test_split(kept_files(spark, tables_dir).select("label", "file_name"))


def too_small_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes too small to leave any file in Train, with their size; they are reported, not split."""
    return splits.too_small_classes(kept_files(spark, tables_dir).select("label", "file_name"))


def output_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each split file is written: <mount>/Preprocessed/<split>/<label>/<file_name>."""
    split = splits.train_val_test_split(kept_files(spark, tables_dir).select("label", "file_name"))
    return split.select("label", "file_name", "split",
                        paths.output_path(paths.mount_root(CORPUS_ROOT)).alias("output_path"))


def union_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-pass split: Test and Validation both drawn from the whole class with one seed."""
    return splits.union_splits(kept_files(spark, tables_dir).select("label", "file_name"))


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation report: per class, kept files and how many land in Train, Validation and Test."""
    return splits.split_counts(kept_files(spark, tables_dir).select("label", "file_name"))


def threshold_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept file split by a stable hash threshold, so its split never moves as files arrive."""
    return splits.threshold_split(kept_files(spark, tables_dir).select("label", "file_name")).select(
        "label", "file_name", "split", "h")


def cross_class_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names kept in two or more classes, with the sorted labels holding them.

    A kept file is unique per (label, file_name), so the row count per name is
    its class count and the list has no repeats; its size is bounded by the
    number of classes, however often the name occurs.
    """
    kept = kept_files(spark, tables_dir).select("file_name", "label")
    return (kept.groupBy("file_name")
            .agg(F.count("*").cast("int").alias("n_classes"),
                 F.array_sort(F.collect_list("label")).alias("labels"))
            .where(F.col("n_classes") >= 2))


# log2 of the theta sketch's nominal entries: exact up to 16,384 distinct names
# per class, relative standard error about 0.8% beyond.
THETA_LG_ENTRIES = 14


def approx_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct kept names per class from a theta sketch.

    Each task keeps one bounded sketch per class and sketches merge in the
    final aggregation, so no class's names are ever gathered in one place.
    A theta sketch counts exactly until it holds its nominal entries, so small
    classes are exact; repeated rows and names hash alike and never inflate it,
    so copies need not be removed first.
    """
    kept = corpus.kept_rows(read_table(spark, tables_dir, "image_files"), CORPUS_ROOT)
    return (kept.groupBy("label")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("file_name", THETA_LG_ENTRIES))
                 .cast("double").alias("approx_files")))


# DuckDB SQL stating the same results over the input tables, used as test
# oracles. Kept files: direct children of class folders passing the name filter.
KEPT_FILES_SQL = """
SELECT DISTINCT label, file_name, path, length FROM image_files
WHERE label <> 'Preprocessed' AND strpos(file_name, 'jpg') > 0
  AND path = 'dbfs:/mnt/prod/images/pets/' || label || '/' || file_name
"""

SCAN_CLASS_FOLDERS_SQL = KEPT_FILES_SQL

FILTER_IMAGE_NAMES_SQL = """
SELECT DISTINCT label, file_name, strpos(file_name, 'jpg') > 0 AS kept FROM image_files
WHERE label <> 'Preprocessed' AND path = 'dbfs:/mnt/prod/images/pets/' || label || '/' || file_name
"""

CLASS_FOLDER_INVENTORY_SQL = """
WITH p AS (SELECT DISTINCT path, label, file_name, length FROM image_files),
f AS (SELECT label, length, path = 'dbfs:/mnt/prod/images/pets/' || label || '/' || file_name AS direct,
             path = 'dbfs:/mnt/prod/images/pets/' || label || '/' || file_name
             AND strpos(file_name, 'jpg') > 0 AS kept FROM p)
SELECT label, count(*) AS listed, count(*) FILTER (WHERE direct) AS direct,
       count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE direct AND NOT kept) AS dropped,
       count(*) FILTER (WHERE NOT direct) AS nested,
       coalesce(sum(length) FILTER (WHERE kept), 0)::BIGINT AS kept_bytes
FROM f GROUP BY label
"""

RESOLVE_SOURCE_PATH_SQL = f"""
SELECT label, file_name, path, '/dbfs/mnt/prod/images/pets/' || label || '/' || file_name AS source_path
FROM ({KEPT_FILES_SQL})
"""

_RANKED_SQL = f"""
SELECT label, file_name,
       row_number() OVER (PARTITION BY label ORDER BY md5('7:' || file_name), file_name) AS r,
       count(*) OVER (PARTITION BY label) AS n,
       ceil(0.2::DOUBLE * count(*) OVER (PARTITION BY label)) AS t
FROM ({KEPT_FILES_SQL})
"""

TRAIN_VAL_TEST_SPLIT_SQL = f"""
SELECT label, file_name,
       CASE WHEN r <= t THEN 'Test' WHEN r <= 2 * t THEN 'Validation' ELSE 'Train' END AS split
FROM ({_RANKED_SQL}) WHERE n - 2 * t >= 1
"""

OUTPUT_PATH_SQL = f"""
SELECT label, file_name, split,
       '/dbfs/mnt/prod/images/pets/Preprocessed/' || split || '/' || label || '/' || file_name AS output_path
FROM ({TRAIN_VAL_TEST_SPLIT_SQL})
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT label, file_name, r <= t AS holdout FROM ({_RANKED_SQL}) WHERE n - t >= 1
"""

UNION_SPLITS_SQL = f"""
SELECT label, file_name, 'Test' AS split FROM ({_RANKED_SQL}) WHERE n - t >= 1 AND r <= t
UNION ALL
SELECT label, file_name, 'Validation' FROM ({_RANKED_SQL}) WHERE n - t >= 1 AND r <= t
UNION ALL
SELECT label, file_name, 'Train' FROM ({_RANKED_SQL}) WHERE n - t >= 1 AND r > t
"""

SPLIT_COUNTS_SQL = f"""
WITH c AS (SELECT label, count(*) AS n, ceil(0.2::DOUBLE * count(*))::BIGINT AS t
           FROM ({KEPT_FILES_SQL}) GROUP BY label)
SELECT label, n AS total,
       CASE WHEN n - 2 * t >= 1 THEN n - 2 * t END AS train,
       CASE WHEN n - 2 * t >= 1 THEN t END AS validation,
       CASE WHEN n - 2 * t >= 1 THEN t END AS test
FROM c
"""

THRESHOLD_SPLIT_SQL = f"""
WITH h AS (SELECT label, file_name,
                  ('0x' || substr(md5('7:' || file_name), 1, 8))::BIGINT / 4294967296.0::DOUBLE AS h
           FROM ({KEPT_FILES_SQL}))
SELECT label, file_name,
       CASE WHEN h < 0.2 THEN 'Test' WHEN h < 0.4 THEN 'Validation' ELSE 'Train' END AS split, h
FROM h
"""

CROSS_CLASS_NAME_COLLISIONS_SQL = f"""
SELECT file_name, count(*)::INTEGER AS n_classes, list_sort(list(label)) AS labels
FROM ({KEPT_FILES_SQL}) GROUP BY file_name HAVING count(*) >= 2
"""


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: kept files, share of all kept files, and size relative to the largest class.

    Read before training to choose class weights or resampling. The per-class
    counts are a partial aggregate; the totals come from a window over that
    one-row-per-class table, never over files.
    """
    counts = kept_files(spark, tables_dir).groupBy("label").agg(F.count("*").alias("kept"))
    everything = Window.partitionBy()
    return counts.select(
        "label", "kept",
        (F.col("kept") / F.sum("kept").over(everything)).alias("share"),
        (F.col("kept") / F.max("kept").over(everything)).alias("relative_to_largest"))


CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT label, count(*) AS kept FROM ({KEPT_FILES_SQL}) GROUP BY label)
SELECT label, kept, kept / sum(kept) OVER () AS share, kept / max(kept) OVER () AS relative_to_largest FROM c
"""
