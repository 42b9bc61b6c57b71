"""Seeded, reproducible per-class splits of kept files.

Exact split: within each class, files are ranked by ``md5('<seed>:' + name)``
and then by name. With ``t = ceil(test*n)`` and ``v = ceil(val*n)`` (double
precision, as Python computes them), ranks ``1..t`` are Test, the next ``v``
Validation and the rest Train. Sizes are exact and membership does not depend
on the root, the row order or the partitioning.

Ranking at scale: a window partitioned by class alone would put a whole class
(possibly a third of the corpus) into one task. Instead files are bucketed by
the leading hex digits of the hash, which preserves hash order. A small table
of per-(class, bucket) counts gives each bucket's offset within its class; the
rank is that offset plus the rank inside the bucket. The count table has at
most ``classes * 16**digits`` rows and joins back without reshuffling files
(AQE broadcasts it when its measured size is small).

Threshold split: ``h = first 8 hex digits / 2^32`` compared with the cumulative
fractions. A file's split never moves as files arrive, so it suits streams;
sizes are only near the fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawtrail.functions.hashing import hash_bucket, hash_fraction, seeded_md5

TRAIN, VALIDATION, TEST = "Train", "Validation", "Test"
DEFAULT_SEED = 7
DEFAULT_TEST = 0.20
DEFAULT_VAL = 0.20
# Hex digits of the hash used as rank buckets (16**3 = 4096 buckets per class).
BUCKET_DIGITS = 3


def class_rank(files: DataFrame, key: str = "file_name", seed: int = DEFAULT_SEED,
               bucket_digits: int = BUCKET_DIGITS) -> DataFrame:
    """Add ``rank`` (1-based, per class, by seeded hash then key) and class size ``n``."""
    hashed = files.withColumn("_h", seeded_md5(key, seed)).withColumn(
        "_b", hash_bucket(F.col("_h"), bucket_digits))
    counts = hashed.groupBy("label", "_b").agg(F.count("*").alias("_c"))
    by_class = Window.partitionBy("label")
    offsets = counts.select(
        "label", "_b",
        (F.sum("_c").over(by_class.orderBy("_b")) - F.col("_c")).alias("_off"),
        F.sum("_c").over(by_class).alias("n"))
    in_bucket = Window.partitionBy("label", "_b").orderBy("_h", key)
    ranked = hashed.withColumn("_r", F.row_number().over(in_bucket))
    return (ranked.join(offsets, ["label", "_b"])
            .withColumn("rank", F.col("_off") + F.col("_r"))
            .drop("_h", "_b", "_r", "_off"))


def _size(fraction: float, n_col: str = "n"):
    return F.ceil(F.lit(float(fraction)) * F.col(n_col).cast("double"))


def class_sizes(files: DataFrame) -> DataFrame:
    """Kept files per class, counted without a per-file shuffle of anything but keys."""
    return files.groupBy("label").agg(F.count("*").alias("n"))


def holdout_split(files: DataFrame, fraction: float = DEFAULT_TEST, seed: int = DEFAULT_SEED,
                  key: str = "file_name") -> DataFrame:
    """``holdout`` is true for ranks ``1..ceil(fraction*n)``; classes with no rest give no rows."""
    ranked = class_rank(files, key, seed)
    size = _size(fraction)
    return (ranked.where(F.col("n") - size >= 1)
            .select("label", key, (F.col("rank") <= size).alias("holdout")))


def assign_splits(files: DataFrame, test: float = DEFAULT_TEST, val: float = DEFAULT_VAL,
                  seed: int = DEFAULT_SEED, key: str = "file_name") -> DataFrame:
    """Disjoint exact split of classes large enough; keeps all input columns plus ``split``."""
    ranked = class_rank(files, key, seed)
    t, v = _size(test), _size(val)
    split = (F.when(F.col("rank") <= t, F.lit(TEST))
             .when(F.col("rank") <= t + v, F.lit(VALIDATION))
             .otherwise(F.lit(TRAIN)))
    return (ranked.where(F.col("n") - t - v >= 1)
            .withColumn("split", split).drop("rank", "n"))


def split_cutoffs(files: DataFrame, test: float = DEFAULT_TEST, val: float = DEFAULT_VAL,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Per class large enough: ``label, test_until, validation_until``, the places where its splits end.

    With them the split of a file follows from its name alone, so file bytes
    needn't be joined to a table of all files.
    """
    ranked = class_rank(files.select("label", "file_name"), seed=seed)
    t, v = _size(test), _size(val)
    place = _split_place(seed)
    return (ranked.where((F.col("n") - t - v >= 1) & F.col("rank").isin(t, t + v, F.col("n")))
            .groupBy("label").agg(F.max(F.when(F.col("rank") <= t, place)).alias("test_until"),
                                  F.max(F.when(F.col("rank") <= t + v, place)).alias("validation_until")))


def _split_place(seed: int) -> Column:
    """Orders names as the exact split ranks them: the digest has a fixed length."""
    return F.concat(seeded_md5("file_name", seed), "file_name")


def split_by_cutoffs(files: DataFrame, cutoffs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` to files of the classes in ``cutoffs`` and drop all others.

    ``cutoffs`` must be a written table: it has a row for each class, and the
    planner broadcasts it if its measured size allows.
    """
    place = _split_place(seed)
    return (files.join(cutoffs, "label")
            .withColumn("split", F.when(place <= F.col("test_until"), TEST)
                        .when(place <= F.col("validation_until"), VALIDATION).otherwise(TRAIN))
            .drop("test_until", "validation_until"))


def train_val_test_split(files: DataFrame, test: float = DEFAULT_TEST, val: float = DEFAULT_VAL,
                         seed: int = DEFAULT_SEED, key: str = "file_name") -> DataFrame:
    return assign_splits(files, test, val, seed, key).select("label", key, "split")


def too_small_classes(files: DataFrame, test: float = DEFAULT_TEST, val: float = DEFAULT_VAL) -> DataFrame:
    """Classes whose Train split would be empty: ``label, n, reason``."""
    sizes = class_sizes(files)
    return (sizes.where(F.col("n") - _size(test) - _size(val) < 1)
            .select("label", "n", F.lit("too_small_to_split").alias("reason")))


def split_counts(files: DataFrame, test: float = DEFAULT_TEST, val: float = DEFAULT_VAL) -> DataFrame:
    """Per class: total kept files and the exact Train / Validation / Test sizes.

    The sizes follow from the class size alone, so no per-file ranking is
    needed; classes too small to split report null sizes.
    """
    sizes = class_sizes(files)
    t, v = _size(test), _size(val)
    ok = F.col("n") - t - v >= 1
    return sizes.select(
        "label", F.col("n").alias("total"),
        F.when(ok, F.col("n") - t - v).alias("train"),
        F.when(ok, v).alias("validation"),
        F.when(ok, t).alias("test"))


def union_splits(files: DataFrame, test: float = DEFAULT_TEST, val: float = DEFAULT_VAL,
                 seed: int = DEFAULT_SEED, key: str = "file_name") -> DataFrame:
    """The literal two-pass split: Test and Validation are both drawn from the whole class.

    Ranks ``1..t`` are tagged Test, ``1..v`` Validation and ranks above ``v``
    Train; the tagged lists are concatenated, so Validation repeats Test.
    """
    ranked = class_rank(files, key, seed)
    t, v = _size(test), _size(val)
    ranked = ranked.where(F.col("n") - v >= 1)
    tags = F.filter(
        F.array(F.when(F.col("rank") <= t, F.lit(TEST)),
                F.when(F.col("rank") <= v, F.lit(VALIDATION)),
                F.when(F.col("rank") > v, F.lit(TRAIN))),
        lambda s: s.isNotNull())
    return ranked.select("label", key, F.explode(tags).alias("split"))


def threshold_split(files: DataFrame, test: float = DEFAULT_TEST, val: float = DEFAULT_VAL,
                    seed: int = DEFAULT_SEED, key: str = "file_name") -> DataFrame:
    """Stable hash-threshold split: keeps all columns, adds ``split`` and ``h``. No shuffle."""
    h = hash_fraction(seeded_md5(key, seed))
    return (files.withColumn("h", h)
            .withColumn("split", F.when(F.col("h") < test, F.lit(TEST))
                        .when(F.col("h") < test + val, F.lit(VALIDATION))
                        .otherwise(F.lit(TRAIN))))
