"""Taking delivered photos into the training corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawtrail.functions.image_udfs import readable_column
from pawtrail.plans.corpus_jobs import CORPUS_ROOT
from pawtrail.sources import corpus, image_tree
from pawtrail.sources.catalog import fresh_location, local_path, read_table, written

PHOTO_ROOT = "dbfs:/mnt/prod/images/photos"
# File systems take names of up to 255 bytes.
LONGEST_NAME = 255


@dataclass
class Delivery:
    """What became of each photo, and pictures that lie in several classes with all of these."""

    photos: DataFrame
    conflicts: DataFrame


def decide(photos: DataFrame, held: DataFrame) -> Delivery:
    """Decide on each photo (``label, file_name, digest, readable``) given the corpus's files (``label, file_name, digest``).

    The first that applies: ``rejected`` if unreadable, ``conflict`` if another
    class holds the same bytes, ``duplicate`` if its own class does (of photos alike
    the first name stays), ``renamed`` if its class has the name, else ``added``.
    New names begin with the digest, so they clash with no other and a second
    delivery of the same photos is all duplicates.
    """
    readable = photos.where("readable")
    everywhere = (readable.select("label", "digest", F.col("file_name").alias("photo"))
                  .unionByName(held.select("label", "digest", F.lit(None).cast("string").alias("photo"))))
    pictures = everywhere.groupBy("digest").agg(
        F.min("label").alias("_first_class"), F.max("label").alias("_last_class"), F.min("photo").alias("_first_photo"),
        F.bool_or(F.col("photo").isNull()).alias("_held")).where("_first_photo IS NOT NULL")
    names = held.select("label", "file_name").distinct().withColumn("_taken", F.lit(True))
    judged = readable.join(pictures, "digest").join(names, ["label", "file_name"], "left")
    outcome = (F.when(F.col("_first_class") != F.col("_last_class"), "conflict")
               .when(F.col("_held") | (F.col("file_name") != F.col("_first_photo")), "duplicate")
               .when(F.col("_taken"), "renamed").otherwise("added"))
    longer = F.concat(F.substring("digest", 1, 32), F.lit("-"), F.col("file_name"))
    short = F.concat("digest", F.lit("-jpg."), F.substring_index("file_name", ".", -1))
    new_name = F.when(F.octet_length(longer) <= LONGEST_NAME, longer).otherwise(short)
    decided = judged.withColumn("outcome", outcome).select(
        "label", "file_name", "outcome",
        F.when(F.col("outcome") == "added", F.col("file_name")).when(F.col("outcome") == "renamed", new_name).alias("target_name"))
    rejected = photos.where(~F.col("readable")).select(
        "label", "file_name", F.lit("rejected").alias("outcome"), F.lit(None).cast("string").alias("target_name"))
    contradictory = pictures.where("_first_class != _last_class").select("digest")
    conflicts = everywhere.join(contradictory, "digest", "left_semi").groupBy("digest").agg(
        F.array_sort(F.collect_set("label")).alias("labels"))
    return Delivery(decided.unionByName(rejected), conflicts)


def add_photos(photos: DataFrame, photo_root: str, files: DataFrame, root: str, target: str, out_dir: str) -> Delivery:
    """Copy the new photos of a stored listing into the class folders below ``target``, and report on all.

    Only bytes of photos that are taken are read twice; corpus files are only
    hashed. Copies never carry a name that their class holds, so nothing is overwritten.
    """
    digest = F.sha2("content", 256).alias("digest")
    delivered = written(corpus.kept_rows(photos, photo_root).select("label", "file_name", digest, readable_column(F.col("content")).alias("readable"))
                        .distinct(), "photos")
    held = written(corpus.kept_rows(files, root).select("label", "file_name", digest).distinct(), "held")
    found = decide(delivered, held)
    decisions, conflicts = written(found.photos, "decisions"), found.conflicts
    taken = decisions.where(F.col("target_name").isNotNull()).select("label", "file_name", "target_name")
    copies = (corpus.scan_class_folders(photos, photo_root, with_content=True).join(taken, ["label", "file_name"])
              .select(F.concat_ws("/", "label", "target_name").alias("relative_path"), "content"))
    image_tree.written_files(copies, local_path(target)).write.parquet(f"{out_dir}/copied")
    conflicts.write.parquet(f"{out_dir}/conflicts")
    return Delivery(decisions, photos.sparkSession.read.parquet(f"{out_dir}/conflicts"))


def add_photos_to_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What becomes of each delivered photo; those taken are written to class folders below the checkpoint folder."""
    out = fresh_location(spark, "delivery")
    return add_photos(read_table(spark, tables_dir, "photo_files"), PHOTO_ROOT, read_table(spark, tables_dir, "image_files"), CORPUS_ROOT,
                      f"{out}/corpus", out).photos
