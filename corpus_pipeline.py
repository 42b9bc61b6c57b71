"""Prepare a text corpus for training: filter, remove copies and test items, encode.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, from which it reads labels and benchmarks. ``run``
writes what a stage returns before the next one reads it, so a lost executor
costs no earlier stage. Every stage but the last returns the columns it was
given, whatever they are, with null and empty texts as they were; repeated rows
are judged alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawtrail.llm import decontamination, jobs, sentence_pieces, simhash, toxicity
from pawtrail.llm.components import written
from pawtrail.sources.catalog import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = jobs.toxicity_model(spark, docs, tables_dir)
    return toxicity.score_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity") < jobs.TOXIC_FROM).drop("_toxicity")


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn by importance resampling."""
    drawn = jobs.quality_sample(spark, tables_dir, docs).select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    return sentence_pieces.encode_documents(docs, jobs.vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
