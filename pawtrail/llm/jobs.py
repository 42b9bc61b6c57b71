"""Corpus jobs over the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``.

Each takes the session and the folder of the tables. Vocabulary files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawtrail.llm import (centroids, decontamination, fingerprints, importance, language_id, merkle, resharding, sentence_pieces,
                          simhash, token_counts, toxicity, url_filter, vector_links)
from pawtrail.sources.catalog import read_table, table_path

URL_BLOCKS = ("net/", "example.com/de/")
URL_ALLOWS = ("example.net/en/", "org/fr/")
TOXIC_FROM = 0.3
FIT_ROWS = 4_000
LANGUAGE_ROWS = 4_000
SHARDS = 40


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of pieces and digests of its ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentence_pieces.digest_round_trips(docs, vocabulary("piece_bpe_32k.model")).drop("text")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its bytes, its tokens and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).drop("text")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, whether its url may be crawled and which rule said so."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_BLOCKS, URL_ALLOWS).drop("url")


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str, usable: str = "true") -> toxicity.ToxicityModel:
    """Fit on a sample of about FIT_ROWS labelled documents that pass ``usable``."""
    labels = read_table(spark, tables_dir, "labels")
    sample = toxicity.labelled_sample(docs, labels, "toxic", FIT_ROWS, usable=usable).collect()
    return toxicity.train_toxicity([r.text for r in sample], [r.label for r in sample])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its toxicity; a quarter of the documents, by key, is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    fold = "crc32(cast(doc_id as string)) % 4"
    model = toxicity_model(spark, docs, tables_dir, f"{fold} != 2")
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", F.expr(f"{fold} = 2").alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash over four-word shingles and its group at up to four differing bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, how many others of its label are nearly equal, and its group."""
    return vector_links.link_vectors(read_table(spark, tables_dir, "embeddings"), least=0.98)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its language; a third of the documents, by key, is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    sample = language_id.labelled_excerpts(docs.where(~held_out), "lang", LANGUAGE_ROWS).collect()
    model = language_id.train_language_model([r.text for r in sample], [r.label for r in sample])
    return (language_id.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place when the table's files become 40 shards of near equal bytes."""
    placed = resharding.reshard(spark, table_path(tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", resharding.row_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the item and the score."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_sample(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """The documents that importance resampling draws towards those labelled good."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    labels = read_table(spark, tables_dir, "labels")
    sample = toxicity.labelled_sample(docs, labels, "quality", FIT_ROWS).collect()
    model = importance.train_quality(importance.raw_counts(docs), [r.text for r in sample], [r.label for r in sample])
    return importance.resample(docs, model)


def fingerprint_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and how near those of an edited and of an unrelated text come to it."""
    return fingerprints.compare_edits(read_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf and proof in the tree over all sources, and whether the version that
    lost its line breaks, which half of the documents by key have, still verifies."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    digest = merkle.row_digest(*fields, F.col("text"))
    without_breaks = merkle.row_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))
    changed = F.when(F.expr("crc32(cast(doc_id as string)) % 2 = 0"), without_breaks).otherwise(digest)
    return merkle.verify_versions(docs, "source", "doc_id", digest, changed)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, its cluster among 40, and how tight that cluster is."""
    return centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"), size=64, clusters=40, rounds=5, seed=2)
