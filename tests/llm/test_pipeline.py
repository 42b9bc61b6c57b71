"""Each stage of the corpus pipeline on a table with odd rows and columns of its own."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from pawtrail.sources.catalog import written


@pytest.fixture(scope="module")
def documents(spark, odd):
    """The odd documents, some again, a made-up copy with a benchmark item, and columns that operators use themselves."""
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    item = spark.read.parquet(os.path.join(odd, "benchmark.parquet")).where("length(text) > 50").first().text
    leak = spark.createDataFrame([(10 ** 9, f"A quiet start. {item} And a quiet end.", "en", "made up", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.unionByName(docs.limit(20)).unionByName(leak.select(*docs.columns))
    return written(docs.selectExpr("*", "doc_id + 0.5D AS score", "'mine' AS label", "text AS fingerprint"), "odd-documents")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_only_take_rows_away(spark, odd, documents, name, stage):
    kept = stage(spark, documents, odd)
    assert kept.columns == documents.columns
    assert kept.exceptAll(documents).count() == 0
    count = kept.count()
    assert documents.count() / 2 < count <= documents.count()
    if name == "decontamination":
        assert kept.where("doc_id = 1000000000").count() == 0
    if name == "near_duplicates":
        assert kept.count() == kept.select("doc_id").distinct().count()
    assert stage(spark, documents.limit(0), odd).count() == 0


def test_the_last_stage_encodes_every_row(spark, odd, documents):
    name, stage = corpus_pipeline.STAGES[-1]
    encoded = stage(spark, documents, odd)
    assert encoded.count() == documents.count() and set(documents.columns) <= set(encoded.columns)
