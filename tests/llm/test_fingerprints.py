"""Fingerprints of small made-up texts against their true common shingles."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from pawtrail.llm import fingerprints


def shingles(text: str) -> set[tuple]:
    words = [w for w in re.split(r"[ \t\n\x0b\f\r]+", text.lower()) if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def test_likeness_estimates_common_shingles(spark):
    draw, pairs = random.Random(1), []
    for size in [5, 8, 20, 60, 200, 600, 3000] * 20:
        words = [str(draw.randrange(10 ** 6)) for _ in range(size)]
        cut = draw.randint(0, size)
        pairs.append((" ".join(words), " ".join(words[:cut] + [str(draw.randrange(10 ** 6)) for _ in range(size - cut)])))
    table = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", *(fingerprints.fingerprint(F.col(c)).alias(f"f{c}") for c in "ab"))
    rows = table.withColumn("near", fingerprints.likeness("fa", "fb")).collect()
    errors = np.array([r.near - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b)) for r in rows])
    assert all(re.fullmatch("[0-9a-f]{256}", r.fa) for r in rows)
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_edits_of_odd_rows(spark):
    texts = {9: "One two three four five six seven eight nine ten", 8: "One two three four five six seven eight nine ten", 7: None, 6: "",
             5: " \n ", 4: "🙂é word", 3: "word " * 30_000, 1: "ab", None: "the last one"}
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in [*texts.items(), (9, texts[9])]],
                                  "doc_id long, text string, fingerprint string, n_chars int")
    found = fingerprints.compare_edits(table).collect()
    assert len(found) == 10
    rows, order = {r.doc_id: r for r in found}, list(texts)
    for k, key in enumerate(order):
        text, after = texts[key] or "", texts[order[(k + 1) % len(order)]] or ""
        third = len(text) // 3
        assert rows[key].n_chars == len(text)
        assert rows[key].edited_sha256 == hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).hexdigest()
    assert rows[9].fingerprint == rows[8].fingerprint and rows[9].near_next == 1.0
    assert rows[7].fingerprint == rows[6].fingerprint == rows[5].fingerprint and rows[1].near_edited == 1.0
    assert rows[8].near_next < 0.2 and all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in found)
    assert fingerprints.compare_edits(table.limit(0)).count() == 0
    alone = fingerprints.compare_edits(table.where("doc_id = 8")).first()
    assert alone.near_next == 1.0
