"""Quality selection by importance resampling.

Texts are bags of hashed byte n-grams. One generative model is counted over
texts of known quality, another over the whole raw corpus; a document's weight is
how much likelier the first makes a typical passage of it. Gumbel noise on the
logarithm of the weights turns taking the largest keys into sampling without
replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.components import written

GRAM = 4
BUCKETS = 1 << 14
# After the n-grams: words that repeat the word before them, and words that don't.
FEATURES = BUCKETS + 2
# Longer texts count as much as a passage of so many n-grams, so that length is no merit.
PASSAGE = 400
SMOOTHING = 0.5
DIGIT = 12


@dataclass(frozen=True)
class QualityModel:
    """Logarithm of target to raw probability for each feature, and the weight of doubt."""

    ratios: np.ndarray
    cutoff: float


def features(text: str) -> np.ndarray:
    """Feature numbers of a whole text: its n-grams, then one for each pair of neighbouring words."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    size = max(len(data) - GRAM + 1, 0)
    grams = np.zeros(size, np.uint32)
    for k in range(GRAM):
        grams = grams << 8 | data[k:k + size]
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    words = text.split()
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return np.concatenate([grams.astype(np.int64), np.repeat([BUCKETS, BUCKETS + 1], [repeats, max(len(words) - 1 - repeats, 0)])])


def count_features(texts: list[str]) -> np.ndarray:
    total = np.zeros(FEATURES, np.int64)
    for text in texts:
        total += np.bincount(features(text), minlength=FEATURES)
    return total


def probabilities(counts: np.ndarray) -> np.ndarray:
    """Smoothed; n-grams and word pairs each sum to 1."""
    counts = counts + SMOOTHING
    return np.concatenate([part / part.sum() for part in np.split(counts, [BUCKETS])])


def log_weight(ratios: np.ndarray, text: str | None) -> float:
    found = features(text or "")
    return float(ratios[found].sum() * min(1.0, PASSAGE / len(found))) if len(found) else 0.0


def raw_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Feature counts over all documents; each task sends one row for each feature it met."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            total += count_features(batch["text"].tolist())
        met = np.flatnonzero(total)
        yield pd.DataFrame({"feature": met, "n": total[met]})

    rows = (docs.select(F.col(text).alias("text")).where("text != ''").mapInPandas(count, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(FEATURES, np.int64)
    total[rows["feature"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def train_quality(raw: np.ndarray, texts: list[str], good: list[int], caution: float = 5.0) -> QualityModel:
    """Both models and the weight below which a labelled text is better left out, when
    leaving out a good text costs ``caution`` times what keeping a bad one does."""
    target = count_features([t for t, y in zip(texts, good) if y])
    ratios = np.log(probabilities(target)) - np.log(probabilities(raw))
    if not target.any():
        return QualityModel(np.zeros(FEATURES), -np.inf)
    weights = np.array([log_weight(ratios, t) for t in texts])
    order = np.argsort(weights)
    good_below = np.r_[0, np.cumsum(np.array(good)[order])]
    bad_below = np.arange(len(texts) + 1) - good_below
    best = int(np.argmax(bad_below - caution * good_below))
    if not best:
        return QualityModel(ratios, -np.inf)
    above = weights[order[best]] if best < len(texts) else weights[order[-1]] + 1
    return QualityModel(ratios, float((weights[order[best - 1]] + above) / 2))


def top_keys(keyed: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows with the largest ``rank`` (a distinct long from 0 on), without a
    global sort: digit by digit, counts by digit show where the last row taken lies."""
    low, shift = 0, 63 - 63 % DIGIT
    left = count
    while left > 0 and shift >= 0:
        part = keyed.where(F.shiftright("rank", shift + DIGIT) == (low >> (shift + DIGIT))) if shift + DIGIT < 63 else keyed
        digits = part.groupBy(F.shiftright("rank", shift).alias("d")).agg(F.count("*").alias("n")).collect()
        for row in sorted(digits, key=lambda r: -r.d):
            if row.n >= left:
                low = row.d << shift
                break
            left -= row.n
        else:
            return keyed  # fewer rows than asked for
        if row.n == left:
            break
        shift -= DIGIT
    return keyed.where(F.col("rank") >= low) if count > 0 else keyed.limit(0)


def resample(docs: DataFrame, model: QualityModel, count: int | None = None, seed: int = 7, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``key, log_weight, sample_key`` of the documents drawn, in proportion to their weights.

    ``count`` documents are drawn without replacement; by default as many as
    have a weight above the model's cutoff. Noise comes from a hash of the key,
    so a repeated run draws the same documents. Null and empty texts have
    weight 1. Rows that repeat a key and text share their noise and are drawn
    together, even past ``count``. Other columns are left out.
    """
    ratios = model.ratios

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([log_weight(ratios, t) for t in texts], dtype="float64")

    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    weighed = docs.select(key, weigh(text).alias("log_weight")).withColumn(
        "sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    # Keys in steps of 2^-20 and then a hash, as one long that sorts alike.
    step = F.greatest(F.lit(-(1 << 18)), F.least(F.col("sample_key"), F.lit((1 << 18) - 1))) + (1 << 18)
    rank = F.shiftleft(F.floor(step * (1 << 20)).cast("long"), 23) + F.pmod(F.xxhash64(key, F.lit(seed + 1)), F.lit(1 << 23))
    ranked = written(weighed.withColumn("rank", rank), "weights")
    if count is None:
        count = ranked.where(F.col("log_weight") > model.cutoff).count()
    return top_keys(ranked, count).drop("rank")
