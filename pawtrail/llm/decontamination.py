"""Benchmark decontamination: rare n-gram seeds, then local alignment.

Word n-grams of the test items that chance would hardly repeat are seeds. Some
skip a word, so that regular edits leave seeds to find, and items of a few words
have seeds of fewer words. Their hashes fill a bitmap of fixed size, with which
one pass over the corpus picks out passages around possible hits. Seeds join those
passages to test items, and Smith-Waterman alignment of the words scores each
pair, so that edited and paraphrased copies count while a shared phrase does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.components import written

# Places of the words that make up a seed, for items of at most so many words.
SHAPES = {1: [(0,)], 6: [(0, 1), (0, 2)], math.inf: [(0, 1, 2), (0, 1, 3, 4)]}
BITMAP_BITS = 24
# Natural logarithm of how unlikely a seed's words are together.
LEAST_SURPRISE = 15.0
SEEDS_IF_COMMON = 8
GAP = 0.5
MISMATCH = 0.5
LONGEST_PASSAGE = 4096
# Any odd number has an inverse modulo 2^64, which lets words be hashed from prefix sums.
BASE = 0x9E3779B97F4A7C15
# Lower case for ASCII letters; bytes that are neither letters, digits nor parts of longer characters separate words.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def powers(base: int, size: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    result = np.ones(1, np.uint64)
    while len(result) < size:
        result = np.concatenate([result, result * np.uint64(pow(base, len(result), 1 << 64))])
    return result[:size]


UP, DOWN = powers(BASE, 256), powers(pow(BASE, -1, 1 << 64), 256)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a whole text, without a loop over words."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    inside = np.r_[False, IN_WORD[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Powers repeat every 256 bytes of a word; each byte is weighed by its place in its word.
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    weighed = (data.astype(np.uint64) + np.uint64(1)) * UP[place & 255]
    weighed[~inside[1:-1]] = 0
    sums = np.r_[np.uint64(0), np.cumsum(weighed, dtype=np.uint64)]
    hashes = sums[ends] - sums[starts]
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(BASE)


def shapes_for(words: int) -> list[tuple[int, ...]]:
    """Shapes of the seeds of an item, without those longer than the item."""
    return [shape for shape in next(own for most, own in SHAPES.items() if words <= most) if shape[-1] < words]


def gram_hashes(words: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """A hash of the words at the places of ``shape`` from each word on."""
    grams = np.zeros(max(0, len(words) - shape[-1]), np.uint64)
    for k in shape:
        grams = (grams ^ words[k:k + len(grams)]) * np.uint64(BASE | 1)
        grams ^= grams >> np.uint64(29)
    return grams


def bits(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score over words, as a share of the item's length."""
    gaps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, -MISMATCH), row[1:] - GAP)
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + gaps) - gaps  # gaps along the passage
        best = max(best, float(row.max()))
    return best / len(item)


def seed_table(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """``item, words, seeds``: hashes of an item's words and of its rare n-grams."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text IS NOT NULL")

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([word_hashes(t).view(np.int64) for t in texts], dtype=object)

    items = written(items.select("item", hashed("text").alias("words")).where("size(words) > 0"), "items")
    counts = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    known = (items.select("item", "words", F.posexplode("words").alias("at", "word")).join(counts, "word")
             .groupBy("item", "words").agg(F.array_sort(F.collect_list(F.struct("at", "n"))).alias("n")))

    @F.pandas_udf("array<long>")
    def rare(words: pd.Series, counts: pd.Series) -> pd.Series:
        found = []
        for own, n in zip(words, counts):
            words, known, seeds = np.asarray(own).view(np.uint64), math.log(total) - np.log(np.asarray(n, float)), []
            for shape in shapes_for(len(words)):
                grams = gram_hashes(words, shape)
                surprise = sum(known[k:k + len(grams)] for k in shape)
                chosen = surprise >= LEAST_SURPRISE
                if chosen.sum() < SEEDS_IF_COMMON:
                    chosen = np.argsort(-surprise, kind="stable")[:SEEDS_IF_COMMON]
                seeds.append(grams[chosen])
            found.append(np.unique(np.concatenate(seeds)).view(np.int64))
        return pd.Series(found, dtype=object)

    return written(known.select("item", "words", rare("words", "n.n").alias("seeds")), "seeds")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id", item: str = "item_id",
               text: str = "text") -> DataFrame:
    """``key, item, score`` for documents that hold a test item, exactly or edited.

    ``score`` is the best alignment of the item's words in any passage of the
    document (a match adds 1, a mismatch or gap costs a half), divided by the
    item's length; pairs from ``least`` on are returned once each. Of an item of two
    words both must stand there, at most one apart. Null and
    empty texts match nothing, repeated rows match alike and give one pair, and
    other columns are ignored. Case and punctuation do not count.
    """
    seeds = seed_table(benchmark, item, text)
    lengths = [r.n for r in seeds.select(F.size("words").alias("n")).distinct().collect()]
    reach, shapes = max(lengths, default=1), sorted({shape for n in lengths for shape in shapes_for(n)}) or [(0,)]
    # The bitmap has a fixed size whatever the number of seeds.
    marks = np.zeros(1 << BITMAP_BITS, bool)
    used = seeds.select(F.explode("seeds").alias("seed")).select(
        F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("bit")).distinct()
    marks[[r.bit for r in used.toLocalIterator()]] = True
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(marks).tobytes())

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.unpackbits(np.frombuffer(packed.value, np.uint8)).view(bool)
        for batch in batches:
            found = []
            for doc, whole in zip(batch["key"], batch["text"]):
                words = word_hashes(whole)
                hits = []
                for shape in shapes:
                    own = gram_hashes(words, shape)
                    at = np.flatnonzero(marked[bits(own)])
                    hits.append((at, own[at]))
                at, grams = map(np.concatenate, zip(*hits))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, grams = at[order], grams[order]
                # Hits that one item could span, with slack for insertions, share a passage.
                for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * reach) + 1):
                    for k in range(int(at[own[0]]), int(at[own[-1]]) + 1, LONGEST_PASSAGE):
                        part = own[(at[own] >= k) & (at[own] < k + LONGEST_PASSAGE)]
                        if len(part):
                            first, last = max(0, int(at[part[0]]) - 2 * reach), int(at[part[-1]]) + 2 * reach + 5
                            found.append((doc, words[first:last].view(np.int64), np.unique(grams[part]).view(np.int64)))
            yield pd.DataFrame(found, columns=["key", "passage", "grams"])

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("text != ''")
    near = written(texts.mapInPandas(passages, "key long, passage array<long>, grams array<long>")
                   .withColumn("number", F.monotonically_increasing_id()), "passages")
    pairs = (near.select("number", F.explode("grams").alias("seed"))
             .join(seeds.select("item", F.explode("seeds").alias("seed")), "seed").select("number", "item").distinct())

    @F.pandas_udf("double")
    def score(items: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([align(np.asarray(i), np.asarray(p)) for i, p in zip(items, found)], dtype="float64")

    return (near.select("number", "key", "passage").join(pairs, "number").join(seeds.select("item", "words"), "item")
            .select("key", "item", score("words", "passage").alias("score")).where(F.col("score") >= least)
            .groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(F.max("score").alias("score")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id", item: str = "item_id",
                 text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns as they were."""
    leaks = find_leaks(docs, benchmark, least, key, item, text).select(key).distinct()
    return docs.join(written(leaks, "leaks"), key, "left_anti")
