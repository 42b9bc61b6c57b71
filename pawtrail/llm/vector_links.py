"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction made of one code vector for each block of dimensions of
a random rotation, so a small code spans very many directions. A vector passes
all filters whose direction it exceeds a threshold with; they are decoded block
by block, dropping choices that can't reach it any more. Vectors that share a
filter meet in its list and are compared exactly. A pair counts only in the
first filter that both pass, so links can be counted without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.components import components, split_lists, written

BLOCKS = 3
LEAST_CODE = 32
# Filters that a random vector should pass, whatever their number.
PASSED = 7.6
LEAST_FILTERS = 12
# Vectors in the list of a filter, on average.
LIST_LENGTH = 64
LIST_BLOCK = 1_000


def code_size(rows: int) -> int:
    """Vectors in each block's code, so that lists keep their length however many rows there are:
    the number of filters is this to the power of the number of blocks."""
    return max(LEAST_CODE, math.ceil((rows * LEAST_FILTERS / LIST_LENGTH) ** (1 / BLOCKS)))


@lru_cache(maxsize=8)
def codes(dimensions: int, size: int, seed: int = 7) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation, and for each block of its dimensions a code of unit vectors."""
    random = np.random.default_rng([seed, dimensions])
    rotation, _ = np.linalg.qr(random.standard_normal((dimensions, dimensions)))
    blocks = []
    for part in np.array_split(np.arange(dimensions), min(BLOCKS, dimensions)):
        code = random.standard_normal((size, len(part)))
        blocks.append(code / np.linalg.norm(code, axis=1, keepdims=True))
    return rotation, blocks


def filters_of(vectors: np.ndarray, code: int = LEAST_CODE) -> list[np.ndarray]:
    """For each unit vector, sorted numbers of all filters whose direction it exceeds
    the threshold with, and of the next best ones if those are fewer than LEAST_FILTERS."""
    size, dimensions = vectors.shape
    rotation, blocks = codes(dimensions, code)
    rotated = vectors @ rotation
    parts = np.split(rotated, np.cumsum([b.shape[1] for b in blocks])[:-1], axis=1)
    scores = [part @ block.T for part, block in zip(parts, blocks)]
    # A random vector's product with a direction is nearly normal.
    threshold = -NormalDist().inv_cdf(PASSED / code ** BLOCKS) * np.sqrt(len(blocks) / dimensions)
    found = []
    for k in range(size):
        own = [s[k] for s in scores]
        # What the blocks not yet decoded can add at most.
        rest = np.cumsum([s.max() for s in own][::-1])[::-1]
        need = 0.9 * threshold
        while True:
            numbers, sums = np.zeros(1, np.int64), np.zeros(1)
            for depth, score in enumerate(own):
                sums = (sums[:, None] + score).ravel()
                numbers = (numbers[:, None] * code + np.arange(code)).ravel()
                ahead = rest[depth + 1] if depth + 1 < len(own) else 0.0
                open_ = sums + ahead >= need
                sums, numbers = sums[open_], numbers[open_]
            if len(numbers) >= min(LEAST_FILTERS, code ** len(own)):
                break
            need -= 0.15 * threshold
        passed = max(int((sums >= threshold).sum()), LEAST_FILTERS)
        found.append(np.sort(numbers[np.argsort(-sums, kind="stable")[:passed]]))
    return found


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, first by their largest component
    so that squares neither overflow nor vanish."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare_list(number: int, rows: list[dict], least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For the members of one filter's list: how many vectors each links with that it did
    not meet in an earlier filter, and links that connect the list as fully as all do."""
    vectors = unit(np.array([r["embedding"] for r in rows]))
    nodes = [r["node"] for r in rows]
    side = np.array([r["_side"] for r in rows])
    home = np.array([r["_home"] for r in rows])
    seen: dict[int, int] = {}
    passed = [(k, seen.setdefault(f, len(seen))) for k, r in enumerate(rows) for f in r["filters"] if f < number]
    earlier = np.zeros((len(rows), len(seen)), np.float32)
    if passed:
        earlier[tuple(np.array(passed).T)] = 1
    near = (vectors @ vectors.T >= least) & (earlier @ earlier.T == 0)
    # Blocks of a long list meet in several lists; pairs inside a block count in its home.
    near &= (side[:, None] != side) | home
    np.fill_diagonal(near, False)
    links, open_ = [], near.any(axis=1)
    while open_.any():
        queue = [int(np.argmax(open_))]
        open_[queue[0]] = False
        while queue:
            at = queue.pop()
            new = np.flatnonzero(near[at] & open_).tolist()
            open_[new] = False
            queue += new
            links += [(nodes[at], nodes[n]) for n in new]
    return near @ np.array([r["copies"] for r in rows], float), links


def link_vectors(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", embedding: str = "embedding",
                 label: str = "label") -> DataFrame:
    """``key, n_links, component_id, kept`` per row of ``vectors``.

    Rows link if their labels are equal and not null and the cosine of their
    vectors is at least ``least``. ``n_links`` counts the rows linked directly,
    ``component_id`` is the smallest key that can be reached over links, and
    ``kept`` marks its row. Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing, nor do vectors of different
    lengths. Repeated rows are returned each and count as links of each other;
    other columns are left out. Every pair reported is checked exactly; a pair
    is missed only if both vectors pass no common filter (at a cosine of 0.98,
    one in 200 for a million rows and one in 100 for 300 million).
    """
    rows = vectors.select(F.col(key).alias("_key"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = F.coalesce(usable, F.lit(False))
    # Equal vectors under one label are one node; its copies are counted before any shuffle.
    nodes = rows.where(usable).groupBy("label", "embedding").agg(
        F.min("_key").cast("long").alias("node"), F.count("*").alias("copies"))

    code = code_size(rows.count())
    number = np.int32 if code ** BLOCKS <= 2 ** 31 else np.int64

    @F.pandas_udf("array<int>" if number is np.int32 else "array<long>")
    def filters(batch: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(batch), dtype=object)
        lengths = batch.map(len)
        for length in lengths.unique():
            own = np.flatnonzero(lengths == length)
            for k, f in zip(own, filters_of(unit(np.stack(batch.iloc[own].to_list())), code)):
                found.iat[k] = f.astype(number)
        return found

    nodes = written(nodes.withColumn("filters", filters("embedding")), "vectors")
    postings = nodes.withColumns({"number": F.explode("filters"), "length": F.size("embedding")})
    keys = ["label", "length", "number"]
    lists = (split_lists(postings, keys, "node", LIST_BLOCK).groupBy(*keys, "_low", "_high")
             .agg(F.collect_list(F.struct("node", "copies", "embedding", "filters", "_side", "_home")).alias("members")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, members in zip(batch["number"], batch["members"]):
                counts, links = compare_list(number, members, least)
                ids = [m["node"] for m in members]
                found = [(a, b, 0) for a, b in links] + [(n, n, int(c)) for n, c in zip(ids, counts) if c]
                if found:
                    yield pd.DataFrame(found, columns=["a", "b", "n"])

    found = written(lists.select("number", "members").mapInPandas(compare, "a long, b long, n long"), "links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = components(found.where("n = 0").select("a", "b"))
    judged = (nodes.join(counts, "node", "left").join(groups, "node", "left")
              .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    linked = rows.where(usable).join(judged, ["label", "embedding"]).select("_key", "n_links", "component_id")
    alone = rows.where(~usable).select("_key", F.lit(0).cast("long").alias("n_links"),
                                       F.col("_key").cast("long").alias("component_id"))
    return linked.unionAll(alone).select(
        F.col("_key").alias(key), "n_links", "component_id", (F.col("_key") == F.col("component_id")).alias("kept"))
