"""SimHash near-duplicates through an inverted index over fingerprint bytes.

Two 64-bit fingerprints with at most ``k`` differing bits agree in at least
``8 - k`` of their eight bytes. The index therefore holds each distinct
fingerprint under the values of its bytes at several triples of positions; the
triples are chosen so that any ``8 - k`` positions contain one. Within a posting
list the bytes that a pair shares are tallied, pairs that reach the guaranteed
minimum are kept, and their differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.components import components, split_lists, written

SEED = 42
BLOCK = 2_000
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Each bit is set if it is set in over half of the XXH64 hashes of the shingles.

    Words are runs without ASCII white space, A to Z in lower case; a shingle is
    ``shingle`` words joined by spaces, repeats included. A text of fewer words
    is one shingle, one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED)
                  for a, b in zip(starts[k:k + SHINGLES_AT_ONCE], ends[k:k + SHINGLES_AT_ONCE])]
        set_bits += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes())


def add_fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("simhash", simhash(F.col(text)))


def position_triples(matches: int) -> list[tuple[int, ...]]:
    """Triples of the eight byte positions, so chosen that any ``matches`` positions hold one."""
    open_sets = {frozenset(c) for c in combinations(range(8), matches)}
    chosen = []
    while open_sets:
        best = max(combinations(range(8), min(3, matches)), key=lambda t: sum(s.issuperset(t) for s in open_sets))
        chosen.append(best)
        open_sets = {s for s in open_sets if not s.issuperset(best)}
    return chosen


def index_key(number: int, positions: tuple[int, ...]) -> Column:
    mask = sum(255 << 8 * p for p in positions)
    mask -= (mask >> 63) << 64
    return F.struct(F.lit(number).alias("place"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("bytes"))


def close_pairs(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect a posting list as fully as all its close pairs would.

    A search from each fingerprint compares it with those not reached yet, so a
    list of ``n`` copies gives ``n - 1`` links instead of all pairs.
    """
    links = []
    while len(nodes):
        queue, prints, nodes = [(prints[0], nodes[0])], prints[1:], nodes[1:]
        while queue and len(nodes):
            own, node = queue.pop()
            differing = prints ^ own
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = np.flatnonzero(shared >= 8 - max_bits)
            near = near[np.bitwise_count(differing[near]) <= max_bits]
            if len(near):
                queue += zip(prints[near], nodes[near])
                links += [(int(node), int(n)) for n in nodes[near]]
                rest = np.ones(len(nodes), bool)
                rest[near] = False
                prints, nodes = prints[rest], nodes[rest]
    return links


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` between rows of ``node, simhash`` (distinct fingerprints)."""
    triples = position_triples(8 - max_bits)
    postings = prints.withColumn("key", F.explode(F.array(*(index_key(k, t) for k, t in enumerate(triples)))))
    lists = (split_lists(postings, ["key"], "node", BLOCK).groupBy("key", "_low", "_high")
             .agg(F.collect_list(F.struct("simhash", "node")).alias("members")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for members in batch["members"]:
                pairs = np.array([(m["simhash"], m["node"]) for m in members], np.int64)
                links += close_pairs(pairs[:, 0].copy().view(np.uint64), pairs[:, 1], max_bits)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return lists.select("members").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint, component_id`` per row of ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest key that
    can be reached over pairs with at most ``max_bits`` (0 to 7) differing bits.
    Null, empty and blank texts have the fingerprint 0 and are linked like any
    other. Repeated rows are returned each; other columns are left out.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    hashed = written(add_fingerprints(docs.select(key, F.col(text).alias("text")), shingle).drop("text"), "simhash")
    nodes = written(hashed.groupBy("simhash").agg(F.min(key).cast("long").alias("node")), "fingerprints")
    groups = components(link_fingerprints(nodes, max_bits))
    # Both tables have a row for each text, so neither may pass through the driver to be broadcast.
    roots = (nodes.join(groups.hint("merge"), "node", "left")
             .select("simhash", F.coalesce("component", "node").alias("component_id")))
    return (hashed.join(roots.hint("merge"), "simhash")
            .select(key, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of each group of near-duplicates, all columns as
    they were. Of rows that repeat one key, one stays."""
    groups = near_duplicates(docs, shingle, max_bits, key, text)
    kept = written(groups.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count("*").alias("n")), "kept")
    # Only rows whose key repeats need their texts gathered by key.
    once = docs.join(kept.where("n = 1"), key, "left_semi")
    repeated = docs.join(kept.where("n > 1"), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated)
