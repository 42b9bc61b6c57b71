"""Exact k-means over integer vectors, with blocks along a Hilbert curve as zone maps.

Vectors are sorted along a Hilbert curve, so that neighbours in a file are
neighbours in space, and packed into blocks with the smallest and largest value
of every component. A centroid further from a block's box than the farthest
corner of the box is from another centroid can't be the nearest to any vector
in it. Each round compares a block only with the centroids that are left, exactly
and for all its vectors at once. Only sums for each centroid leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawtrail.llm.components import written

STEP = 1 / 256
BLOCK = 512
CURVE_BITS = 3
# Squared distances of vectors within this bound fit 64 bits at any size up to 4,096.
BOUND = 1 << 24


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places along the Hilbert curve of rows of integers below ``2 ** bits``, as bytes that sort alike."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    for before, axis in zip(x[:-1], x[1:]):
        axis ^= before
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    planes = np.stack([(axis >> level) & 1 for level in range(bits - 1, -1, -1) for axis in x], axis=1)
    return [row.tobytes() for row in np.packbits(planes.astype(np.uint8), axis=1)]


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between ``low`` and ``high``."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    least, most = (nearest ** 2).sum(axis=1), (farthest ** 2).sum(axis=1)
    return np.flatnonzero(least <= most.min())


def assign(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; the smaller number wins a tie."""
    near = candidates(low, high, centroids)
    some = centroids[near]
    distance = (vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ some.T) + (some ** 2).sum(axis=1)
    best = distance.argmin(axis=1)
    return near[best], distance[np.arange(len(best)), best]


def _blocks(vectors: DataFrame, start: np.ndarray) -> DataFrame:
    """``ids, vectors, low, high``: the vectors packed into blocks along the curve."""
    size = start.shape[1]
    # The grid spans the starting centroids, a random sample; vectors outside take its edge.
    floor, span = start.min(axis=0), np.maximum(np.ptp(start, axis=0), 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cells = (np.stack(batch.vector) - floor) * (1 << CURVE_BITS) // span
                yield batch.assign(curve=hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.iloc[first:first + BLOCK]
                packed = np.stack(part.vector).astype("<i4")
                yield pd.DataFrame({"ids": [part.vec_id.to_numpy()], "vectors": [packed.tobytes()],
                                    "low": [packed.min(axis=0)], "high": [packed.max(axis=0)]})

    # The row's own number parts equal vectors, so that many copies don't meet in one task.
    order = ["curve", "row"]
    placed = written(vectors.withColumn("row", F.monotonically_increasing_id())
                     .mapInPandas(place, "vec_id string, vector array<int>, row long, curve binary"), "curve")
    return written(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInPandas(pack, "ids array<string>, vectors binary, low array<int>, high array<int>"), "blocks")


def cluster_vectors(table: DataFrame, size: int, clusters: int, rounds: int, seed: int) -> DataFrame:
    """Cluster the column ``embedding`` in steps of 1/256 by ``rounds`` of k-means.

    The vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256 are the first
    centroids; a centroid moves to the floor of its vectors' mean, or stays where
    it has none. Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256`` for each vector of ``size`` finite components. All others are
    left out, and so is one with a component beyond 65,535, whose distances
    would not fit a long. Repeated rows count each; a table with fewer usable vectors
    than ``clusters`` has fewer clusters, and an empty one gives no rows. A null ``vec_id``
    hashes like an empty one.
    """
    usable = F.expr(f"size(embedding) = {size} and forall(embedding, x -> coalesce(abs(x) < {BOUND * STEP:.0f}, false))")
    kept = table.where(usable).select(F.col("vec_id").cast("string").alias("vec_id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") / STEP).cast("int")).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("vec_id", F.lit(""))), 256)
    first = kept.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    result = "vec_id string, cluster int, distance long"
    if not first:
        blocks = kept.limit(0).selectExpr("array(vec_id) as ids", "cast('' as binary) as vectors", "vector as low", "vector as high")
    else:
        blocks = _blocks(kept, centroids)

    def assigned(batches: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            for ids, packed, low, high in zip(batch.ids, batch.vectors, batch.low, batch.high):
                vectors = np.frombuffer(packed, "<i4").reshape(-1, size).astype(np.int64)
                yield ids, vectors, *assign(vectors, low.astype(np.int64), high.astype(np.int64), centroids)

    def totals(centroids: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            count, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
            for _, vectors, nearest, _ in assigned(batches, centroids):
                count += np.bincount(nearest, minlength=len(centroids))
                np.add.at(sums, nearest, vectors)
            yield pd.DataFrame({"cluster": np.arange(len(centroids)), "n": count, "sums": list(sums)})

        added = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(size)]
        return blocks.mapInPandas(add, "cluster int, n long, sums array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), *added)

    for _ in range(rounds if first else 0):
        for cluster, n, *sums in totals(centroids).where("n > 0").collect():
            centroids[cluster] = np.array(sums) // n

    def last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, _, nearest, distance in assigned(batches, centroids):
            yield pd.DataFrame({"vec_id": ids, "cluster": nearest, "distance": distance})

    ended = written(blocks.mapInPandas(last, result), "clusters")
    inertia = {r.cluster: r.inertia for r in ended.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = table.sparkSession.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (ended.join(F.broadcast(per_cluster), "cluster")
            .select(F.col("vec_id").cast(table.schema["vec_id"].dataType).alias("vec_id"), "cluster", "distance",
                    "cluster_inertia", "inertia", "centroid_sha256"))
