"""Clusters against plain k-means over small made-up vectors, and the curve that orders them."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest

from pawtrail.llm import centroids


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_touch(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = centroids.hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    steps = np.diff(cells[sorted(range(len(keys)), key=keys.__getitem__)], axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


def test_left_out_centroids_are_never_nearest():
    draw = np.random.default_rng(5)
    for _ in range(200):
        vectors, points = draw.integers(-9, 9, (6, 3)) + draw.integers(-30, 30, 3), draw.integers(-40, 40, (8, 3))
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        distance = ((vectors[:, None] - points) ** 2).sum(axis=2)
        best, least = centroids.assign(vectors, low, high, points)
        assert best.tolist() == distance.argmin(axis=1).tolist() and least.tolist() == distance.min(axis=1).tolist()


def plain(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"4:{r[0]}".encode()).hexdigest(), np.floor(r[1] * 256).tolist()))
    vectors = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    points = vectors[:clusters].copy()
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - points) ** 2).sum(axis=2)
        best, least = distance.argmin(axis=1), distance.min(axis=1)
        for k in set(best.tolist()) if turn < rounds else ():
            points[k] = vectors[best == k].sum(axis=0) // (best == k).sum()
    named = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    return sorted((i, int(k), int(d), int(least[best == k].sum()), int(least.sum()), named[k]) for (i, _), k, d in zip(rows, best, least))


@pytest.mark.parametrize("block", [4, 512])
def test_clusters_match_plain_k_means(spark, monkeypatch, block):
    monkeypatch.setattr(centroids, "BLOCK", block)
    draw = np.random.default_rng(2)
    vectors = [np.float32(v).astype(float) for centre in draw.normal(size=(6, 5)) for v in centre + draw.normal(0, 0.2, (30, 5))]
    vectors += [vectors[0]] * 20
    rows = list(enumerate(vectors))
    odd = [None, [], [0.0] * 4, [float("nan")] * 5, [float("inf")] + [1.0] * 4, [None] + [1.0] * 4, [1e30] * 5]
    table = [(k, v.tolist(), 1, "x") for k, v in rows] + [(1000 + k, v, 1, "x") for k, v in enumerate(odd)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>, cluster int, ids string")
    found = centroids.cluster_vectors(frame, size=5, clusters=9, rounds=3, seed=4)
    assert sorted(map(tuple, found.collect())) == plain(rows, 9, 3)
    few = centroids.cluster_vectors(frame.where("vec_id < 3"), size=5, clusters=9, rounds=3, seed=4)
    assert sorted(map(tuple, few.collect())) == plain(rows[:3], 9, 3)
    assert centroids.cluster_vectors(frame.where("vec_id > 999"), size=5, clusters=9, rounds=3, seed=4).count() == 0
