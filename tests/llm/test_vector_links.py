"""Embedding links against a comparison of all pairs of small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pawtrail.llm import vector_links


@pytest.mark.parametrize("block", [20, 1000])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "LIST_BLOCK", block)
    draw = np.random.default_rng(1)
    vectors = [v for centre in draw.normal(size=(30, 16)) for v in centre + draw.normal(0, 0.08, (8, 16))]
    vectors += [vectors[0]] * 3
    labels = [k // 8 % 3 for k in range(len(vectors))]
    rows = [(k, [float(x) for x in np.float32(v)], n) for k, (v, n) in enumerate(zip(vectors, labels))]
    size = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(size + k, v, 0) for k, v in enumerate(odd)] + [(size + len(odd), rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
    unit = vector_links.unit(np.array([r[1] for r in rows[:size]]))
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    group = np.arange(size)
    for _ in range(size):
        group = np.array([group[n].min() for n in near])
    assert len(found) == len(rows)
    assert [found[k].n_links for k in range(size)] == (near.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(size)] == group.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(size, len(rows)))
    assert vector_links.link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1_000, 10_000_000])
def test_near_vectors_share_filters_in_tables_of_any_size(rows):
    code = vector_links.code_size(rows)
    assert rows * vector_links.LEAST_FILTERS / code ** vector_links.BLOCKS <= vector_links.LIST_LENGTH
    draw = np.random.default_rng(2)
    vectors = vector_links.unit(draw.normal(size=(400, 64)))
    aside = draw.normal(size=vectors.shape)
    aside = vector_links.unit(aside - (aside * vectors).sum(axis=1, keepdims=True) * vectors)
    pairs = zip(vector_links.filters_of(vectors, code), vector_links.filters_of(0.98 * vectors + 0.02 ** 0.5 * 1.98 ** 0.5 * aside, code))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in pairs]) > 0.97
