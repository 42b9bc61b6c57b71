"""The Merkle tree over small made-up rows against one folded by a plain loop."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pawtrail.llm import merkle

SCHEMA = "key long, source string, text string, leaf string, branch string, place int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], text)))


def tree(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def path(levels: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    steps = []
    for nodes in levels[:-1]:
        first = place - place % 3
        steps.append((nodes[first:place], nodes[place + 1:first + 3]))
        place //= 3
    return steps


def expected(rows: list[tuple]) -> list[tuple]:
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    held = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[2]))) for s in names}
    trees = {s: tree([leaf(r, r[2]) for r in held[s]]) for s in names}
    top, found = tree([trees[s][-1][0] for s in names]), []
    for j, s in enumerate(names):
        for k, r in enumerate(held[s]):
            steps, folded = path(trees[s], k) + path(top, j), leaf(r, r[2] and r[2].replace("\n", ""))
            for left, right in steps:
                folded = digest(*left, folded, *right)
            found.append((r[0], leaf(r, r[2]), trees[s][-1][0], top[-1][0], digest(*(x for a, b in steps for x in a + b)), folded,
                          folded == top[-1][0]))
    return sorted(found, key=repr)


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_and_versions_match_a_plain_tree(spark, height):
    rows = [(k, "big", f"line {k}\nend" if k % 3 else f"é {k}") for k in range(100)]
    rows += [(7, None, "a\n"), (8, None, None), (None, "odd", ""), (2 ** 60 + 1, "odd", "x" * 100_000 + "\n"), (3, "", "b"), (9, "twin", "c\n"),
             (9, "twin", "c\n"), (10, "é", "d"), *((k, f"s{k}", "one\n") for k in range(20))]
    # Columns named like those of the tree itself.
    table = spark.createDataFrame([(*r, "x", "y", 5) for r in rows], SCHEMA)
    found = merkle.verify_versions(table, "source", "key", merkle.row_digest(F.col("key"), F.col("source"), F.col("text")),
                                   merkle.row_digest(F.col("key"), F.col("source"), F.replace("text", F.lit("\n"), F.lit(""))), height)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


@pytest.mark.parametrize("count", [0, 1])
def test_no_rows_and_one_row(spark, count):
    table = spark.createDataFrame([(1, "only", "text")][:count], "key long, source string, text string")
    whole = merkle.row_digest(F.col("text"))
    found = merkle.verify_versions(table, "source", "key", whole, whole).collect()
    assert [(r.leaf == r.root, r.proof_sha256 == digest(), r.verified) for r in found] == [(True, True, True)] * count
