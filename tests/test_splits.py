"""Exact and threshold splits on class lists built in the test."""

from __future__ import annotations

import hashlib
import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pawtrail.operators import splits
from pawtrail.plans import corpus_jobs
from pawtrail.sources import catalog


def _files(spark, sizes: dict[str, int]):
    rows = [(label, f"{label}_{i}.jpg") for label, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "label string, file_name string")


def _counts(df):
    out = {}
    for r in df.groupBy("label", "split").count().collect():
        out.setdefault(r.label, {})[r.split] = r["count"]
    return out


@pytest.mark.parametrize("n,disjoint,overlap", [
    (1, None, None),
    (2, None, (1, 1, 1)),
    (3, (1, 1, 1), (2, 1, 1)),
    (10, (6, 2, 2), (8, 2, 2)),
    (11, (5, 3, 3), (8, 3, 3)),
])
def test_split_sizes(spark, n, disjoint, overlap):
    files = _files(spark, {"Cat": n})
    got = _counts(splits.train_val_test_split(files)).get("Cat")
    want = None if disjoint is None else dict(zip(["Train", "Validation", "Test"], disjoint))
    assert got == want
    got = _counts(splits.union_splits(files)).get("Cat")
    want = None if overlap is None else dict(zip(["Train", "Validation", "Test"], overlap))
    assert got == want


@pytest.mark.parametrize("test,val", [(0.2, 0.2), (0.1, 0.5), (0.0, 0.3), (0.3, 0.0)])
def test_cutoffs_give_the_exact_split(spark, test, val):
    files = _files(spark, {"Cat": 1, "Dog": 2, "Pig": 3, "Cow": 57})
    exact = splits.assign_splits(files, test, val)
    by_name = splits.split_by_cutoffs(files, splits.split_cutoffs(files, test, val))
    assert sorted(by_name.collect()) == sorted(exact.select("label", "file_name", "split").collect())


def test_too_small_classes_are_reported(spark):
    files = _files(spark, {"Cat": 1, "Dog": 2, "Pig": 3})
    small = {r.label: r.n for r in splits.too_small_classes(files).collect()}
    assert small == {"Cat": 1, "Dog": 2}
    counts = {r.label: (r.total, r.train) for r in splits.split_counts(files).collect()}
    assert counts == {"Cat": (1, None), "Dog": (2, None), "Pig": (3, 1)}


def test_double_precision_sizes(spark):
    # 0.07 * 100 is 7.000000000000001 in double precision, so each holdout takes 8 files.
    got = _counts(splits.train_val_test_split(_files(spark, {"Cat": 100}), test=0.07, val=0.07))["Cat"]
    assert got == {"Test": 8, "Validation": 8, "Train": 84}


def test_ranking_follows_the_seeded_hash(spark):
    files = _files(spark, {"Cat": 12})
    names = sorted((r.file_name for r in files.collect()),
                   key=lambda s: (hashlib.md5(f"7:{s}".encode()).hexdigest(), s))
    got = {r.file_name: r.split for r in splits.train_val_test_split(files).collect()}
    t = math.ceil(0.2 * 12)
    assert [got[n] for n in names] == ["Test"] * t + ["Validation"] * t + ["Train"] * (12 - 2 * t)


def test_independent_of_partitioning_and_bucketing(spark):
    files = _files(spark, {"Cat": 300, "Dog": 41, "cat": 7})
    base = sorted(splits.train_val_test_split(files).collect())
    again = sorted(splits.train_val_test_split(files.repartition(7)).collect())
    assert base == again
    coarse = splits.class_rank(files.repartition(3), bucket_digits=1)
    assert sorted(coarse.collect()) == sorted(splits.class_rank(files).collect())


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.sampled_from(["A", "B", "C", "é"]), st.integers(1, 60), min_size=1))
def test_splits_are_disjoint_complete_and_exact(spark, sizes):
    files = _files(spark, sizes)
    got = splits.train_val_test_split(files)
    assert got.count() == got.select("label", "file_name").distinct().count()
    counts = _counts(got)
    for label, n in sizes.items():
        t = math.ceil(0.2 * n)
        if n - 2 * t < 1:
            assert label not in counts
        else:
            assert counts[label] == {"Test": t, "Validation": t, "Train": n - 2 * t}


def test_threshold_split_is_stable(spark):
    files = _files(spark, {"Cat": 50})
    first = {r.file_name: r.split for r in splits.threshold_split(files).collect()}
    more = files.unionByName(_files(spark, {"Cat": 80}).where(~F.col("file_name").isin(list(first))))
    later = {r.file_name: r.split for r in splits.threshold_split(more).collect()}
    assert all(later[k] == v for k, v in first.items())
    for r in splits.threshold_split(files).collect():
        h = int(hashlib.md5(f"7:{r.file_name}".encode()).hexdigest()[:8], 16) / 2**32
        assert r.h == pytest.approx(h)
        assert r.split == ("Test" if h < 0.2 else "Validation" if h < 0.4 else "Train")


def test_approximate_counts_are_exact_for_small_classes(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    names: dict[str, set[str]] = {}
    for r in corpus_jobs.kept_files(spark, tables).collect():
        names.setdefault(r.label, set()).add(r.file_name)
    found = {r.label: r.approx_files for r in corpus_jobs.approx_class_counts(spark, tables).collect()}
    assert found == {label: len(own) for label, own in names.items()}


def test_only_mounted_folders_have_a_local_path():
    assert catalog.local_path("file:///a/b") == catalog.local_path("file:/a/b") == catalog.local_path("/a/b") == "/a/b"
    for remote in ("hdfs://nn/a", "a/b"):
        with pytest.raises(FileNotFoundError):
            catalog.local_path(remote)
