"""Image jobs over the test tables against plain-Python decoding, and the written outputs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pawtrail.functions import codec, image_udfs
from pawtrail.plans.corpus_jobs import CORPUS_ROOT
from pawtrail.sources.catalog import fresh_location

import numpy as np


def _kept(data_root, folder):
    rows = pq.read_table(os.path.join(data_root, folder, "image_files.parquet")).to_pylist()
    out = {}
    for r in rows:
        if (r["label"] != "Preprocessed" and "jpg" in r["file_name"]
                and r["path"] == f"{CORPUS_ROOT}/{r['label']}/{r['file_name']}"):
            out[(r["label"], r["file_name"])] = r
    return out


def _py_decode(blob):
    try:
        return codec.decode(blob)
    except codec.ImageError:
        return None


def test_written_files_write_whole_files_and_yield_the_manifest(spark, tmp_path):
    from pawtrail.sources.image_tree import written_files

    rows = spark.createDataFrame(
        [("Train/Cat/a.jpg", "a.jpg", b"\x00\x01"), ("Test/Dog/b jpg.png", "b jpg.png", b""),
         ("Train/Cat/c.jpg", "c.jpg", bytes(range(256)) * 40)],
        "relative_path string, file_name string, content binary").repartition(2)
    root = str(tmp_path / "tree")
    for _ in range(2):  # a rerun replaces the same files
        manifest = written_files(rows, root)
        assert manifest.columns == ["relative_path", "file_name"]
        assert sorted(r.relative_path for r in manifest.collect()) == [
            "Test/Dog/b jpg.png", "Train/Cat/a.jpg", "Train/Cat/c.jpg"]
    for r in rows.collect():
        with open(os.path.join(root, r.relative_path), "rb") as f:
            assert f.read() == bytes(r.content)
    leftovers = [n for _, _, names in os.walk(root) for n in names if n.endswith(".part")]
    assert not leftovers


def test_large_pictures_leave_the_worker_a_few_at_a_time():
    pictures = [b"x" * (3 << 20), None, b"x" * (6 << 20), b"", b"x" * (20 << 20)]
    assert [len(part) for part in image_udfs.small_slices(pictures, lambda px: len(px or b""))] == [3, 2]
    assert [len(part) for part in image_udfs.small_slices(range(600), lambda _: 0)] == [256, 256, 88]


def test_a_batch_of_pictures_is_encoded_in_slices():
    pixels = [bytes([k % 256] * 12) for k in range(599)] + [None]
    batch = pa.array([2] * 600, pa.int32()), pa.array([2] * 600, pa.int32()), pa.array(pixels, pa.binary())
    parts = [part.to_pylist() for part in image_udfs.encoded_slices(*batch)]
    assert [len(part) for part in parts] == [256, 256, 88]
    assert [png and codec.decode(png)[3] for part in parts for png in part] == pixels
