"""Delivered photos against plain loops over the same tables, and over made-up odd cases."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pawtrail.plans import corpus_growth


def kept(tables: str, table: str, root: str) -> dict[tuple[str, str], bytes]:
    rows = pq.read_table(os.path.join(tables, f"{table}.parquet")).to_pylist()
    return {(r["label"], r["file_name"]): r["content"] for r in rows if r["label"] != "Preprocessed" and "jpg" in r["file_name"]
            and r["path"] == f"{root}/{r['label']}/{r['file_name']}"}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_outcomes_match_a_loop_and_a_second_delivery_adds_nothing(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    photos, files = kept(tables, "photo_files", corpus_growth.PHOTO_ROOT), kept(tables, "image_files", corpus_growth.CORPUS_ROOT)
    read = lambda name: spark.read.parquet(os.path.join(tables, f"{name}.parquet"))

    def deliver(corpus, target):
        return corpus_growth.add_photos(read("photo_files"), corpus_growth.PHOTO_ROOT, corpus, corpus_growth.CORPUS_ROOT, target, target + "-out")

    found = deliver(read("image_files"), f"{scratch}/first")
    outcomes = {(r.label, r.file_name): (r.outcome, r.target_name) for r in found.photos.collect()}
    assert outcomes.keys() == photos.keys()
    classes, first, names = defaultdict(set), {}, defaultdict(set)
    for (label, name), content in [*photos.items(), *files.items()]:
        classes[content].add(label)
    for (label, name), content in photos.items():
        first[content] = min(first.get(content, name), name, key=str.encode)
    held = set(files.values())
    for (label, name), content in photos.items():
        outcome, target = outcomes[label, name]
        if outcome == "rejected":
            assert len(content) < 200 and target is None
            continue
        want = ("conflict" if len(classes[content]) > 1 else "duplicate" if content in held or first[content] != name
                else "renamed" if (label, name) in files else "added")
        assert outcome == want, (label, name)
        assert (target == name) == (outcome == "added") and (target is None) == (outcome in ("conflict", "duplicate"))
        if target:
            assert "jpg" in target and target.rsplit(".", 1)[-1] == name.rsplit(".", 1)[-1]
            assert (label, target) not in files and target not in names[label]
            names[label].add(target)
            with open(f"{scratch}/first/{label}/{target}", "rb") as copy:
                assert copy.read() == content
    assert sum(len(n) for _, _, n in os.walk(f"{scratch}/first")) == sum(map(len, names.values())) > 0
    conflicts = {r.digest: r.labels for r in found.conflicts.collect()}
    due = {c for c in photos.values() if len(classes[c]) > 1 and len(c) > 200}
    assert conflicts == {hashlib.sha256(c).hexdigest(): sorted(classes[c]) for c in due}

    added = [(f"{corpus_growth.CORPUS_ROOT}/{label}/{t}", t, label, len(photos[label, name]), photos[label, name])
             for (label, name), (_, t) in outcomes.items() if t]
    spark.createDataFrame(added, "path string, file_name string, label string, length long, content binary").unionByName(
        read("image_files").drop("modification_time")).write.parquet(f"{scratch}/enlarged")
    again = deliver(spark.read.parquet(f"{scratch}/enlarged"), f"{scratch}/second")
    assert again.photos.where("outcome IN ('added', 'renamed')").count() == 0


def test_the_first_reason_counts_and_long_names_fit(spark):
    long = "x" * 240 + "jpg.png"
    photos = [("Cat", "b.jpg", "1", True), ("Cat", "a.jpg", "1", True), ("Cat", "é.jpg", "2", True), ("Dog", "c.jpg", "2", True),
              ("Cat", long, "3" * 64, True), ("Cat", "d.jpg", "4", False), ("Cat", "e.jpg", "5", True), ("Dog", "f.jpg", "6", True)]
    held = [("Cat", "a.jpg", "7"), ("Cat", long, "8"), ("Cat", "other.jpg", "5"), ("Cat", "f.jpg", "9"), ("Pig", "jpg", "4")]
    found = corpus_growth.decide(spark.createDataFrame(photos, "label string, file_name string, digest string, readable boolean"),
                                 spark.createDataFrame(held, "label string, file_name string, digest string"))
    rows = {r.file_name: r for r in found.photos.collect()}
    assert {n: r.outcome for n, r in rows.items()} == {
        "b.jpg": "duplicate", "a.jpg": "renamed", "é.jpg": "conflict", "c.jpg": "conflict", long: "renamed", "d.jpg": "rejected",
        "e.jpg": "duplicate", "f.jpg": "added"}
    assert rows[long].target_name == "3" * 64 + "-jpg.png" and rows["f.jpg"].target_name == "f.jpg"
    assert [tuple(r) for r in found.conflicts.collect()] == [("2", ["Cat", "Dog"])]
