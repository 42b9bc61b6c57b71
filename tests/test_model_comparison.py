"""Model comparisons against plain loops over the same tables."""

from __future__ import annotations

import hashlib
import json
import math
import os

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
import pytest
from pawtrail.plans import scoring_jobs
from test_requests import py_first_delivery, py_kind

CLASSES = ["Cat", "Dog"]


def sessions(tables: str) -> dict[tuple[str, int], onnxruntime.InferenceSession]:
    return {(r["name"], r["version"]): onnxruntime.InferenceSession(r["content"])
            for r in pq.read_table(os.path.join(tables, "model_files.parquet")).to_pylist()}


def predicted(session, name: str, image: np.ndarray) -> str:
    """Class of one image given as height, width, channels."""
    given = image if name == "petnet-keras" else image.transpose(2, 0, 1)
    return CLASSES[int(np.argmax(session.run(None, {"image": np.ascontiguousarray(given[None], np.float32)})[0][0]))]


def test_trained_model_scores_match_a_loop(spark, sf01):
    session = max((version, s) for (name, version), s in sessions(sf01).items() if name == "petnet-onnx")[1]
    requests = py_first_delivery(pq.read_table(os.path.join(sf01, "score_requests.parquet")).to_pylist())
    found = {(r.source, r.id, r.item): r for r in scoring_jobs.classify_with_trained_model(spark, sf01).collect()}
    checked = 0
    for request_id, row in requests.items():
        batch = row["model_name"] == "petnet-keras"
        if row["model_name"] in ("petnet-keras", "petnet-torch") and py_kind(row["payload"], batch) == "none":
            data = np.array(json.loads(row["payload"])["data"], float)
            for k, image in enumerate(data if batch else [data]):
                assert found["request", request_id, k].class_name == predicted(session, "petnet-onnx", image)
                checked += 1
    images = [r for r in found.values() if r.source == "image"]
    assert checked > 50 and len(images) > 500 and all((r.error is None) == (r.class_name is not None) for r in images)
