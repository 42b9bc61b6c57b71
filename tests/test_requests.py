"""Request parsing, validation and scoring against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pawtrail.functions.tensors import with_tensor
from pawtrail.operators import scoring


def py_shape(x):
    if not isinstance(x, list):
        return ()
    subs = [py_shape(e) for e in x]
    if any(s is None for s in subs) or len(set(subs)) > 1:
        return None
    return (len(x),) + (subs[0] if subs else ())


def py_numeric(x):
    if isinstance(x, list):
        return all(py_numeric(e) for e in x)
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def py_kind(payload: str, batch: bool) -> str:
    try:
        obj = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    data = obj.get("data")
    if data is None:
        return "no_data"
    if not py_numeric(data):
        return "not_numeric"
    shape = py_shape(data)
    if shape is None:
        return "ragged"
    if batch:
        if len(shape) != 4:
            return "wrong_rank"
        return "none" if shape[1:] == (16, 16, 3) and shape[0] >= 1 else "wrong_shape"
    if len(shape) not in (2, 3):
        return "wrong_rank"
    return "none" if shape == (16, 16, 3) else "wrong_shape"


def py_first_delivery(rows):
    best = {}
    for r in rows:
        key = (r["received_at"], r["payload"])
        if r["request_id"] not in best or key < (best[r["request_id"]]["received_at"],
                                                  best[r["request_id"]]["payload"]):
            best[r["request_id"]] = r
    return best


def _table_rows(data_root, folder):
    return pq.read_table(os.path.join(data_root, folder, "score_requests.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_error_kinds_match_brute_force(spark, data_root, folder):
    rows = _table_rows(data_root, folder)
    want = {rid: (r["model_name"], py_kind(r["payload"], r["model_name"] == "petnet-keras"))
            for rid, r in py_first_delivery(rows).items()}
    df = spark.read.parquet(os.path.join(data_root, folder, "score_requests.parquet"))
    got = {r.request_id: (r.model_name, r.error_kind) for r in scoring.error_kinds(df).collect()}
    assert got == want


def _requests(spark, payloads, model="petnet-torch"):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(f"r{i}", t0, model, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, model_name string, payload string")


# Made-up request bodies covering each way a body can be wrong.
ODD_PAYLOADS = {
    '{"data":[[[1,2,3]]]}': "wrong_shape",
    '{"data":[[[1.5,2,3],[1]]]}': "ragged",
    '{"x":1}': "no_data",
    '{"data": null}': "no_data",
    '{"data":[[1,2]]}': "wrong_shape",
    '{"data":[1,2,3]}': "wrong_rank",
    '{"data":5}': "wrong_rank",
    '{"data":[[["a"]]]}': "not_numeric",
    '{"data":[[1,null]]}': "not_numeric",
    '{"data":[[true]]}': "not_numeric",
    '{"data":"abc"}': "not_numeric",
    '{"data":[[1],[[2]]]}': "ragged",
    '{"data":[1,[2]]}': "ragged",
    "oops": "malformed",
    "": "malformed",
    "null": "malformed",
    "[1,2]": "malformed",
    '{"data":[[[1,2': "malformed",
    '{"data":[[1,2]]} x': "malformed",
    '{"data":[[1,2]]}} ': "malformed",
    '{"data":[[1,2]]}{"data":[[1,2]]}': "malformed",
    '{"data":[[1,2]]},{"data":[[1,2]]}': "malformed",
    "{'data':[[1,2]]}": "malformed",
    ' \n{"data":[[1,2]], "x":"NaN"}\t': "wrong_shape",
    '{"data":[[NaN,-Infinity]]}': "wrong_shape",
    '{"data":[["NaN",1]]}': "not_numeric",
    '{"data":"[[1,2]]"}': "not_numeric",
    '{"data":""}': "not_numeric",
    '{"data":"12"}': "not_numeric",
    '{"x":{"data":"12"},"data":[[1,2]]}': "wrong_shape",
    '{"x":{"data":"12"},"data":3}': "wrong_rank",
    '{"data":[]}': "wrong_rank",
    '{"data":[[[]]]}': "wrong_shape",
    '{"data":[[[[[1,2],[3,4]]]]]}': "wrong_rank",
    '{"data":[[[[[1,2],[3]]]]]}': "ragged",
    '{"data":[[[[[1],2]]]]}': "ragged",
    '{"data":[[[[[1]]]],[[[1]]]]}': "ragged",
}


def test_error_kinds_of_odd_bodies(spark):
    payloads = list(ODD_PAYLOADS)
    got = {r.request_id: r.error_kind for r in scoring.error_kinds(_requests(spark, payloads)).collect()}
    assert [got[f"r{i}"] for i in range(len(payloads))] == list(ODD_PAYLOADS.values())
    for p, kind in ODD_PAYLOADS.items():
        assert py_kind(p, False) == kind


def test_decode_shapes_and_values(spark):
    payloads = ['  {"data": [[NaN, Infinity],\n [-Infinity, 1e3]]}  ', '{"data":[[[1,2,3]]], "extra": "k"}',
                '{"data":[[[[1,2],[3,4]]],[[[5,6],[7,8]]]]}', '{"data":[[]]}']
    got = {r.request_id: r for r in scoring.decode_requests(_requests(spark, payloads)).collect()}
    assert got["r0"].shape == [2, 2] and math.isnan(got["r0"].values[0])
    assert got["r0"].values[1:] == [math.inf, -math.inf, 1000.0]
    assert got["r1"].shape == [1, 1, 3] and got["r1"].values == [1.0, 2.0, 3.0]
    assert got["r2"].shape == [2, 1, 2, 2] and got["r2"].values == [float(v) for v in range(1, 9)]
    assert got["r3"].shape == [1, 0] and got["r3"].values == []


def test_argmax_rules(spark):
    payloads = ['{"data":[[1,3,3]]}', '{"data":[[1,NaN,9,NaN]]}', '{"data":[[]]}', '{"data":[[-Infinity, 2]]}']
    got = {r.request_id: (r.argmax, r.max_value) for r in scoring.argmax_scores(_requests(spark, payloads)).collect()}
    assert got["r0"] == (1, 3.0)
    assert got["r1"][0] == 1 and math.isnan(got["r1"][1])
    assert got["r2"] == (None, None)
    assert got["r3"] == (1, 2.0)


def test_to_tensor_is_channels_first(spark):
    img = [[[0, 1, 2], [3, 4, 5]], [[6, 7, 8], [9, 10, 11]]]
    grey = [[1, 2], [3, 4]]
    df = _requests(spark, [json.dumps({"data": img}), json.dumps({"data": grey})])
    got = {r.request_id: r for r in scoring.to_tensor(df).collect()}
    assert got["r0"].shape == [3, 2, 2] and got["r0"].values == [0, 3, 6, 9, 1, 4, 7, 10, 2, 5, 8, 11]
    assert got["r1"].shape == [1, 2, 2] and got["r1"].values == [1, 2, 3, 4]


def test_scores_do_not_depend_on_batching(spark, sf01):
    df = spark.read.parquet(os.path.join(sf01, "score_requests.parquet"))
    base = sorted(scoring.classify_single(df).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        small = sorted(scoring.classify_single(df.repartition(5)).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert base == small


def test_a_failing_model_spares_the_other_rows(spark):
    class Picky:
        cache_key = ("picky-test-model",)

        def __call__(self):
            def predict(x):
                if (x[:, 0] == 7).any():
                    raise ValueError("cannot score this one")
                return np.stack([x.sum(axis=1), -x.sum(axis=1)], axis=1)
            return predict

    imgs = [np.full((16, 16, 3), v).tolist() for v in (1, 7, 2)]
    df = _requests(spark, [json.dumps({"data": i}) for i in imgs])
    got = {r.request_id: r for r in scoring.classify_single(df, loader=Picky()).collect()}
    assert got["r0"].scores is not None and got["r2"].scores is not None
    assert got["r1"].scores is None and got["r1"].error.startswith("model_error")


def test_first_delivery_decides(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [("a", t0 + dt.timedelta(hours=1), "petnet-torch", '{"data":[1]}'),
            ("a", t0, "petnet-keras", '{"data":[2]}'),
            ("b", t0, "petnet-torch", '{"data":[3]}'),
            ("b", t0, "petnet-torch", '{"data":[3]}')]
    df = spark.createDataFrame(rows, "request_id string, received_at timestamp, model_name string, payload string")
    got = {r.request_id: r.model_name for r in scoring.first_delivery(df).collect()}
    assert got == {"a": "petnet-keras", "b": "petnet-torch"}
    assert [r.request_id for r in scoring.classify_single(df).collect()] == ["b"]


def test_empty_tensor_has_no_values(spark):
    from pawtrail.functions.tensors import channels_first

    row = spark.sql("SELECT array(1, 1, 0) AS t_shape, CAST(array() AS array<double>) AS t_values, 3 AS t_rank")
    _, values = channels_first()
    assert row.select(values.alias("v")).first().v == []


def test_damaged_bodies_are_malformed_exactly_when_not_json(spark):
    """Every single character of a made-up body dropped, doubled or replaced."""
    body = ' {"data": [[1, -2.5e3], [NaN, -Infinity]], "x": {"y": "a, NaN]", "z": [true, null]}}\n'
    bodies = {body[:k] + new + body[k + 1:] for k in range(len(body)) for new in ("", body[k] * 2, "+", "]", "}", ",", "0", '"', " ")}
    bodies |= {'{"data":[[1]]},"x":1', '{"data":[[1]]}, "body ended": true', '{"data":[[1]]}],[{', '{"data":[[+Infinity]]}', '{"data":[[1.]]}'}
    table = spark.createDataFrame([(b, b) for b in bodies], "request_id string, payload string")
    found = {r.payload: r.t_kind or "none" for r in with_tensor(table).collect()}
    wrong = {b: k for b, k in found.items() if (k == "malformed") != (py_kind(b, False) == "malformed")}
    assert not wrong
    assert sum(k == "malformed" for k in found.values()) > 300 and "none" in found.values()
