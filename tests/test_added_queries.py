"""Queries added beyond the preparation, logging and scoring jobs."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from helpers import duck, rows_of
from pawtrail.plans import corpus_jobs, scoring_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_class_balance_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert rows_of(corpus_jobs.class_balance(spark, tables)) == duck(tables, corpus_jobs.CLASS_BALANCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_request_delay_report_matches_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(tables, "score_requests.parquet")).to_pylist()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["request_id"], []).append(r)
    want = {}
    for rid, group in by_id.items():
        first = min(group, key=lambda r: (r["received_at"], r["payload"]))
        m = want.setdefault(first["model_name"], {"n": 0, "rep": 0, "d": []})
        m["n"] += 1
        m["rep"] += len(group) > 1
        if first["sent_at"] is not None:
            m["d"].append((first["received_at"] - first["sent_at"]).total_seconds())
    got = {r.model_name: r for r in scoring_jobs.request_delay_report(spark, tables).collect()}
    assert set(got) == set(want)
    for name, m in want.items():
        r, d = got[name], sorted(m["d"])
        assert (r.n_requests, r.n_repeated, r.n_with_client_time) == (m["n"], m["rep"], len(d))
        assert r.n_late == sum(1 for x in d if x > scoring_jobs.LATE_AFTER_SECONDS)
        if d:
            assert r.mean_delay_s == pytest.approx(sum(d) / len(d))
            assert r.max_delay_s == pytest.approx(d[-1])
            rank = sum(1 for x in d if x <= r.p95_delay_s)
            assert rank >= math.ceil(0.95 * len(d)) - 1
