"""The raw log parsers agree with token-by-token Python readings of the same lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import brute
from reelspark.sources import logs


def _lines(data_root, folder, table):
    return pq.read_table(os.path.join(data_root, folder, f"{table}.parquet")).column("line").to_pylist()


def _compare(got_rows, want_rows):
    got = sorted((tuple(r) for r in got_rows), key=repr)
    want = sorted(want_rows, key=repr)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, bad[:3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_perf_lines(spark, data_root, folder):
    lines = _lines(data_root, folder, "perf_lines")
    rows, rejects = logs.parse_perf_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    parsed = [brute.parse_perf(x) for x in lines]
    _compare(rows.collect(), [p for p in parsed if p is not None])
    assert rejects.count() == sum(p is None for p in parsed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_access_lines(spark, data_root, folder):
    lines = _lines(data_root, folder, "access_lines")
    rows, rejects = logs.parse_access_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    parsed = [brute.parse_access(x) for x in lines]
    _compare(rows.collect(), [p for p in parsed if p is not None])
    assert rejects.count() == sum(p is None for p in parsed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_server_lines(spark, data_root, folder):
    lines = _lines(data_root, folder, "server_lines")
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows, rejects = logs.parse_server_lines(df)
    parsed = [brute.parse_server(x) for x in lines]
    _compare(rows.collect(), [p for p in parsed if p is not None])
    assert rejects.count() == sum(p is None for p in parsed)
    _compare(logs.key_server_lines(df).collect(), [k for k in map(brute.key_server, lines) if k is not None])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_url_templates(spark, data_root, folder):
    from reelspark.plans.logs import generalize_request_urls, slow_url_report
    tables = os.path.join(data_root, folder)
    docs = pq.read_table(os.path.join(tables, "perf_docs.parquet"), columns=["gid", "url", "rqt"]).to_pylist()
    _compare(generalize_request_urls(spark, tables).collect(),
             [(d["gid"], d["url"], brute.request_template(d["url"])) for d in docs])
    report: dict[str, list] = {}
    for d in docs:
        if d["rqt"] is not None:
            report.setdefault(brute.request_template(d["url"]), []).append(d["rqt"])
    got = {r["url_new"]: (r["n"], r["avg_rqt"], r["n_slow"]) for r in slow_url_report(spark, tables).collect()}
    assert got.keys() == report.keys()
    for k, v in report.items():
        assert got[k][0] == len(v) and abs(got[k][1] - sum(v) / len(v)) < 1e-9 and got[k][2] == sum(x > 3 for x in v)
