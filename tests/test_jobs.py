"""Whole jobs: what they return and every table they leave behind."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

import brute
from reelspark.plans import logs


def test_process_logs_job_joins_and_stores_all_logs(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    joined = logs.process_logs_job(spark, tables, scratch).collect()
    parsed = {}
    for name, parse in (("perf", brute.parse_perf), ("access", brute.parse_access), ("server", brute.parse_server)):
        lines = pq.read_table(os.path.join(tables, f"{name}_lines.parquet")).column("line").to_pylist()
        rows = [parse(line) for line in lines]
        stored = spark.read.parquet(f"{scratch}/{name}_log")
        assert stored.count() == sum(r is not None for r in rows) > 0
        assert spark.read.parquet(f"{scratch}/{name}_rejects").count() == sum(r is None for r in rows)
        columns = getattr(logs.logs, f"parse_{name}_lines")(spark.createDataFrame([], "line string"))[0].columns
        parsed[name] = [dict(zip(columns, r)) for r in rows if r is not None]
    by_gid: dict[str, list] = {}
    for a in parsed["access"]:
        by_gid.setdefault(a["gid"], []).append(a)
    want = [(p["gid"], p["date_time"], p["url"], p["rqt"], a["time_local"], a["status"], a["request_time"], a["request_url"])
            for p in parsed["perf"] if p["gid"] not in (None, "-") for a in by_gid.get(p["gid"], [])]
    assert want and sorted(map(tuple, joined), key=repr) == sorted(want, key=repr)
