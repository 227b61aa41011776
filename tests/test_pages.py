"""Movie pages, request error rates and load forecasts against plain Python readings of the same tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

import brute
from reelspark.plans import logs
from reelspark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_error_rates(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = defaultdict(list)
    for line in read_table(spark, tables, "access_lines", ["line"]).collect():
        row = brute.parse_access(line["line"])
        if row is None:
            continue
        words = row[4].split()
        path, mark, query = (words[1] if len(words) > 1 else words[0] if words else "").partition("?")
        parts = [p.partition("=") for p in query.split("&")]
        blank = [n + e + ("" if any(w in n for w in ("crb", "user", "company")) else v) for n, e, v in parts]
        want[path + mark + "&".join(blank), row[3].replace(minute=0, second=0)].append(
            (row[12] > 3, len(row[5]) == 3 and row[5].isdigit() and row[5][0] == "5"))
    got = {(r["url_template"], r["hour"]): r for r in logs.request_error_rates(spark, tables).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        r = got[key]
        assert r["n"] == len(rows)
        assert math.isclose(r["slow_share"], sum(a for a, _ in rows) / len(rows))
        assert math.isclose(r["error_share"], sum(b for _, b in rows) / len(rows))


def test_forecast_beats_the_mean_and_ignores_the_last_day(spark, mid_dir, scratch):
    series, _ = logs.hourly_load(read_table(spark, mid_dir, "dc_load"))
    got = {(r["host"], r["ts"]): r for r in logs.forecast_load_job(spark, mid_dir, scratch).collect()}
    earlier = defaultdict(list)
    for r in series.dropna().collect():
        if (r["host"], r["ts"]) not in got:
            earlier[r["host"]].append(r["cpu_load"])
    assert got
    means = {h: sum(v) / len(v) for h, v in earlier.items()}
    error = sum(abs(r["real"] - r["predicted"]) for r in got.values())
    assert error < sum(abs(r["real"] - means[r["host"]]) for r in got.values())
    days = spark.createDataFrame([(h, t) for h, t in got], "host string, ts timestamp")
    other = series.join(days.selectExpr("host", "ts", "9.0 AS changed"), ["host", "ts"], "left") \
        .selectExpr("host", "ts", "IF(cpu_load IS NULL, NULL, coalesce(changed, cpu_load)) AS cpu_load")
    assert {(r["host"], r["ts"]): r["predicted"] for r in logs.forecast_last_day(other).collect()} == \
        pytest.approx({k: r["predicted"] for k, r in got.items()})
    written = spark.read.option("header", "true").csv(f"{scratch}/forecast_csv")
    assert written.count() == len(got) and written.columns[:3] == ["DateTime", "real", "predicted"]
