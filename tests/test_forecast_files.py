"""Forecast errors from CSV files with header lines."""

from __future__ import annotations

import csv
import datetime

import pytest

from reelspark.plans import logs

HOSTS = ["007", "", " padded ", 'quo"ted, "twice"', "back\\slash\\", "#hash", "1e3", "null", "é,𝒳", '"', "\ttab"]


def test_columns_are_found_by_name_and_text_is_kept(spark, scratch):
    # made-up records: each host has two forecasts on one day, an unfinished one, and one without a readable time
    records = [{"host": h, "DateTime": f"01/02/2024 0{i}:00:00", "real": "1.5", "predicted": p, "note": "x"}
               for h in HOSTS for i, p in enumerate(["1.0", "3.0", "", "NaN", "none"])]
    records += [{"host": h, "DateTime": "soon", "real": "1", "predicted": "2", "note": ""} for h in HOSTS]
    orders = [["host", "DateTime", "real", "predicted"], ["note", "predicted", "real", "host", "DateTime"]]
    paths = [f"{scratch}/{i}.csv" for i in range(2)]
    for i, (path, columns) in enumerate(zip(paths, orders)):
        with open(path, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore", lineterminator="\n", quoting=csv.QUOTE_ALL if i else csv.QUOTE_MINIMAL)
            writer.writeheader()
            writer.writerows(records[i::2])
    found = logs.forecast_errors(spark, paths, f"{scratch}/out").collect()
    assert sorted(r.host for r in found) == sorted(HOSTS)
    assert {tuple(r)[1:3] for r in found} == {(datetime.date(2024, 1, 2), 2)}
    assert all(r.mae == pytest.approx(1.0) and r.rmse == pytest.approx(1.25 ** 0.5) for r in found)
    written = spark.read.parquet(f"{scratch}/out/forecast_records")
    assert written.count() == len(records) and written.filter("iso = '2024-01-02T01:00:00.000+0000'").count() == len(HOSTS)
