"""Ranks of abnormal requests, on made-up rows and on whole tables."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from reelspark.operators.abnormality import rank_by_abnormality
from reelspark.plans import logs

SCHEMA = "gid string, page string, rqt double, mem double, digest string"


def ranked(spark, rows):
    return rank_by_abnormality(spark.createDataFrame(rows, SCHEMA), "page", ["rqt", "mem"], "digest", "gid").collect()


def made_up_rows():
    rng = random.Random(3)
    rows = [(f"a{i:03}", "a", rng.lognormvariate(0, 1), rng.uniform(1, 9), rng.choice(["start stop", "start_*_wait stop", "start"]))
            for i in range(80)]
    rows[40] = ("a040", "a", 1000 * max(r[2] for r in rows), 5.0, "start stop")
    rows += [(f"b{i}", "b", 1.0, 2.0, "other news" if i == 5 else "start stop") for i in range(9)]
    rows += [(f"c{i}", "c", 0.0 if i else 7.0, None, "start") for i in range(5)]
    return rows + [("d0", "d", 1.0, 1.0, ""), ("d1", "d", 1.0, 1.0, "x"), ("d2", "d", 1.0, 1.0, "x"), ("d2", "d", 1.0, 1.0, "x"),
                   ("e", "e", None, float("nan"), "x"), ("f", "f", 1e308, -1e308, "y"), ("f", "f", 1e-300, float("inf"), "y")]


def test_the_unusual_rank_first(spark):
    rows = made_up_rows()
    found = ranked(spark, rows)
    assert len(found) == len(rows) and all(math.isfinite(r.score) for r in found)
    assert {r.page: r.gid for r in found if r["rank"] == 1} == {"a": "a040", "b": "b5", "c": "c0", "d": "d0", "e": "e", "f": "f"}
    assert [r.gid for r in sorted(found, key=lambda r: r["rank"]) if r.page == "b"][1:] == [f"b{i}" for i in range(9) if i != 5]


def test_units_do_not_matter(spark):
    rows = [r for r in made_up_rows() if r[1] != "f"]
    plain = {r.gid: r.score for r in ranked(spark, rows) if r.page != "d"}
    scaled = {r.gid: r.score for r in ranked(spark, [(g, p, x, m and m * 1000, d) for g, p, x, m, d in rows]) if r.page != "d"}
    assert scaled == pytest.approx(plain)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    digests = {r.gid: r.digest for r in logs.request_message_digest(spark, tables).collect()}
    urls = logs.generalize_request_urls(spark, tables).filter("gid is not null").collect()
    found = logs.abnormal_requests_job(spark, tables).collect()
    assert sorted((r.gid, r.url_new) for r in found) == sorted((r.gid, r.url_new) for r in urls if r.gid in digests)
    by_url, equal = defaultdict(list), defaultdict(set)
    for r in found:
        by_url[r.url_new].append(r)
        equal[r.url_new, str(r.rqt), str(r.ucpu), str(r.mem), digests[r.gid]].add(r.score)
    assert all(len(scores) == 1 for scores in equal.values())
    for rows in by_url.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [(r.score, r.gid) for r in rows] == [(r.score, r.gid) for r in sorted(rows, key=lambda r: (-r.score, r.gid))]
