"""Request merges: registration ids, preferences, tag appends, deletes and rating upserts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from reelspark.functions.text import java_string_hash
from reelspark.plans import maintenance

REQ = ("request_id bigint, ts timestamp, route string, uid bigint, username string, mid bigint, "
       "tag string, genres string")


def _java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def t(sec: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(seconds=sec)


def test_java_string_hash(spark):
    # made-up names: ASCII, colliding pairs, accents, CJK and a character outside the BMP
    names = ["abc", "Aa", "BB", "AaAa", "BBBB", "", "éclair", "日本語", "😀 smile", "x" * 40]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(java_string_hash("name")).collect()]
    assert got == [_java_hash(n) for n in names]
    assert got[:3] == [96354, 2112, 2112]


def one_by_one(users, tags, ratings, requests):
    """The tables and the changed rows per request after applying requests in sequence."""
    changed, prefs = {}, {u["uid"]: list(u["prefgenres"] or []) for u in users}
    names, first = {u["username"] for u in users}, {u["uid"]: u["first"] for u in users}
    tags, ratings = Counter((r["uid"], r["mid"], r["tag"]) for r in tags), Counter((r["uid"], r["mid"]) for r in ratings)
    blank = " \t\n\r\x0b\x0c"
    for r in sorted({r["request_id"]: r for r in requests}.values(), key=lambda r: (r["ts"], r["request_id"])):
        n, key = 0, (r["uid"], r["mid"], r["tag"])
        if r["route"] == "register" and r["username"] is not None:
            name = r["username"].strip(blank)
            if name and name not in names and _java_hash(name) not in prefs:
                names.add(name)
                prefs[_java_hash(name)], first[_java_hash(name)], n = [], True, 1
        elif r["route"] == "pref" and r["uid"] in prefs:
            prefs[r["uid"]] += [g.strip(blank) for g in (r["genres"] or "").split(",") if g.strip(blank)]
            first[r["uid"]], n = False, 1
        elif r["route"] == "newtag" and None not in key:
            tags[key] += 1
            n = 1
        elif r["route"] == "deltag" and None not in key:
            n = tags.pop(key, 0)
        elif r["route"] == "delrate" and None not in key[:2]:
            n = ratings.pop(key[:2], 0)
        changed[r["request_id"]] = (r["route"], n)
    return {u: (first[u], prefs[u]) for u in prefs}, tags, ratings, changed


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "made up"])
def test_requests_of_every_kind_equal_one_by_one(spark, data_root, scratch, folder):
    tables, names = f"{data_root}/{folder.replace('made up', 'sf0.001')}", ("users", "tags", "ratings", "api_requests")
    if folder == "made up":  # few users, movies and tags, so that requests meet each other's rows
        rng = random.Random(3)
        pick = lambda *values: rng.choice(values)
        aa, bb = _java_hash("Aa"), _java_hash("x1")
        reqs = [(i, t(rng.randrange(90)), pick("register", "pref", "newtag", "deltag", "delrate", "other"), pick(1, 2, aa, bb, None),
                 pick("Aa", "BB", " x1 ", "", None), pick(5, 6, None), pick("a", "b", "A", None), pick("Drama, War", " ,", None)) for i in range(400)]
        spark.createDataFrame(reqs + reqs[:50], REQ).write.parquet(f"{scratch}/in/api_requests.parquet")
        for name, rows, kind in [("users", [(1, "one", True, 0, None), (2, "two", False, 0, ["War"])], "uid long, username string, first boolean, timestamp long, prefgenres array<string>"),
                                 ("tags", [(1, 5, "a", 0), (1, 5, "a", 0), (2, 6, None, 0)], "uid long, mid long, tag string, timestamp long"),
                                 ("ratings", [(1, 5, 3.0, 0), (1, 5, None, 0), (2, 6, 1.0, 0)], "uid long, mid long, score double, timestamp long")]:
            spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/in/{name}.parquet")
        tables = f"{scratch}/in"
    users, tags, ratings, changed = one_by_one(*[spark.read.parquet(f"{tables}/{n}.parquet").collect() for n in names])
    got = {r["request_id"]: (r["route"], r["n_changed"]) for r in maintenance.apply_requests_job(spark, tables, f"{scratch}/out").collect()}
    assert got == changed and len({n for _, n in got.values()}) > 1
    after = {n: spark.read.parquet(f"{scratch}/out/{n}").collect() for n in names[:3]}
    assert {r["uid"]: (r["first"], r["prefgenres"] or []) for r in after["users"]} == users and len(after["users"]) == len(users)
    assert Counter((r["uid"], r["mid"], r["tag"]) for r in after["tags"]) == +tags
    assert Counter((r["uid"], r["mid"]) for r in after["ratings"]) == +ratings
