"""SimHash groups against all-pairs comparison in plain Python."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from reelspark.llm.components import connected_components
from reelspark.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, close):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and close(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    rows = [(500, None), (501, ""), (502, " \t"), (503, "One"), (504, "one"), (505, "É a b"), (506, "é a b")]
    for i in range(60):
        words = [f"W{rng.randrange(400)}" for _ in range(rng.choice([2, 5, 400]))]
        rows.append((i, " ".join(words)))
        rows.append((i + 100, " ".join(words).lower()))
        words[len(words) // 2] = "other"
        rows.append((i + 200, "\n".join(words)))
    marks = {i: plain_fingerprint(t) for i, t in rows}
    want = roots(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(1))
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == marks
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < 180
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_crowded_blocks_connect_the_same_fingerprints(spark):
    rng = random.Random(3)
    marks = {rng.getrandbits(64) >> 52 << 30 for _ in range(300)} | {rng.getrandbits(9) for _ in range(60)}
    want = roots(sorted(marks), lambda a, b: (a ^ b).bit_count() <= 2)
    table = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    for limit in (1, 10, 10_000):
        found = {r.node: r.component for r in connected_components(close_fingerprints(table, join_up_to=limit)).collect()}
        assert {m: found.get(m, m) for m in marks} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (None, "x y z")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {(None, 5), (5, 5), (None, None)}
    assert drop_near_duplicates(docs).count() == 3
    assert near_duplicate_groups(docs.limit(0)).collect() == []
    assert fingerprint(b"", 3) == 0
