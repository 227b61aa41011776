"""Vector codes against a version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from reelspark.llm.vector_codes import coded_embeddings, compress_vectors, nearest_in_balls

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, parts=16, entries=64, rounds=2):
    """Code, error and label of each kept row by id, and the codebooks, in plain Python."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[nearest(cut(v, p), books[p])[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(books[p])]
    found = {}
    for i, v, label in kept:
        best = [nearest(cut(v, p), books[p]) for p in range(parts)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label)
    return found, books


def test_whole_table_equals_brute_force(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    found, books = brute(rows)
    by_label = defaultdict(int)
    for _, error, label in found.values():
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    expected = sorted((i, code, error, by_label[label], digest) for i, (code, error, label) in found.items())
    assert sorted(map(tuple, coded_embeddings(spark, small_dir).collect())) == expected


def test_balls_find_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(5)
    for spread in (2, 30, 2000):  # a small spread gives many equal distances and equal entries
        points, entries = rng.integers(-spread, spread, (700, 3)), rng.integers(-spread, spread, (20, 3))
        distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        for owner in (np.zeros(700, dtype=np.int64), rng.integers(0, 20, 700), distances.argmin(axis=1)):
            best, distance = nearest_in_balls(points, entries, owner)
            assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), int(i % 3) or None) for i in range(50)]
    rows += [(100 + i, rows[0][1], 1) for i in range(30)] + [(200, [-1e-9] * 8, 2)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [None] + [1.0] * 7, 1), (-4, [float("nan")] * 8, 1), (-5, [float("-inf")] + [0.0] * 7, 1), (300, [1.0] * 4, 1)]
    expected, books = brute(rows, parts=4, entries=7)
    codes, found = compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), parts=4, entries=7)
    assert {r.vec_id: (r.code.hex(), r.error, r.label) for r in codes.collect()} == expected
    assert found.tolist() == books
    few, found = compress_vectors(spark.createDataFrame([rows[1], rows[1], (None, [3e38] * 8, None)], SCHEMA), parts=2)
    assert sorted(r.code.hex() for r in few.collect()) == ["0000", "0101", "0101"] and found.shape == (2, 2, 4)
    nothing, _ = compress_vectors(spark.createDataFrame(odd[:5], SCHEMA))
    assert nothing.collect() == []
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=3)
