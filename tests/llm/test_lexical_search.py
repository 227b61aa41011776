"""Ranked search against a direct score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from reelspark.llm.lexical_search import benchmark_matches, build_lexical_index, search_lexical_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def brute(docs, items, top=10):
    counts = [(i, Counter(terms_of(t))) for i, t in docs if i is not None and terms_of(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms_of(text))
    rows = []
    for item, terms in wanted.items():
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=str)


def search(spark, docs, items, scratch, block=500_000, **options):
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, m int").repartition(3)
    index = build_lexical_index(frame, f"{scratch}/{block}", block)
    found = search_lexical_index(index, spark.createDataFrame(items, "item_id int, text string"), **options)
    return sorted(map(tuple, found.collect()), key=str)


def made_up_rows():
    """Invented texts with copies, ties, odd characters and very different lengths."""
    rng = random.Random(11)
    words = ["The", "the", "É", "é", "x1", "ß\x85s", "a_b", "日本", "İ"] + [f"w{i}" for i in range(150)]
    docs = [(i * 13 % 400, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.choice([1, 3, 20, 20, 300])))) for i in range(400)]
    docs += [(1000 + i, "w1 w2 w3") for i in range(40)] + [(7, "w1 w2 w3"), (7, "w1 w2 w3"), (500, None), (501, ""), (502, "... --"), (None, "w1")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)]
    return docs, items + [(50, None), (51, "unknownword"), (52, "w1, w2; W3!"), (52, "w4"), (None, "the x1"), (53, "THE THE")]


def test_equals_brute_force(spark, scratch):
    docs, items = made_up_rows()
    expected = brute(docs, items)
    assert search(spark, docs, items, scratch) == expected
    assert search(spark, docs, items, scratch, block=200, pairs_at_once=100) == expected
    assert search(spark, docs, items, scratch, block=100, top=3) == brute(docs, items, 3)


def test_whole_tables(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted((tuple(r) for r in benchmark_matches(spark, small_dir).collect()), key=str) == brute(docs, items)


def test_nothing_to_search(spark, scratch):
    assert search(spark, [(1, None), (2, "..")], [(1, "a")], scratch) == []
    assert search(spark, [(1, "a b")], [(1, None), (2, "c")], scratch, block=9) == []
