"""BM25 search and fuzzy genre search against plain-Python versions of their rules."""

from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest

import brute
from reelspark.operators.text_index import TextIndex


def _bm25_expected(movies, queries, k1=1.2, b=0.75, n=100):
    docs = sorted({(m["mid"], m["name"], m["descri"]) for m in movies}, key=repr)
    fields = {"name": [brute.words(d[1]) for d in docs], "descri": [brute.words(d[2]) for d in docs]}
    stats = {}
    for f, toks in fields.items():
        df = collections.Counter()
        for t in toks:
            df.update(set(t))
        stats[f] = (df, sum(len(t) for t in toks) / len(docs))
    out = {}
    for q in queries:
        terms = set(brute.words(q))
        best: dict[int, float] = {}
        for i, d in enumerate(docs):
            score = 0.0
            for f, toks in fields.items():
                df, avgdl = stats[f]
                tf = collections.Counter(toks[i])
                s = 0.0
                for t in terms:
                    if tf[t]:
                        idf = math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5))
                        s += idf * tf[t] * (k1 + 1) / (tf[t] + k1 * (1 - b + b * len(toks[i]) / avgdl))
                score = max(score, s)
            if score > 0:
                best[d[0]] = max(best.get(d[0], 0.0), score)
        ranked = sorted(((round(s, 6), m) for m, s in best.items()), key=lambda x: (-x[0], x[1]))[:n]
        for rank, (s, m) in enumerate(ranked, 1):
            out[(q, rank)] = (m, s)
    return out


def test_search_reads_the_buckets_of_its_terms(spark, scratch):
    docs = spark.createDataFrame([(i, f"word{i} common") for i in range(200)], "doc long, text string")
    index = TextIndex(spark, scratch, buckets=32)
    index.build(docs, ["text"])
    query = spark.createDataFrame([("word7",)], "term string")
    assert [tuple(r) for r in index.read(query).collect()] == [("text", "word7", 7, 1)]
    assert index.terms.read(query).count() < 50 and index.terms.read().count() == 400
