"""Quality classifier: held-out accuracy, n-gram buckets against plain Python, and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelspark.llm.text_quality import (BUCKETS, TokenBuffer, fit_ftrl, scored_documents, text_quality_scores, text_vectors,
                                        train_text_quality)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = scored_documents(spark, folder).cache()
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = [tuple(r) for r in rows.filter("held_out").join(labels, "doc_id").select("quality", "predicted", "score").collect()]
    assert all(0 <= s <= 1 and p == int(s >= 0.7) for _, p, s in held)
    good, bad = ([s for q, _, s in held if q == kind] for kind in (1, 0))
    assert np.mean([s >= 0.7 for s in good]) >= 0.99 and np.mean([s < 0.7 for s in bad]) >= 0.9
    assert np.mean([a > b for a in good for b in bad]) >= 0.98


def test_tokens_and_vectors_equal_plain_python():
    texts = ["Ouh&&& the the, the!! é|x", "", "  \n", "a", "!!", "don't a a a", "ß x" * 3]
    expected = [re.findall(r"[!-/:-@\[-`{-~]+|[^\x20\x09-\x0D!-/:-@\[-`{-~]+", t) for t in texts]
    tokens = TokenBuffer([t.encode() for t in texts])
    found = [tokens.data[a:b].decode() for a, b in zip(tokens.starts, tokens.ends)]
    assert found == sum(expected, []) and tokens.counts.tolist() == list(map(len, expected))
    owner, _, values = text_vectors([t.encode() for t in texts])
    for i, words in enumerate(expected):
        pairs = [(a, b) if a != b else "doubled" for a, b in zip(words, words[1:])]
        counts = np.log1p(sorted((Counter(words) + Counter(pairs)).values()))
        assert np.allclose(sorted(values[owner == i]), counts / np.linalg.norm(counts) if len(counts) else counts)


def test_learner_separates_rows_by_their_buckets():
    rng = np.random.default_rng(3)
    rows = [(np.append(rng.choice(1000, 20, replace=False), 5000 + i % 2), np.full(21, 21 ** -0.5)) for i in range(600)]
    weights = fit_ftrl(rows, np.arange(600) % 2, 5)
    assert weights[5001] > 1 and weights[5000] < -1 and len(weights) == BUCKETS + 1
    assert all((weights[at] @ values + weights[-1] > 0) == i % 2 for i, (at, values) in enumerate(rows))


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame(
        [(i, ("fine words here" if i % 2 else "### junk ###") + f" {i}", 0) for i in range(60)]
        + [(60, None, 1), (61, "", None), (None, "fine words " * 100_000, 1), (3, "fine words here 3", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(60, 1), (41, 0), (41, 1), (None, 1), (43, None), (45, 7), (999, 1)],
                                   "doc_id long, quality int")
    for size in (8_000_000, 300):  # one group, and several with a model each
        rows = text_quality_scores(docs, train_text_quality(docs, labels, group_bytes=size, passes=20)).collect()
        scores = {r.doc_id: r.score for r in rows}
        assert len(rows) == 64 and all(0 <= s <= 1 for s in scores.values())
        assert min(scores[i] for i in range(41, 60, 2)) > max(scores[i] for i in range(40, 60, 2))
        assert scores[60] == scores[61]
    untrained = train_text_quality(docs, labels.filter(F.lit(False)))
    assert {r.score for r in text_quality_scores(docs, untrained).collect()} == {0.5}
    assert text_quality_scores(docs.limit(0), untrained).collect() == []
