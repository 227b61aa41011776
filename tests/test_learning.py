"""Factor models, k-means and word vectors: exact arithmetic where it exists, properties elsewhere."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.operators import clustering as km
from reelspark.operators import embeddings as emb
from reelspark.plans import learning


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(c, 1.0, size=(60, 3)) for c in ([0, 0, 0], [8, 0, 0], [0, 8, 0], [0, 0, 8])])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "ucpu double, mem double, rqt double")
    cols = ["ucpu", "mem", "rqt"]
    start = km.first_distinct_points(df, cols, 4)
    labelled, final = km.lloyd(df, cols, start, 20)
    centres = np.array(sorted(map(tuple, pts))[:4])
    for _ in range(20):
        d = ((pts[:, None, :] - centres[None]) ** 2).sum(-1)
        lab = d.argmin(1)
        moved = np.array([pts[lab == k].mean(0) if (lab == k).any() else centres[k] for k in range(4)])
        if np.array_equal(moved, centres):
            break
        centres = moved
    got = {tuple(round(x, 9) for x in (r["ucpu"], r["mem"], r["rqt"])): r["cluster"] for r in labelled.collect()}
    exp = {tuple(round(x, 9) for x in p): int(k) for p, k in zip(pts, lab)}
    assert got == exp
    assert np.allclose(np.array(final), centres)


def test_kmeans_hand_case(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    labelled, final = km.lloyd(df, ["x", "y"], [[0.0, 0.0], [10.0, 0.0]], 20)
    assert sorted(map(tuple, final)) == [(0.0, 1.0), (10.0, 1.0)]
    assert labelled.agg(F.sum("dist2")).first()[0] == pytest.approx(4.0)


def test_grouped_two_means_separates_each_group(spark):
    rows = [("u1", f"g{i}", [float(i % 2 * 10), 0.0], float(i)) for i in range(10)]
    rows += [("u2", f"h{i}", [1.0, 1.0], 1.0) for i in range(4)]
    df = spark.createDataFrame(rows, "url string, gid string, features array<double>, rqt double")
    out = km.number_by_mean(km.grouped_two_means(df, "url", "features", "gid"), "url", "rqt")
    got = {r["gid"]: r["cluster"] for r in out.collect()}
    assert {got[f"g{i}"] for i in range(0, 10, 2)} == {0} and {got[f"g{i}"] for i in range(1, 10, 2)} == {1}
    assert {got[f"h{i}"] for i in range(4)} == {0}


def test_documents_are_means_of_word_vectors(spark):
    # made-up token lists, with a repeated token, two equal lists, a word that stands alone and no words at all
    docs = spark.createDataFrame([(1, ["a", "b", "b"]), (2, ["c"]), (3, ["a", "b", "b"]), (4, ["d", "a"]), (5, []), (6, None)],
                                 "gid bigint, tokens array<string>")
    vectors = emb.fit_word_vectors(docs)
    words = {r["word"]: np.array(r["vector"]) for r in vectors.collect()}
    got = {r["gid"]: np.array(r["vector"]) for r in emb.embed(vectors, docs).collect()}
    assert words.keys() == {"a", "b", "c", "d"} and got.keys() == {1, 2, 3, 4}
    assert np.allclose(got[1], (words["a"] + 2 * words["b"]) / 3)
    assert np.array_equal(got[1], got[3]) and all(len(v) == 10 and np.isfinite(v).all() and v.any() for v in got.values())
    assert emb.fit_word_vectors(docs.filter("gid > 4")).count() == 0


def test_words_used_alike_have_similar_vectors(spark):
    # made-up sentences over two sets of words that never stand together
    rng = np.random.default_rng(3)
    topics = [[f"{t}{i}" for i in range(8)] for t in "xy"]
    rows = [([str(w) for w in rng.choice(topics[n % 2], 6)],) for n in range(400)]
    words = {r["word"]: np.array(r["vector"]) for r in emb.fit_word_vectors(spark.createDataFrame(rows, "tokens array<string>")).collect()}
    cosine = lambda a, b: words[a] @ words[b] / np.linalg.norm(words[a]) / np.linalg.norm(words[b])
    within = [cosine(a, b) for t in topics for a in t for b in t if a < b]
    across = [cosine(a, b) for a in topics[0] for b in topics[1]]
    assert min(within) > max(across)


def _means(tokens, words):
    return np.mean([words[t] for t in tokens], axis=0)


@pytest.mark.parametrize("job, key", [(learning.embed_messages, "gid"), (learning.word2vec_example_job, "mid")])
def test_embedding_jobs_use_their_saved_vectors(spark, data_root, scratch, job, key):
    rows = job(spark, os.path.join(data_root, "sf0.001"), scratch).collect()
    words = {r["word"]: np.array(r["vector"]) for r in spark.read.parquet(f"{scratch}/word_vectors").collect()}
    table = "message_tokens" if key == "gid" else "description_tokens"
    tokens = [(r[key], r["tokens"]) for r in spark.read.parquet(f"{scratch}/{table}").collect() if r["tokens"]]
    assert {w for _, t in tokens for w in t} == words.keys()
    want = sorted((k, *np.round(_means(t, words), 6)) for k, t in tokens)
    got = sorted((r[key], *np.round(r["vector"], 6)) for r in rows)
    assert len(got) == len(want) > 0 and [g[0] for g in got] == [w[0] for w in want]
    assert np.allclose([g[1:] for g in got], [w[1:] for w in want], atol=1e-5)


def test_log_anomaly_job_follows_its_steps(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    rows = learning.log_anomaly_job(spark, tables, scratch).collect()
    tokens = {r["gid"]: r["tokens"] for r in spark.read.parquet(f"{scratch}/message_tokens").collect() if r["tokens"]}
    words = {r["word"]: np.array(r["vector"]) for r in spark.read.parquet(f"{scratch}/word_vectors").collect()}
    perf = [r for r in spark.read.parquet(os.path.join(tables, "perf_docs.parquet")).collect() if r["gid"] in tokens]
    by_url: dict[str, list] = {}
    for r in perf:
        if r["url"] is not None and r["rqt"] is not None:
            by_url.setdefault(r["url"], []).append(r["rqt"])
    top = sorted(by_url, key=lambda u: (-np.mean(by_url[u]), u))[:10]
    assert sorted(r["gid"] for r in rows) == sorted(r["gid"] for r in perf if r["url"] in top) and rows
    # the written features are the scaled metrics and the message vector
    stats = {c: (np.mean(v), np.std(v, ddof=1)) for c in learning.METRICS for v in [[r[c] for r in perf if r[c] is not None]]}
    stored = spark.read.parquet(f"{scratch}/clustered_requests").collect()
    assert len(stored) == len(rows)
    for r in stored:
        scaled = [0.0 if r[c] is None else (r[c] - stats[c][0]) / stats[c][1] for c in learning.METRICS]
        assert np.allclose(r["features"], [*scaled, *_means(tokens[r["gid"]], words)], atol=1e-6)
    for url in top:
        groups = [[r["rqt"] for r in rows if r["url"] == url and r["prediction"] == k and r["rqt"] is not None] for k in (0, 1)]
        assert groups[0] and (not groups[1] or np.mean(groups[0]) <= np.mean(groups[1]))


def test_requests_without_words_are_clustered(spark, data_root, scratch):
    # made-up request: the slowest of all, with a message of punctuation only
    for name, changes in [("perf_docs", {"url": "/wordless", "rqt": 1e4}), ("server_docs", {"log_content": "* , *"})]:
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        odd = table.limit(1).withColumns({c: F.lit(v) for c, v in {"gid": "wordless", **changes}.items()})
        table.unionByName(odd).write.parquet(f"{scratch}/{name}.parquet")
    rows = learning.log_anomaly_job(spark, scratch, f"{scratch}/out").filter("gid = 'wordless'").collect()
    assert [r["url"] for r in rows] == ["/wordless"]
    stored = spark.read.parquet(f"{scratch}/out/clustered_requests").filter("gid = 'wordless'").first()
    assert stored["features"][3:] == [0.0] * 10


def test_kmeans_example_properties(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = learning.kmeans_example_job(spark, tables).collect()
    pts = np.array([[r["ucpu"], r["mem"], r["rqt"]] for r in rows])
    total = sum(r["dist2"] for r in rows)
    assert {r["cluster"] for r in rows} <= {0, 1}
    assert total <= ((pts - pts.mean(0)) ** 2).sum() + 1e-6
    # each point's cluster is the nearer centre
    centres = np.array([pts[[r["cluster"] == k for r in rows]].mean(0) for k in (0, 1)])
    d = ((pts[:, None, :] - centres[None]) ** 2).sum(-1)
    assert (d.argmin(1) == np.array([r["cluster"] for r in rows])).mean() > 0.99


def test_kmeans_request_metrics_matches_numpy(spark, data_root):
    import pyarrow.parquet as pq
    tables = os.path.join(data_root, "sf0.01")
    docs = pq.read_table(os.path.join(tables, "perf_docs.parquet"), columns=["ucpu", "mem", "rqt"]).to_pylist()
    pts = np.array([[d["ucpu"], d["mem"], d["rqt"]] for d in docs
                    if None not in (d["ucpu"], d["mem"], d["rqt"])])
    centres = np.array(sorted(set(map(tuple, pts)))[:4])
    prev = None
    for _ in range(20):
        d = ((pts[:, None, :] - centres[None]) ** 2).sum(-1)
        lab = d.argmin(1)
        if prev is not None and np.array_equal(lab, prev):
            break
        prev = lab
        centres = np.array([pts[lab == k].mean(0) if (lab == k).any() else centres[k] for k in range(4)])
    got = learning.kmeans_request_metrics(spark, tables).collect()
    want = {}
    for p, k in zip(pts, lab):
        want.setdefault(tuple(p), set()).add(int(k))
    assert len(got) == len(pts)
    assert all(r["cluster"] in want[(r["ucpu"], r["mem"], r["rqt"])] for r in got)
    dist = {tuple(p): ((p - centres[k]) ** 2).sum() for p, k in zip(pts, lab)}
    assert all(abs(r["dist2"] - dist[(r["ucpu"], r["mem"], r["rqt"])]) < 1e-6 * max(1, r["dist2"]) for r in got)
