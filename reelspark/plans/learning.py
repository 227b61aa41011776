"""Embedding and clustering jobs: message embeddings, k-means examples and request clustering."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import clustering as km
from reelspark.operators import embeddings as emb
from reelspark.operators import requests as rq
from reelspark.plans.common import Inputs, Outputs
from reelspark.plans.logs import PERF_DOC_COLUMNS, SERVER_DOC_COLUMNS
from reelspark.session import materialize, work_dir

METRICS = ["ucpu", "mem", "rqt"]


def _message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    server = Inputs(spark, tables_dir)("server_docs", *SERVER_DOC_COLUMNS)
    return rq.digest_tokens(rq.message_digests(server))


def embed_messages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn 10-value word vectors from request message tokens; embed each request as its tokens' mean."""
    out = Outputs(spark, "embed_messages", output_dir)
    tokens = out.write_read("message_tokens", _message_tokens(spark, tables_dir)) \
        .filter(F.size("tokens") > 0)
    words = out.write_read("word_vectors", emb.fit_word_vectors(tokens))
    return emb.embed(words, tokens).select("gid", "vector")


def word2vec_example_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Embed movie descriptions with learned word vectors, save the vectors, reload them and embed again."""
    out = Outputs(spark, "word2vec_example_job", output_dir)
    movies = Inputs(spark, tables_dir)("movies", "mid", "descri").filter(F.col("descri").isNotNull())
    docs = movies.select("mid", emb.prose_tokens("descri").alias("tokens")).filter(F.size("tokens") > 0)
    docs = out.write_read("description_tokens", docs)
    words = out.write_read("word_vectors", emb.fit_word_vectors(docs))
    out.write("first_embedding", emb.embed(words, docs).select("mid", "vector"))
    reloaded = spark.read.parquet(out.path("word_vectors"))
    return emb.embed(reloaded, docs).select("mid", "vector")


def kmeans_request_metrics(spark: SparkSession, tables_dir: str, k: int = 4, max_steps: int = 20) -> DataFrame:
    """Cluster request (ucpu, mem, rqt) into k groups by Lloyd steps from the first k distinct points."""
    points = Inputs(spark, tables_dir)("perf_docs", *METRICS).dropna(subset=METRICS)
    start = km.first_distinct_points(points, METRICS, k)
    labelled, _ = km.lloyd(points, METRICS, start, max_steps)
    return labelled.select(*METRICS, "cluster", "dist2")


def kmeans_example_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       k: int = 2, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """Points written as space-separated text, read back as vectors, clustered by MLlib k-means (random start).

    The model is saved, reloaded, and the reloaded model labels the points.
    """
    out = Outputs(spark, "kmeans_example_job", output_dir)
    points = Inputs(spark, tables_dir)("perf_docs", *METRICS).dropna(subset=METRICS)
    text = points.select(F.concat_ws(" ", *[F.col(c).cast("string") for c in METRICS]).alias("value"))
    path = out.write("points_text", text, fmt="text")
    vectors = load_vectors(spark.read.text(path))
    model = km.fit_kmeans(vectors, k, max_iter, seed)
    model.write().overwrite().save(out.path("kmeans_model"))
    reloaded = KMeansModel.load(out.path("kmeans_model"))
    scored = km.assign_with_model(reloaded, vectors)
    return scored.select(*[F.col("values")[i].alias(c) for i, c in enumerate(METRICS)], "cluster", "dist2")


def load_vectors(lines: DataFrame, col: str = "value", label_last: bool = False) -> DataFrame:
    """Whitespace-separated numbers per line to ``values`` (array<double>) and an MLlib vector.

    With ``label_last`` the last number of a line becomes ``label`` instead.
    """
    values = F.transform(F.filter(F.split(F.trim(F.col(col)), r"\s+"), lambda t: t != ""),
                         lambda t: t.try_cast("double"))
    parsed = lines.select(values.alias("values")).filter(
        (F.size("values") > int(label_last)) & F.forall("values", lambda v: v.isNotNull()))
    if label_last:
        parsed = parsed.select(F.element_at("values", -1).alias("label"), F.slice("values", 1, F.size("values") - 1).alias("values"))
    return km.to_vectors(parsed, "values")


INPUTS = ["ucpu", "mem", "sqlc", "sqlt", "rps"]


def slow_request_model_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, steady: float = 5.0) -> DataFrame:
    """Learn from earlier days which requests take more than three seconds, and score those of the latest day.

    Inputs are the metrics other than the response time, on a scale that tames large values, whether each is missing, and how often
    requests to the same path were slow before (drawn towards the overall share as if by ``steady`` further requests). The
    training points are written as lines of numbers, label last, and the model learns from the lines read back.
    """
    out = Outputs(spark, "slow_request_model_job", output_dir)
    finite = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))
    perf = Inputs(spark, tables_dir)("perf_docs", "gid", "url", "timestamp", "rqt", *INPUTS)
    day = F.to_date(rq.doc_time("timestamp")).alias("day")
    rows = perf.filter(finite(F.col("rqt"))).withColumn("slow", F.col("rqt") > 3).withColumn("day", day).filter("day is not null")
    path = F.substring_index(F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Z]+\s+|\s+HTTP/[0-9.]+$", ""), "?", 1)
    rows = materialize(rows.withColumn("path", path), work_dir(spark, "requests"))
    last = rows.agg(F.max("day")).first()[0]
    past = rows.filter(F.col("day") < F.lit(last))
    share = past.agg(F.avg(F.col("slow").cast("double"))).first()[0]
    if share is None:
        return rows.limit(0).select("gid", "url", "rqt", "slow", F.lit(0.0).alias("probability"))

    before = past.groupBy("path").agg(F.count(F.lit(1)).alias("seen"), F.count_if("slow").alias("was_slow"))
    known = rows.join(before, "path", "left").withColumn("slow_path", (F.coalesce("was_slow", F.lit(0)) + steady * share) / (F.coalesce("seen", F.lit(0)) + steady))
    numbers = [F.when(finite(F.col(c)), F.asinh(F.col(c).cast("double"))).otherwise(0.0) for c in INPUTS] + [
        F.when(finite(F.col(c)), 0.0).otherwise(1.0) for c in INPUTS] + [F.col("slow_path")]
    known = known.withColumn("numbers", F.array(*numbers))
    text = F.concat_ws(" ", F.transform("numbers", lambda x: x.cast("string")), F.col("slow").cast("int").cast("string"))
    lines = out.write("training_points", known.filter(F.col("day") < F.lit(last)).select(text.alias("value")), fmt="text")
    model = LogisticRegression(maxIter=50, regParam=1e-3).fit(load_vectors(spark.read.text(lines), label_last=True))
    model.write().overwrite().save(out.path("model"))
    latest = km.to_vectors(known.filter(F.col("day") == F.lit(last)), "numbers")
    scored = model.transform(latest).withColumn("probability", vector_to_array("probability")[1])
    return out.write_read("scored_requests", scored.select("gid", "url", "rqt", "slow", "probability"))


def log_anomaly_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    n_urls: int = 10, max_steps: int = 20) -> DataFrame:
    """Cluster the requests of the ten slowest URLs by scaled metrics plus a message embedding.

    Steps: message digests and tokens per request, 10-value word vectors
    (saved; zeros for messages without a word), inner join with the requests, z-scores of ucpu, mem and rqt
    over the joined rows, the ten URLs of highest mean rqt, then a separate
    2-means per URL on the 13 features, clusters numbered by ascending mean rqt.
    """
    read = Inputs(spark, tables_dir)
    out = Outputs(spark, "log_anomaly_job", output_dir)
    perf = read("perf_docs", *PERF_DOC_COLUMNS).filter(F.col("gid").isNotNull())
    tokens = out.write_read("message_tokens", _message_tokens(spark, tables_dir))
    words = out.write_read("word_vectors", emb.fit_word_vectors(tokens.filter(F.size("tokens") > 0)))
    vectors = emb.embed(words, tokens, keep_all=True).select("gid", F.col("vector").alias("embedding"))
    joined = out.write_read("joined_requests", perf.join(vectors, "gid").select(
        "gid", "url", "rqt", "ucpu", "mem", "embedding"))
    z = rq.zscore_columns(joined, METRICS)
    features = F.concat(F.array(*[F.coalesce(z[c], F.lit(0.0)) for c in METRICS]), F.col("embedding"))
    top = rq.slowest_urls(joined, n_urls).select("url")
    chosen = joined.join(F.broadcast(top), "url").withColumn("features", features)
    labelled = km.grouped_two_means(chosen, "url", "features", "gid", max_steps)
    labelled = km.number_by_mean(labelled, "url", "rqt")
    result = labelled.select("gid", "url", "rqt", "ucpu", "mem", "features",
                             F.col("cluster").cast("int").alias("prediction"))
    result = out.write_read("clustered_requests", result)
    return result.select("gid", "url", "rqt", "ucpu", "mem", "prediction")
