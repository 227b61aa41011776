"""Toxicity scores from confirmed toxic examples and unlabelled text.

Confirmed examples are few and say nothing about the rest, so the classifier is trained by non-negative
positive-unlabelled learning: the risk on clean text is estimated as the risk on unlabelled text less the
share that toxic text contributes at the known class prior, and is not allowed to fall below zero.

The model is a linear classifier in NumPy over the presence of words and word beginnings, so inflected
and compounded forms of an insult count with its stem. Spark selects the terms, collects a bounded sample
of training rows that hold only those terms, and scores all texts in their partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.words import chunks
from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

STEMS = (4, 5, 6)
FOLDS = 5


def terms(text: bytes) -> set[str]:
    """Distinct lower-case words of a text without punctuation at their ends, and their beginnings (``stem*``)."""
    words = {w.strip(".,;:!?\"'()[]{}<>*#$%&|-_") for w in set(text.decode().lower().split())}
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEMS)) - {""}


@dataclass
class ToxicityModel:
    """Weights by term and a bias; a score is the logistic function of their sum over the terms present."""

    weights: dict[str, float]
    bias: float

    def score(self, text: bytes) -> float:
        total = self.bias + sum(self.weights.get(t, 0.0) for t in terms(text))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit_non_negative_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                        rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier that minimise the non-negative positive-unlabelled risk.

    The loss is the sigmoid of the score, which is bounded, so a prior that is somewhat off shifts few
    texts. While the estimated risk on clean text is negative, steps go against its gradient, which undoes
    the overfitting that made it so.
    """
    n = positive.shape[1]
    theta, mean, square = np.zeros(n + 1, dtype=np.float32), np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        as_toxic = [1 / (1 + np.exp(-np.clip(rows @ theta[:n] + theta[n], -50, 50))) for rows in (positive, unlabelled)]
        on_positive, on_unlabelled = (p * (1 - p) / len(p) for p in as_toxic)
        if as_toxic[1].mean() >= prior * as_toxic[0].mean():
            pulls = -2 * prior * on_positive, on_unlabelled
        else:
            pulls = prior * on_positive, -on_unlabelled
        slope = np.append(positive.T @ pulls[0] + unlabelled.T @ pulls[1], pulls[0].sum() + pulls[1].sum())
        slope[:n] += decay * theta[:n]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        theta = (theta - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return theta[:n], float(theta[n])


def _sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` ids, always the same ones for the same table."""
    return rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def train_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, max_positive: int = 4000,
                   max_unlabelled: int = 12000, max_terms: int = 1000,
                   min_lift: float = 4.0) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` (``doc_id, toxic``) confirms as toxic, and on unlabelled texts.

    The sample is bounded by ``max_positive`` and ``max_unlabelled`` texts and ``max_terms`` terms. A term
    counts if it occurs in three confirmed texts, and more often than in unlabelled ones by ``min_lift``
    standard errors. ``prior`` is the share of toxic texts; by default the
    share among all labels given. Labels that are null, contradict each other or name no document are
    ignored. Without any confirmed text, the model scores all texts by the prior alone (0.1 without labels).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    known = known.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).filter("toxic = most")
    known = known.join(rows.select("doc_id"), "doc_id", "left_semi")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0]
    prior = min(max(0.1 if prior is None else float(prior), 0.001), 0.999)
    positive = _sample(known.filter("toxic = 1"), max_positive).withColumn("positive", F.lit(True))
    unlabelled = rows.select("doc_id").join(known, "doc_id", "left_anti")
    chosen = positive.unionByName(_sample(unlabelled, max_unlabelled).withColumn("positive", F.lit(False)))

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            found = pa.array([sorted(terms(t)) for t in texts], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("positive"), found], names=["positive", "terms"])

    sample = rows.join(F.broadcast(chosen), "doc_id").select("positive", "text")  # bounded by the two limits
    sample = materialize(sample.mapInArrow(list_terms, "positive boolean, terms array<string>"), work_dir(spark, "toxicity", "sample"))
    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    share = F.col("n") / sum(sizes.values())
    spread = F.sqrt(share * (1 - share) * (1 / sizes[True] + 1 / sizes[False]))
    top = (
        sample.select("positive", F.explode("terms").alias("term")).groupBy("term")
        .agg(F.count_if("positive").alias("hits"), F.count("*").alias("n"))
        .filter(F.col("hits") >= 3)
        .withColumn("lift", F.try_divide(F.col("hits") / sizes[True] - (F.col("n") - F.col("hits")) / sizes[False], spread))  # null if in all texts
        .filter(F.col("lift") >= min_lift).orderBy(F.desc("lift"), "term").limit(max_terms).select("term").collect()
    )
    names = {r["term"]: i for i, r in enumerate(top)}

    def list_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([[names[t] for t in row if t in names] for row in batch.column("terms").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("positive"), found], names=["positive", "present"])

    present = {True: [], False: []}
    for row in sample.mapInArrow(list_columns, "positive boolean, present array<int>").toLocalIterator():
        present[row["positive"]].append(row["present"])
    matrices = []
    for kind in (True, False):
        matrix = np.zeros((len(present[kind]), len(names)), dtype=np.float32)
        for i, columns in enumerate(sorted(present[kind])):
            matrix[i, columns] = 1
        matrices.append(matrix)
    weights, bias = fit_non_negative_pu(*matrices, prior)
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: more likely toxic) per row of ``docs``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            scores = pa.array([shared.value.score(t) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            yield batch.filter(pa.array([shared.value.score(t) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fold(doc_id: str = "doc_id"):
    """Fold number of a document, 0 to 4, from the CRC-32 of its id; fold 0 is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def trained_on_folds(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that has seen no text and no label of fold 0."""
    return train_toxicity(docs.filter(fold() != 0), labels.filter(fold() != 0))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose fold took no part in training."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    model = trained_on_folds(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
