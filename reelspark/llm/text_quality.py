"""Quality scores of texts from a linear classifier over hashed word n-grams.

A text is cut into words and runs of punctuation; each token and each pair of neighbours falls into one of a
fixed number of buckets, and the score is the logistic function of the sparse dot product of bucket shares
and learned weights. The weights come from follow-the-regularised-leader updates, one labelled text at a
time: each bucket has its own learning rate, and buckets without clear evidence keep the weight zero.

Labelled texts are dealt by hash into groups of bounded size, each group trains a model of its own in a task, and
the models' mean is the classifier. Only bucket weights, never texts, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.words import GAP, WordBuffer, chunks, mix
from reelspark.sources.tables import read_table

PUNCTUATION = np.array([0x20 < b < 0x80 and not chr(b).isalnum() for b in range(256)])
KINDS = np.where(GAP, 0, np.where(PUNCTUATION, 1, 2)).astype(np.int8)
BUCKETS = 1 << 18
FOLDS, HELD_OUT = 4, 2


class TokenBuffer(WordBuffer):
    """Texts cut into words and runs of punctuation: ``a, b!!`` holds ``a`` ``,`` ``b`` ``!!``."""

    def __init__(self, texts: list[bytes]):
        sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.data = b" " + b"\n".join(texts) + b" " * 9
        self.bytes = np.frombuffer(self.data, dtype=np.uint8)
        kinds = KINDS[self.bytes]
        edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        inside = kinds[edges] > 0
        self.starts, self.ends = edges[inside], edges[1:][inside[:-1]]
        self.counts = np.diff(np.searchsorted(self.starts, np.cumsum(sizes), side="right"), prepend=0)
        self.hashes = self._hash()


def hashed_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every token and of every pair of neighbouring tokens.

    A pair is hashed by the difference of its tokens, so that all doubled words share one bucket.
    """
    tokens = TokenBuffer(texts)
    starts, owners = tokens.window_starts(2)
    pairs = mix(tokens.hashes[starts + 1] - tokens.hashes[starts] + np.uint64(1))
    owner = np.concatenate([np.repeat(np.arange(len(texts)), tokens.counts), owners])
    return owner, (np.concatenate([tokens.hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def text_vectors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse vectors of unit length: text number, bucket and value, ordered by text. Repeats count logarithmically."""
    owner, bucket = hashed_ngrams(texts)
    cells, repeats = np.unique(owner * BUCKETS + bucket, return_counts=True)
    owner, values = cells // BUCKETS, np.log1p(repeats)
    norms = np.sqrt(np.bincount(owner, values ** 2, len(texts)))
    return owner, cells % BUCKETS, values / norms[owner]


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int, rate: float = 2.0,
             smoothing: float = 1.0, l1: float = 0.2, l2: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression after ``passes`` over ``rows``, each the bucket numbers and values of one text.

    The last weight is the bias. Each update adds a row's gradient to the buckets it holds; a weight is the
    minimum of all gradients so far plus penalties, so it stays zero until they exceed ``l1``.
    """
    pull, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for (at, values), label in zip(rows, labels):
            at, values = np.append(at, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ values, -50, 50))) - label) * values
            more = squares[at] + slope ** 2
            pull[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    return weights(slice(None))


def _known_labels(labels: DataFrame) -> DataFrame:
    """One label per document; ids with null or contradicting labels are left out."""
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).dropna()
    rows = rows.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    return rows.filter("quality = most and quality in (0, 1)").drop("most")


def train_text_quality(docs: DataFrame, labels: DataFrame, max_texts: int = 200_000, group_bytes: int = 8_000_000,
                       passes: int = 6) -> np.ndarray:
    """Bucket weights and bias learned from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, quality``) marks 0 or 1.

    Of more than about ``max_texts`` labelled documents, a share chosen by a hash of their ids is used. Each
    task trains on about ``group_bytes`` of text, which bounds its memory. Null texts count as empty. Without
    any label all weights are zero, so that every text scores one half.
    """
    known = _known_labels(labels)
    share = max_texts / max(known.count(), max_texts)
    known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.join(F.broadcast(known), "doc_id")  # at most about max_texts ids
    groups = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes) + 1

    def train(group: pa.Table) -> pa.Table:
        order = np.argsort(mix(group["doc_id"].to_numpy().astype(np.uint64)), kind="stable")
        texts = group["text"].cast(pa.large_binary()).to_pylist()
        owner, bucket, values = text_vectors([texts[i] for i in order])
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
        vectors = [(bucket[a:b], values[a:b]) for a, b in zip(cuts, cuts[1:])]
        weights = fit_ftrl(vectors, group["quality"].to_numpy()[order], passes)
        used = np.flatnonzero(weights)
        return pa.table({"bucket": pa.array(used, pa.int32()), "weight": pa.array(weights[used], pa.float64())})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(groups)))
    fitted = dealt.groupBy("part").applyInArrow(train, "bucket int, weight double")
    weights = np.zeros(BUCKETS + 1)
    for row in fitted.groupBy("bucket").agg(F.sum("weight").alias("weight")).collect():  # one row per bucket at most
        weights[row["bucket"]] = row["weight"] / groups
    return weights


def text_quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: more likely good) per row of ``docs``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text", 2_000_000):
            owner, bucket, values = text_vectors(texts)
            total = np.bincount(owner, shared.value[bucket] * values, len(texts)) + shared.value[-1]
            scores = pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose labels took no part in training.

    A text is called good from a score of 0.7, since letting junk into a corpus costs more than losing a text.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).filter(~held_out)
    return text_quality_scores(docs, train_text_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
