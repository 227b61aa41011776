"""Vectors compressed to one short code: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks come from ball k-means. The vectors assigned to an entry form a ball around it, and only entries
within twice the ball's radius can take one of them away. A member closer than half the distance to the
nearest such neighbour is in the stable core and keeps its entry. The others lie in rings: a member at
distance d needs comparing with the entries within 2d of its own, and with no others. The result is exactly
that of comparing every part with every entry.

Components are whole numbers, so all distances and means are exact and do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

SCALE = 256
#: Scaled components beyond this count as this, so that sums of squares fit in 64 bits.
LIMIT = 1 << 26
ROWS_AT_ONCE = 4096


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, components`` (whole numbers) of the rows that hold a vector of finite numbers."""
    usable = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))  # NaN counts as larger than infinity
    scaled = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * SCALE))).cast("int")
    rows = vectors.filter((F.size("embedding") > 0) & F.forall("embedding", usable))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform("embedding", scaled).alias("components"))


def nearest_in_balls(points: np.ndarray, entries: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point and the squared distance to it; equal distances go to the lower number.

    ``owner`` is any earlier assignment; the better it is, the fewer comparisons are made.
    """
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    own = ((points - entries[owner]) ** 2).sum(axis=1)
    by_ball = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[by_ball], np.arange(len(entries) + 1))
    rings = np.zeros(len(points), dtype=np.int64)
    for ball in np.flatnonzero(np.diff(cuts)):
        members = by_ball[cuts[ball]:cuts[ball + 1]]
        reach = 4 * own[members]  # an entry further than twice a member's distance is further from the member than its own
        near = gaps[ball, neighbours[ball]]
        near = near[:np.searchsorted(near, reach.max(), side="right")]
        rings[members] = np.searchsorted(near, reach, side="right")
    # the nearest entry to any is itself (or an equal one), so a single candidate means the stable core
    moving = np.flatnonzero(rings > 1)
    best, distance = owner.copy(), own
    if len(moving):
        count = rings[moving]
        starts = np.cumsum(count) - count
        point = np.repeat(moving, count)
        candidate = neighbours[owner[point], np.arange(len(point)) - np.repeat(starts, count)]
        gap = ((points[point] - entries[candidate]) ** 2).sum(axis=1)
        distance[moving] = np.minimum.reduceat(gap, starts)
        candidate[gap > np.repeat(distance[moving], count)] = len(entries)
        best[moving] = np.minimum.reduceat(candidate, starts)
    return best, distance


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` with ``code`` (one byte per part) and ``error`` for ``codebooks`` (part, entry, position); an earlier code guides the search."""
    parts, _, width = codebooks.shape
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)
    again = "code" in rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                points = batch.column("components").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
                codes = np.zeros((batch.num_rows, parts), dtype=np.int64)
                if again:
                    codes[:] = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, parts)
                error = np.zeros(batch.num_rows, dtype=np.int64)
                for part in range(parts):
                    codes[:, part], distance = nearest_in_balls(points[:, part], shared.value[part], codes[:, part].copy())
                    error += distance
                code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(batch.select(["vec_id", "label", "components"]).columns + [code, pa.array(error)],
                                                 names=["vec_id", "label", "components", "code", "error"])

    kind = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(assign, f"vec_id long, label {kind}, components array<int>, code binary, error long")


def moved_codebooks(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            points = batch.column("components").flatten().to_numpy().reshape(-1, width)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, parts)
            cells = (codes + np.arange(parts) * entries).ravel()
            np.add.at(sums, cells, np.column_stack([points, np.ones(len(points), dtype=np.int64)]))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], names=["cell", "total"])

    sums = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    totals = rows.select("components", "code").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    for row in totals.collect():  # one row per component of the codebooks and per entry, at most
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), codebooks)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id, embedding, label``) and the codebooks (part, entry, position) they refer to.

    The codes have the columns ``vec_id, label, code`` (binary, a byte per part) and ``error``, the squared distance
    to the entries. Codebooks start as the vectors with the smallest ids and move ``rounds`` times.

    Null and empty vectors and those with null or non-finite components are left out, as are vectors of another length
    than the one with the smallest id; that length must be a multiple of ``parts``. With fewer than ``entries``
    vectors the codebooks are shorter. Rows that repeat an id are coded one by one; rows without id never start a codebook.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's number must fit in one byte")
    folder = work_dir(vectors.sparkSession, "vector-codes")
    rows = materialize(whole_vectors(vectors), f"{folder}/whole")
    first = rows.filter("vec_id is not null").orderBy("vec_id", "components").select("components").limit(entries)
    start = [r["components"] for r in first.collect()]
    if not start:
        none = rows.limit(0).select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.empty((parts, 0, 0), dtype=np.int64)
    length = len(start[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("components") == length)
    if len({len(s) for s in start}) > 1:
        start = [r["components"] for r in rows.filter("vec_id is not null").orderBy("vec_id", "components").limit(entries).collect()]
    codebooks = np.array(start, dtype=np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2)
    for number in range(rounds):
        rows = materialize(encode(rows, codebooks), f"{folder}/{number}")
        codebooks = moved_codebooks(rows, codebooks)
    return materialize(encode(rows, codebooks).drop("components"), f"{folder}/codes"), codebooks


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable vector of ``embeddings``, with the error summed per label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"]))
    # stored, so that Spark knows the size of this table (one row per label) when it plans the join
    totals = materialize(codes.groupBy("label").agg(F.sum("error").alias("label_error")), work_dir(spark, "vector-codes", "labels"))
    totals = totals.withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, codes["label"].eqNullSafe(totals["of_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
