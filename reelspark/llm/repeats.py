"""Removal of word passages that an earlier document already holds.

Windows of ``window`` consecutive words are compared across the whole corpus. Consecutive windows that
share a minimiser (the smallest hash among their short word groups) travel together as one packed piece
of text to the bucket of that minimiser; equal windows always share it, so each bucket finds all copies
of its windows by sorting them.

Copies inside one chunk of input are settled before anything travels: only the windows of the smallest
document of a chunk go on. A passage held by a third of all documents therefore reaches its bucket once
per chunk, not once per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.words import WordBuffer, chunks, window_hashes
from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

LAST = (1 << 63) - 1
OTHER_BASE = 0xD6E8FEB86659FD93
SPAN_FIELDS = ("owner", "text_key", "first_word", "end_word")
TRAVEL_SCHEMA = "bucket int, spans binary, packed binary"
SPAN_SCHEMA = "owner long, text_key long, first_word long, end_word long"


def smallest_owner(one: np.ndarray, two: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each window (named by two hashes), the smallest owner among all equal windows."""
    if not len(one):
        return owner
    order = np.argsort(one)
    same = one[order][1:] == one[order][:-1]
    if (same & (two[order][1:] != two[order][:-1])).any():  # two windows share the first hash only
        order = np.lexsort((two, one))
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
    begins = np.concatenate([[0], np.flatnonzero(~same) + 1])
    least = np.minimum.reduceat(owner[order], begins)
    result = np.empty_like(owner)
    result[order] = np.repeat(least, np.diff(begins, append=len(order)))
    return result


def runs(at: np.ndarray, *labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of consecutive positions whose labels are equal."""
    if not len(at):
        return at, at
    cut = np.diff(at) != 1
    for label in labels:
        cut |= label[1:] != label[:-1]
    cut = np.flatnonzero(cut)
    return np.concatenate([[0], cut + 1]), np.concatenate([cut, [len(at) - 1]])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _pack(window: int, group: int, buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch, texts in chunks(batches, "text"):
            owners = batch.column("owner").to_numpy(zero_copy_only=False)
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            words = WordBuffer(texts)
            at, text_no = words.window_starts(window)
            if not len(at):
                continue
            owner = owners[text_no]
            one = window_hashes(words.hashes, window)[at]
            two = window_hashes(words.hashes, window, OTHER_BASE)[at]
            settled = smallest_owner(one, two, owner) < owner
            offset = np.cumsum(words.counts) - words.counts
            rows = []

            def spans(positions: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
                no = text_no[positions[first]]
                begin = at[positions[first]] - offset[no]
                return np.stack([owners[no], keys[no], begin, begin + last - first + window])

            done = np.flatnonzero(settled)
            if len(done):
                table = spans(done, *runs(at[done], text_no[done]))
                rows.append((int(table[0, 0] % buckets), table.astype("<i8").tobytes(), None))
            left = np.flatnonzero(~settled)
            smallest = sliding_min(window_hashes(words.hashes, group), window - group + 1)[at[left]]
            first, last = runs(at[left], text_no[left], smallest)
            bucket = (smallest[first] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, last, bucket = first[order], last[order], bucket[order]
            table = spans(left, first, last).astype("<i8")
            begins, ends = words.starts[at[left[first]]], words.ends[at[left[last]] + window - 1]
            pieces = [words.data[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
            edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                rows.append((int(bucket[a]), table[:, a:b].tobytes(), squeeze(b"\n".join(pieces[a:b]))))
            for i in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[i:i + 1000]), (pa.int32(), pa.binary(), pa.binary()))],
                    names=["bucket", "spans", "packed"])
    return pack


def _settle(window: int):
    def settle(bucket: pa.Table) -> pa.Table:
        found, tables, texts = [], [], []
        for spans, packed in zip(bucket["spans"].to_pylist(), bucket["packed"].to_pylist()):
            table = np.frombuffer(spans, dtype="<i8").reshape(4, -1)
            if packed is None:
                found.append(table)
            else:
                tables.append(table)
                texts.append(zstandard.decompress(packed))
        if tables:
            table = np.concatenate(tables, axis=1)
            words = WordBuffer(texts)
            words.counts = table[3] - table[2]
            at, piece = words.window_starts(window)
            owner = table[0][piece]
            one = window_hashes(words.hashes, window)[at]
            two = window_hashes(words.hashes, window, OTHER_BASE)[at]
            again = np.flatnonzero(smallest_owner(one, two, owner) < owner)
            first, last = runs(at[again], piece[again])
            no = piece[again[first]]
            begin = at[again[first]] - (np.cumsum(words.counts) - words.counts)[no] + table[2][no]
            found.append(np.stack([table[0][no], table[1][no], begin, begin + last - first + window]))
        return pa.table(dict(zip(SPAN_FIELDS, np.concatenate(found, axis=1))))
    return settle


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in chunks(batches, "text"):
        totals, removed, kept = [], [], []
        for text, spans in zip(texts, batch.column("spans").to_pylist()):
            words = text.split()
            totals.append(len(words))
            if spans:
                keep = np.ones(len(words), dtype=bool)
                for span in spans:
                    keep[span["first_word"]:span["end_word"]] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"])


def _write_and_free(table: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table, after which Spark deletes the shuffle files that only this write needed."""
    conf, key = table.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return materialize(table, path)
    finally:
        conf.set(key, before)


def remove_repeated_passages(docs: DataFrame, window: int = 13, group: int = 3,
                             bucket_bytes: int = 2_000_000) -> DataFrame:
    """Each document without the passages that a document with a smaller ``doc_id`` holds too.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns ``doc_id, n_words,
    n_removed, kept_text``, one row per input row; kept words are joined by single spaces. A word goes when
    any window of ``window`` words covering it also starts in an earlier document; all windows are judged
    on the input. Windows are compared by 128 bits of hash over their words.

    Null and empty texts give no words. Rows that repeat a ``doc_id`` do not count as earlier than each
    other, so all keep the same words. A row without ``doc_id`` comes after every other row. An empty
    table gives an empty result.

    ``group`` is the number of words whose smallest hash names a bucket; ``bucket_bytes`` is the amount of
    text per bucket and bounds the memory of a task.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    keyed = rows.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST)).alias("owner"), F.xxhash64("text").alias("text_key"))
    spans = (
        keyed.select("owner", "text_key", "text")
        .mapInArrow(_pack(window, group, max(1, math.ceil(size / bucket_bytes))), TRAVEL_SCHEMA)
        .groupBy("bucket").applyInArrow(_settle(window), SPAN_SCHEMA)
        .groupBy("owner", "text_key").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    )
    spans = _write_and_free(spans, work_dir(docs.sparkSession, "repeats"))
    return (
        keyed.join(spans, ["owner", "text_key"], "left").select("doc_id", "text", "spans")
        .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 13-word passages repeated across ``documents``; the kept text is given by its SHA-256."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
