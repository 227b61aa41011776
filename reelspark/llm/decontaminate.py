"""Benchmark items that documents contain, whole or with their passages reordered.

Words are compared in lower case without ASCII punctuation. Runs of ``min_match`` words that a document
shares with an item are the seeds. Where the seeds could cover enough of the item, greedy string tiling
decides: the longest unmarked match is found with rolling (Karp-Rabin) hashes and marked on both sides,
again and again, until no match of ``min_match`` words is left. The share of the item's words under tiles
is its coverage; the order of the tiles does not matter.

The benchmark is broadcast in blocks of bounded size, and every document is compared with every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.words import WordBuffer, chunks, window_hashes
from reelspark.sources.tables import read_table

PUNCTUATION = bytes.maketrans(bytes(b for b in range(128) if not chr(b).isalnum()),
                              b" " * sum(not chr(b).isalnum() for b in range(128)))
LOW_BITS = np.uint64((1 << 20) - 1)


def plain_words(text: str | None) -> bytes:
    """Text in lower case with ASCII punctuation and control characters blanked."""
    return (text or "").lower().encode().translate(PUNCTUATION)


def _free_windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window of ``length`` unmarked words."""
    sums = np.concatenate([[0], np.cumsum(free)])
    at = np.flatnonzero(sums[length:] - sums[:-length] == length) if len(words) >= length else np.empty(0, dtype=np.int64)
    return at, window_hashes(words, length)[at]


def tiles(item: np.ndarray, doc: np.ndarray, min_match: int, free: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes: ``(item start, doc start, length)``, longest first.

    ``free`` marks the words of ``doc`` that may be matched (all by default).
    """
    free_item = np.ones(len(item), dtype=bool)
    free_doc = np.ones(len(doc), dtype=bool) if free is None else free.copy()
    found: list[tuple[int, int, int]] = []

    def common(length: int) -> bool:
        return np.isin(_free_windows(item, free_item, length)[1], _free_windows(doc, free_doc, length)[1]).any()

    longest = len(item)
    while longest >= min_match and common(min_match):
        low, high = min_match, longest
        if common(high):
            low = high
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        longest = low
        at_doc, in_doc = _free_windows(doc, free_doc, longest)
        places: dict[int, list[int]] = {}
        for p, h in zip(*(x.tolist() for x in _free_windows(item, free_item, longest))):
            places.setdefault(h, []).append(p)
        hits = np.isin(in_doc, np.array(list(places), dtype=np.uint64))
        for q, h in zip(at_doc[hits].tolist(), in_doc[hits].tolist()):
            if not free_doc[q:q + longest].all():
                continue
            places[h] = [p for p in places[h] if free_item[p:p + longest].all()]
            if places[h]:
                p = places[h][0]
                free_item[p:p + longest] = free_doc[q:q + longest] = False
                found.append((p, q, longest))
    return found


class Items:
    """One block of benchmark items with a sorted table of their seeds."""

    def __init__(self, rows: list[tuple[int, str]], min_match: int):
        buffer = WordBuffer([plain_words(text) for _, text in rows])
        self.ids, self.min_match = [i for i, _ in rows], min_match
        self.words = np.split(buffer.hashes, np.cumsum(buffer.counts)[:-1])
        at, item = buffer.window_starts(min_match)
        seeds = window_hashes(buffer.hashes, min_match)[at]
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item = seeds[order], item[order]
        self.place = (at - (np.cumsum(buffer.counts) - buffer.counts)[item])[order]
        self.bits = np.zeros(int(LOW_BITS) + 1, dtype=bool)
        self.bits[self.seeds & LOW_BITS] = True

    def matches(self, texts: list[bytes], min_coverage: float) -> Iterator[tuple[int, int | None, float, int, int]]:
        """``(text number, item id, coverage, tiles, longest tile)`` of every item found in ``texts``."""
        buffer = WordBuffer(texts)
        at, text_no = buffer.window_starts(self.min_match)
        hashes = window_hashes(buffer.hashes, self.min_match)[at]
        near = np.flatnonzero(self.bits[hashes & LOW_BITS])
        begin = np.searchsorted(self.seeds, hashes[near], side="left")
        end = np.searchsorted(self.seeds, hashes[near], side="right")
        near, begin, end = (x[end > begin] for x in (near, begin, end))
        first_word = np.cumsum(buffer.counts) - buffer.counts
        for no in np.unique(text_no[near]).tolist():
            lo, hi = np.searchsorted(text_no[near], [no, no + 1])
            words = buffer.hashes[first_word[no]:first_word[no] + buffer.counts[no]]
            places: dict[int, tuple[set[int], set[int]]] = {}
            for span in set(zip(begin[lo:hi].tolist(), end[lo:hi].tolist())):
                for item, place in zip(self.item[slice(*span)].tolist(), self.place[slice(*span)].tolist()):
                    places.setdefault(item, (set(), set()))[0].add(place)
                    places[item][1].add(span[0])
            for item, (at_item, spans) in sorted(places.items()):
                size = len(self.words[item])
                if len({p + k for p in at_item for k in range(self.min_match)}) < min_coverage * size:
                    continue
                free = np.zeros(len(words), dtype=bool)
                starts = at[near[lo:hi][np.isin(begin[lo:hi], list(spans))]] - first_word[no]
                for k in range(self.min_match):
                    free[starts + k] = True
                begins = np.flatnonzero(free)  # only words under a seed can be under a tile
                gaps = np.concatenate([[0], np.cumsum(np.diff(begins) > 1)]) + np.arange(len(begins))
                part, allowed = np.zeros(gaps[-1] + 1, dtype=np.uint64), np.zeros(gaps[-1] + 1, dtype=bool)
                part[gaps], allowed[gaps] = words[begins], True
                found = tiles(self.words[item], part, self.min_match, allowed)
                coverage = sum(length for *_, length in found) / size
                if coverage >= min_coverage:
                    yield no, self.ids[item], coverage, len(found), found[0][2]


def _blocks(benchmark: DataFrame, min_match: int, block_bytes: int) -> Iterator:
    """The benchmark as broadcast blocks of about ``block_bytes`` of text."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    count = math.ceil(size / block_bytes)
    for block in range(count):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        if part:
            yield benchmark.sparkSession.sparkContext.broadcast(Items([tuple(r) for r in part], min_match))


def _scan(items, min_coverage: float, keep: Callable):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            plain = [plain_words(t.decode()) for t in texts]
            yield keep(batch, list(items.value.matches(plain, min_coverage)))
    return scan


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8,
                           block_bytes: int = 16_000_000) -> DataFrame:
    """Every document and benchmark item it contains: ``doc_id, item_id, coverage, n_tiles, longest_tile``.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs ``item_id`` (long) and ``text``; more
    columns are ignored. An item is contained when tiles of at least ``min_match`` words cover
    ``min_coverage`` of its words. Null and empty texts contain nothing, and items of fewer than
    ``min_match`` words are never found. Repeated rows give repeated results; null ids are returned as null.
    """
    schema = "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int"

    def pairs(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        no, *rest = zip(*found) if found else [()] * 5
        arrays = [batch.column("doc_id").take(pa.array(no, pa.int64()))]
        arrays += [pa.array(v, t) for v, t in zip(rest, (pa.int64(), pa.float64(), pa.int32(), pa.int32()))]
        return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, min_match, block_bytes):
        result = result.unionByName(rows.mapInArrow(_scan(items, min_coverage, pairs), schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8,
                      block_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item (see `contaminated_documents`), all columns kept."""
    def clean(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        keep = np.ones(batch.num_rows, dtype=bool)
        keep[[f[0] for f in found]] = False
        return batch.filter(pa.array(keep))

    for items in _blocks(benchmark, min_match, block_bytes):
        docs = docs.mapInArrow(_scan(items, min_coverage, clean), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of ``benchmark``."""
    return contaminated_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                                  read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
