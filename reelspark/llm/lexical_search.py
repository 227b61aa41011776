"""Ranked search of documents by shared terms, over an index stratified by document length.

Long documents need more occurrences of a term for the same score. All that length contributes is one whole
number, the normaliser m, so documents of equal m form a stratum. Within a stratum, a term's postings lie
together by their number of occurrences, and what an occurrence count is worth is worked out once for all
documents that share it.

The greatest count of each term in a stratum bounds every score in it. A search visits strata by falling
bounds and passes over those whose bound cannot reach the best documents found so far.

The index is a Parquet table of blocks: one stratum each, or a part of one with many documents. Terms are
runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case, held as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.words import WordBuffer, chunks
from reelspark.operators.ranking import top_k_per_group
from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

#: Bytes of terms keep their value or lose their case; all others become a space.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BLOCK = "m long, doc_ids array<long>, terms array<long>, tfs array<int>, ends array<int>, docs array<int>"
#: Cells of the score table that a task fills at once.
CELLS = 4_000_000


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def index_block(m: int, doc_ids: np.ndarray, texts: list[bytes]) -> dict:
    """Postings of documents of one stratum, as runs of equal term and count: run i ends at ``ends[i]`` in ``docs``."""
    words = WordBuffer([t.translate(FOLDED) for t in texts])
    owner = np.repeat(np.arange(len(texts)), words.counts)
    terms, number = np.unique(words.hashes.view(np.int64), return_inverse=True)
    cells, tfs = np.unique(number * len(texts) + owner, return_counts=True)
    number, docs = cells // len(texts), cells % len(texts)
    order = np.lexsort((tfs, number))
    number, docs, tfs = number[order], docs[order], tfs[order]
    last = np.flatnonzero(np.append((np.diff(number) != 0) | (np.diff(tfs) != 0), True))
    return {"m": m, "doc_ids": doc_ids, "terms": terms[number[last]], "tfs": tfs[last], "ends": last + 1, "docs": docs}


def with_lengths(docs: DataFrame, texts: bool) -> DataFrame:
    """``doc_id`` and number of terms ``n`` of all documents that have both, and their ``text`` if ``texts`` is set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in chunks(batches, "text"):
            batch = batch.append_column("n", pa.array([len(t.translate(FOLDED).split()) for t in found], pa.int64()))
            yield batch.select(["doc_id", "n", "text"] if texts else ["doc_id", "n"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    return rows.mapInArrow(count, "doc_id long, n long" + ", text string" * texts).filter("n > 0")


def build_lexical_index(docs: DataFrame, path: str, block_terms: int = 500_000) -> DataFrame:
    """Write and return the index of ``docs`` (``doc_id, text``) at ``path``.

    A task holds the texts of one block, about ``block_terms`` terms or one longer text. Documents without
    a term (null texts too) or without an id take no part. Rows that repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    lengths = materialize(with_lengths(docs, texts=False).groupBy("n").count(), work_dir(spark, "lexical", "lengths"))
    total = lengths.agg(F.sum("count").alias("docs"), F.sum(F.col("n") * F.col("count")).alias("terms")).first()
    share = F.expr(f"(90 * n * {total['docs'] or 0}L) div {total['terms'] or 1}L")
    strata = lengths.groupBy((10 + share).alias("m")).agg(
        (F.expr(f"sum(n * count) div {block_terms}") + 1).alias("parts"))
    # one row per stratum: fewer than the square root of twice the number of terms, as every length adds its own terms
    dealt = with_lengths(docs, texts=True).withColumn("m", 10 + share).join(F.broadcast(strata), "m")
    dealt = dealt.select("m", F.expr("pmod(xxhash64(doc_id), parts)").alias("part"), "doc_id", "text")

    def build(group: pa.Table) -> pa.Table:
        block = index_block(group["m"][0].as_py(), group["doc_id"].to_numpy(), group["text"].cast(pa.large_binary()).to_pylist())
        kinds = {"doc_ids": pa.int64(), "terms": pa.int64(), "tfs": pa.int32(), "ends": pa.int32(), "docs": pa.int32()}
        return pa.table({"m": [block["m"]]} | {k: pa.array([block[k]], pa.list_(t)) for k, t in kinds.items()})

    return materialize(dealt.groupBy("m", "part").applyInArrow(build, BLOCK), path)


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term`` (hashed) for each different term of each item; rows of one item are taken together."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            words = WordBuffer([t.translate(FOLDED) for t in texts])
            owner = np.repeat(np.arange(len(texts)), words.counts)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(words.hashes.view(np.int64))],
                                             names=["item_id", "term"])

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(split, f"item_id {kind}, term long").distinct()


def _block_rows(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    values, cuts = batch.column(column).flatten().to_numpy(), batch.column(column).offsets.to_numpy()
    return [values[a:b] for a, b in zip(cuts - cuts[0], cuts[1:] - cuts[0])]


def _frequencies(index: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """Number of documents that hold each term of ``vocabulary``, from the runs alone."""
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for terms, ends in zip(_block_rows(batch, "terms"), _block_rows(batch, "ends")):
                at = np.minimum(np.searchsorted(shared.value, terms), len(found) - 1)
                held = shared.value[at] == terms
                found += np.bincount(at[held], np.diff(ends, prepend=0)[held], len(found)).astype(np.int64)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(shared.value[at]), pa.array(found[at])], names=["term", "df"])

    counts = index.select("terms", "ends").mapInArrow(count, "term long, df long")
    return {r["term"]: r["df"] for r in counts.groupBy("term").agg(F.sum("df").alias("df")).collect()}


class BestDocuments:
    """The best documents of each item so far, and the score that a further one must reach."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items)
        self.item, self.score, self.doc = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take in one row of ``scores`` per item, one column per document."""
        reach = self.least[items]
        if scores.shape[1] > self.top:
            reach = np.maximum(reach, np.partition(scores, -self.top, axis=1)[:, -self.top])
        row, column = np.nonzero(scores >= reach[:, None])
        if not len(row):
            return
        item = np.concatenate([self.item, items[row]])
        score = np.concatenate([self.score, scores[row, column]])
        doc = np.concatenate([self.doc, doc_ids[column]])
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[rank == self.top - 1]] = score[rank == self.top - 1]
        kept = rank < self.top
        self.item, self.score, self.doc = item[kept], score[kept], doc[kept]


class ItemTerms:
    """Pairs of item and term with the term's weight, ordered by term."""

    def __init__(self, item: np.ndarray, term: np.ndarray, weight: np.ndarray):
        self.vocabulary, number = np.unique(term, return_inverse=True)
        order = np.argsort(number, kind="stable")
        self.item, self.term, self.weight = item[order], number[order], weight[order].astype(float)
        self.items = int(item.max()) + 1

    def search(self, blocks: list[dict], best: BestDocuments) -> None:
        """Add the documents of ``blocks`` to ``best``, the blocks with the highest possible scores first."""
        ready = []
        for block in blocks:
            at = np.minimum(np.searchsorted(self.vocabulary, block["terms"]), len(self.vocabulary) - 1)
            runs = np.flatnonzero(self.vocabulary[at] == block["terms"])
            impacts = (1_000_000_000 * block["tfs"][runs].astype(np.int64)) // (1000 * block["tfs"][runs].astype(np.int64) + 8 * block["m"])
            highest = np.zeros(len(self.vocabulary))
            highest[at[runs]] = impacts  # runs of a term come by rising count, so its last one stays
            bounds = np.bincount(self.item, self.weight * highest[self.term], self.items)
            ready.append((bounds.max(), bounds, at[runs], runs, impacts, block))
        for _, bounds, terms, runs, impacts, block in sorted(ready, key=lambda r: -r[0]):
            self._visit(bounds >= best.least, terms, runs, impacts, block, best)

    def _visit(self, open_items: np.ndarray, terms: np.ndarray, runs: np.ndarray, impacts: np.ndarray, block: dict, best: BestDocuments) -> None:
        begins = np.append(0, block["ends"])[runs]
        lengths = block["ends"][runs] - begins
        docs, worth = block["docs"][spans(begins, lengths)], np.repeat(impacts, lengths)
        sizes = np.bincount(terms, lengths, len(self.vocabulary)).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        pairs = np.flatnonzero(open_items[self.item] & (sizes[self.term] > 0))
        pairs = pairs[np.argsort(self.item[pairs], kind="stable")]
        items, first = np.unique(self.item[pairs], return_index=True)
        if not len(items):
            return
        n, number = len(block["doc_ids"]), np.repeat(np.arange(len(items)), np.diff(np.append(first, len(pairs))))
        work = np.cumsum(np.bincount(number, sizes[self.term[pairs]]) + n) // CELLS  # slices of items that fit in memory
        for part in np.unique(work):
            chosen = np.flatnonzero(work == part)
            mine = pairs[np.isin(number, chosen)]
            local = np.searchsorted(items[chosen], self.item[mine])
            count = sizes[self.term[mine]]
            posting = spans(starts[self.term[mine]], count)
            scores = np.bincount(np.repeat(local * n, count) + docs[posting], np.repeat(self.weight[mine], count) * worth[posting], len(chosen) * n)
            best.add(items[chosen], scores.reshape(len(chosen), n), block["doc_ids"])


def search_lexical_index(index: DataFrame, queries: DataFrame, top: int = 10, pairs_at_once: int = 1_000_000) -> DataFrame:
    """The ``top`` documents of ``index`` for each item of ``queries`` (``item_id, text``): ``item_id, rank, doc_id, score``.

    Equal scores are ranked by ``doc_id``, and scores are above zero. Items go to the tasks in sets of about
    ``pairs_at_once`` terms, with one pass over the index for each set. Scores are sums of whole numbers in
    doubles, exact for items of up to 300,000 different terms.
    """
    spark = index.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    terms = materialize(_query_terms(queries), work_dir(spark, "lexical", "queries"))
    total = index.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    sets = terms.count() // pairs_at_once + 1
    results = []
    for part in range(sets):
        rows = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == part).toArrow()
        if not rows.num_rows or not total:
            continue
        ids = rows["item_id"].combine_chunks().dictionary_encode("encode")
        term = rows["term"].to_numpy()
        df = _frequencies(index, np.unique(term))
        weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df.get(t, 0) + 1))) for t in term.tolist()])
        shared = spark.sparkContext.broadcast((ids.dictionary, ItemTerms(ids.indices.to_numpy(), term, weight)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, items = shared.value
            best = BestDocuments(items.items, top)
            for batch in batches:
                columns = {c: _block_rows(batch, c) for c in ("doc_ids", "terms", "tfs", "ends", "docs")}
                items.search([{"m": m} | {c: v[i] for c, v in columns.items()} for i, m in enumerate(batch.column("m").to_pylist())], best)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(best.item)), pa.array(best.doc), pa.array(best.score.astype(np.int64))],
                                             names=["item_id", "doc_id", "score"])

        results.append(index.mapInArrow(search, f"item_id {kind}, doc_id long, score long"))
    if not results:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    ranked = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], top)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each item of ``benchmark``."""
    index = build_lexical_index(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), work_dir(spark, "lexical", "index"))
    return search_lexical_index(index, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
