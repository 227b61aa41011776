"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into blocks, two more than the bits that may differ, so two close fingerprints agree
in at least two whole blocks. Distinct fingerprints are joined on each pair of blocks and the join checks
the bit distance. Copies share a fingerprint and cost one row.

A pair of blocks that very many fingerprints share is not joined with itself. Its members are grouped by
their value with each choice of differing bits blanked: members of such a group are all within the
distance, a group has at most ``2 ** max_bits`` of them, and the work grows with the number of members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.components import connected_components
from reelspark.llm.words import chunks
from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the word shingles of one text, as a signed number; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    begins = np.concatenate([[0], ends[:len(words) - width] + 1]).tolist()
    ends = ends[width - 1:].tolist()
    ones, digest = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), 100_000):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(begins[i:i + 100_000], ends[i:i + 100_000])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of every row of ``docs``; null and empty texts have fingerprint 0."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            marks = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), marks], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def block_pairs(max_bits: int) -> list[int]:
    """Bit masks of every two of ``max_bits + 2`` blocks."""
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_fingerprints(marks: DataFrame, max_bits: int = 2, join_up_to: int = 128) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (distinct ``fingerprint`` rows) within ``max_bits`` bits.

    Every two close fingerprints end up connected, through others of their group where a pair of blocks
    has more than ``join_up_to`` members.
    """
    spark = marks.sparkSession
    shared = block_pairs(max_bits)
    keys = marks.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(shared)])).alias("k")).select("fingerprint", "k.*")
    sizes = keys.groupBy("pair", "key").agg(F.count("*").alias("members")).filter("members > 1")
    keys = materialize(keys.join(sizes, ["pair", "key"]), work_dir(spark, "simhash", "keys"))
    small = keys.filter(F.col("members") <= join_up_to).select("pair", "key", F.col("fingerprint").alias("a"))
    joined = small.join(small.withColumnRenamed("a", "b"), ["pair", "key"]).filter(
        (F.col("a") < F.col("b")) & (_distance("a", "b") <= max_bits)).select("a", "b")
    blanks = spark.createDataFrame(
        [(i, _signed(sum(1 << n for n in bits))) for i, m in enumerate(shared)
         for bits in combinations([n for n in range(BITS) if not m >> n & 1], max_bits)], "pair int, blank long")
    blanked = (
        keys.filter(F.col("members") > join_up_to).join(F.broadcast(blanks), "pair")
        .groupBy("blank", F.col("fingerprint").bitwiseAND(F.bitwise_not("blank")).alias("rest"))
        .agg(F.collect_set("fingerprint").alias("near")).filter(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a < b")
    )
    return joined.unionByName(blanked).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs`` (``doc_id`` long, ``text``; more columns are ignored).

    Two documents are linked when their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest ``doc_id`` reachable over links. Null, empty and white-space texts have fingerprint 0
    and are linked like any other. A row without ``doc_id`` joins its group but never names it; a group
    of such rows only has a null ``component_id``. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    marked = materialize(fingerprints(docs, shingle), work_dir(spark, "simhash", "fingerprints"))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    distinct = materialize(distinct, work_dir(spark, "simhash", "distinct"))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row per near-duplicate group, that of the smallest ``doc_id``, all columns kept.

    Of rows that repeat this ``doc_id`` one stays. Rows without ``doc_id`` stay, since no link can name them.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    first = docs.join(copies, "doc_id", "left_anti").filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return first.unionByName(docs.filter(F.col("doc_id").isNull())).select(docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
