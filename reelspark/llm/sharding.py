"""Placing documents in training shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size, and the shards take turns
claiming the best slot still free. A document hashes to a slot. All shards own nearly the same number of
slots, and when a shard is added or taken away, few documents move between the others.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.mixing import _free_name
from reelspark.sources.tables import read_table

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Owner (index into ``shards``) of each slot; ``slots`` must be prime and exceed the number of shards."""
    if not 0 < len(shards) < slots:
        raise ValueError("the table needs at least one shard and more slots than shards")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    # stepping through a prime-sized table by any non-zero skip visits every slot once
    at = [zlib.crc32(f"offset:{s}".encode()) % slots for s in shards]
    skip = [zlib.crc32(f"skip:{s}".encode()) % (slots - 1) + 1 for s in shards]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + skip[i]) % slots
            owner[at[i]] = i
        free -= min(len(shards), free)
    return owner


def assign_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with a ``shard`` column, rows of one shard together and in hashed order within each task.

    ``docs`` needs ``doc_id``; an existing ``shard`` column is replaced, all others are kept. Rows that
    repeat a ``doc_id`` go to the same shard, as do all rows without one. The lookup table has ``slots`` rows,
    whatever the data, and is broadcast. A shard too large for one task is split over several, as adaptive
    execution measures it.
    """
    spark = docs.sparkSession
    owners = ",".join(map(str, lookup_table(shards, slots)))
    names = F.array(*[F.lit(s) for s in shards])
    slot, name = _free_name(docs, "shard_slot"), _free_name(docs, "shard_name")
    table = (
        spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias(slot, name))
        .withColumn(name, names[F.col(name).cast("int")])
    )
    placed = docs.drop("shard").withColumn(slot, F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
    placed = placed.join(F.broadcast(table), slot).withColumn("shard", F.col(name))
    return placed.hint("rebalance", F.col("shard")).sortWithinPartitions("shard", slot).drop(slot, name)


def write_shards(docs: DataFrame, path: str, shards: list[str], slots: int = SLOTS) -> None:
    """Write ``docs`` as Parquet with one folder per shard."""
    assign_shards(docs, shards, slots).write.partitionBy("shard").parquet(path)


def shard_names(count: int) -> list[str]:
    """``shard-00000``, ``shard-00001`` and so on."""
    return [f"shard-{i:05d}" for i in range(count)]


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` placed in 256 shards."""
    return assign_shards(read_table(spark, tables_dir, "documents"), shard_names(256))
