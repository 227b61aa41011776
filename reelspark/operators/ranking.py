"""Ranking: per-group top-k and exact global row numbers.

Ties are always broken by explicit columns so that a list is deterministic and
never longer than k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.session import checkpoint_root


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n within each group of ``keys`` by ``order``; keep ranks <= k.

    A ``row_number`` filtered against a literal plans as a partial and final
    WindowGroupLimit, so only k rows per group survive each map task before the
    shuffle completes the ranking.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= k) if k is not None else ranked


def global_top_k(df: DataFrame, order: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with ranks 1..k (TakeOrderedAndProject, then k rows)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Exact ranks 1..n over the whole table without a single-partition window.

    The table is range-partitioned and sorted by ``order``; each row's index
    inside its partition comes from ``monotonically_increasing_id`` (partition
    id in the upper bits, row index in the lower 33), and per-partition counts
    (one row per partition, so small and bounded by the partition count) give
    each partition's offset. The sorted, id-stamped rows are checkpointed to the
    shared checkpoint folder first: the range bounds of a sort are sampled, so
    two evaluations could split rows differently, and the counts and the rows
    must come from the same split.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_rid", 33)) \
        .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    ranked = sorted_df.join(F.broadcast(offsets), "_part") \
        .withColumn(rank_col, (F.col("_offset") + F.col("_idx") + 1).cast(rank_type))
    return ranked.drop("_rid", "_part", "_idx", "_offset")
