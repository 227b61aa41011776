"""Comparing every row of one table with every row of another, block against block."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F


def block_pairs(left: DataFrame, right: DataFrame, key: str, block_size: int) -> PandasCogroupedOps:
    """Both tables in blocks of about ``block_size`` rows by ``key``, one group for each pair of a left and a right block."""
    blocks = [max(1, math.ceil(df.count() / block_size)) for df in (left, right)]

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int):
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).groupBy("lb", "rb")

    return dealt(left, "lb", blocks[0], "rb", blocks[1]).cogroup(dealt(right, "rb", blocks[1], "lb", blocks[0]))


def _cells(table: pa.Table, key: str, value: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, key and value of every cell of a block of sparse vectors."""
    lists = table["cells"].combine_chunks()
    cells = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return rows, cells.field(key).to_numpy(zero_copy_only=False), cells.field(value).to_numpy()


def sparse_products(a: pa.Table, b: pa.Table, key: str, value: str) -> np.ndarray:
    """The inner product of every sparse vector of ``a`` with every one of ``b``: ``cells`` of a key and a value each.

    Keys are taken in order, so that a pair has the same sum from either side.
    """
    sums = np.zeros((a.num_rows, b.num_rows))
    if sums.size:
        (rows, keys, u), (other_rows, other_keys, other_u) = _cells(a, key, value), _cells(b, key, value)
        _, codes = np.unique(np.concatenate([keys, other_keys]), return_inverse=True)
        left, right = (np.argsort(c, kind="stable") for c in (codes[:len(rows)], codes[len(rows):]))
        bounds = np.arange(codes.max(initial=-1) + 2)
        starts, other_starts = (np.searchsorted(c, bounds) for c in (codes[:len(rows)][left], codes[len(rows):][right]))
        for k in np.flatnonzero((np.diff(starts) > 0) & (np.diff(other_starts) > 0)):
            i, j = left[starts[k]:starts[k + 1]], right[other_starts[k]:other_starts[k + 1]]
            sums[np.ix_(rows[i], other_rows[j])] += np.outer(u[i], other_u[j])
    return sums


def keep_best(scores: np.ndarray, k: int) -> None:
    """Leave the k greatest values of each row, the first ones among equals, and set all others to minus infinity."""
    if scores.shape[1] > k:
        kth = np.partition(scores, -k, axis=1)[:, -k]
        scores[scores < kth[:, None]] = -np.inf
        ties = scores == kth[:, None]  # of those equal to the k-th best, only as many as there is room for
        room = k - (scores > kth[:, None]).sum(axis=1)
        scores[ties & (np.cumsum(ties, axis=1) > room[:, None])] = -np.inf
