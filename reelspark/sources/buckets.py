"""Stored tables that change a few rows at a time.

Rows lie in folders by a hash of their key. A change reads and rewrites only the folders that its keys fall
into, and a lookup reads only those of the keys it asks for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import materialize, work_dir


class BucketedTable:
    """A Parquet table at ``path`` whose rows are dealt over ``buckets`` folders by the columns ``keys``.

    The number of buckets belongs to the table and must be the same whenever it is opened. A change is worked out
    in full before it replaces anything. Buckets are then replaced one by one, so a reader may meet some that
    have changed and some that have not; a change that was interrupted is made good by applying it again.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets

    def bucket(self) -> Column:
        """The folder of a row."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        try:
            return bool(self.spark.read.parquet(self.path).columns)
        except AnalysisException:
            return False

    def _write(self, rows: DataFrame, touched: list[int]) -> None:
        # every touched folder gets a row that stands for none, so that one that loses all its rows is replaced as well
        marks = self.spark.createDataFrame([(b, False) for b in touched], "bucket int, live boolean")
        rows = rows.withColumn("live", F.lit(True)).withColumn("bucket", self.bucket()).unionByName(marks, allowMissingColumns=True)
        (rows.hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", *self.keys).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path))

    def create(self, rows: DataFrame) -> None:
        """Write the whole table."""
        self._write(rows, list(range(self.buckets)))

    def _touched(self, keys: DataFrame) -> list[int]:
        return sorted(r[0] for r in keys.select(self.bucket()).distinct().collect())  # at most one number per bucket

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """All rows, or those of the buckets that the keys of ``near`` fall into."""
        rows = self.spark.read.parquet(self.path)
        if near is not None:
            rows = rows.filter(F.col("bucket").isin(self._touched(near)))
        return rows.filter("live").drop("live", "bucket")

    def change(self, changes: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that the keys of ``changes`` fall into by ``apply(their rows, changes)``.

        ``apply`` must keep the keys of stored rows and add none but those of ``changes``.
        """
        touched = self._touched(changes)
        if touched:
            after = apply(self.read(changes), changes)
            self._write(materialize(after, work_dir(self.spark, "changed-buckets")), touched)
