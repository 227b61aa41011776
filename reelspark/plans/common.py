"""Shared plumbing for jobs: reading inputs and writing named outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.session import output_dir_for, use_utc
from reelspark.sources.tables import read_table


class Inputs:
    """Reads the named input tables of one folder, projected to the needed columns."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        self.spark = spark
        self.dir = tables_dir

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.dir, name, list(columns) or None)


class Outputs:
    """Writes a job's named result tables under one folder (Parquet unless told otherwise)."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None):
        self.spark = spark
        self.dir = output_dir_for(spark, job, output_dir)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", **options) -> str:
        path = self.path(name)
        df.write.mode("overwrite").format(fmt).options(**options).save(path)
        return path

    def write_read(self, name: str, df: DataFrame) -> DataFrame:
        """Write as Parquet and return the written table (lineage cut, reusable)."""
        return self.spark.read.parquet(self.write(name, df))
