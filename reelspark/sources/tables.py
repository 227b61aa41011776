"""Reading the named input tables.

Every input is one Parquet dataset per table name under a folder. Readers
select only the columns a job uses so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Scan one table, projected to ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_format(spark: SparkSession, fmt: str, path: str | None = None,
                options: dict[str, str] | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """Scan any Spark data source (a collection, an index, files) and project columns.

    Nested columns may be named with dots (``host.name``).
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    return df.select(*columns) if columns else df


def write_format(df: DataFrame, fmt: str, path: str | None = None,
                 options: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write a result table to any Spark data source."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if path:
        writer.save(path)
    else:
        writer.save()
