"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept. ``run`` writes
every stage's result as Parquet and reads it again for the next one, so a lost executor costs at most
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.llm.decontaminate import drop_contaminated
from reelspark.llm.mixing import mix_sources
from reelspark.llm.sharding import assign_shards, shard_names
from reelspark.llm.simhash import drop_near_duplicates
from reelspark.llm.toxicity import drop_toxic, trained_on_folds
from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on ``labels`` finds toxic."""
    return drop_toxic(docs, trained_on_folds(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in two bits or fewer."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain items of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place documents in 256 shards."""
    return assign_shards(docs, shard_names(256))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
