"""The corpus pipeline: each stage keeps what it should and acts on what the stage before it left."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from reelspark.llm.sharding import shard_names


def test_stages_act_one_after_another(spark, scratch):
    # made-up documents: each kind is there for one stage
    words = lambda seed, n: F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.substring(F.md5(F.concat(seed, k.cast("string"))), 1, 6)))
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), words(F.col("id").cast("string"), 60).alias("text"))
    item = words(F.lit("benchmark"), 60)
    docs = rows.withColumn("text", F.when(F.col("doc_id") < 300, F.concat(F.lit("you rotten fool "), "text")).when(
        F.col("doc_id").between(300, 309), words(F.lit("copy"), 60)).when(F.col("doc_id").between(310, 314), F.concat("text", F.lit(" "), item)).otherwise(F.col("text")))
    docs = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.when(F.col("doc_id") % 4 == 0, "rare").otherwise("common").alias("source"),
                       F.length("text").alias("n_chars"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.range(1).select(F.lit(0).alias("item_id"), item.alias("text")).write.parquet(f"{scratch}/benchmark.parquet")
    docs.filter("doc_id < 150 or doc_id >= 1700").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("toxic")).write.parquet(f"{scratch}/labels.parquet")

    kept, current = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        current = stage(spark, current, scratch).cache()
        kept[name] = Counter(r.doc_id for r in current.select("doc_id").collect())
        assert current.columns[:5] == docs.columns
    assert set(kept["toxicity"]) == set(range(300, 2000))
    assert set(kept["near duplicates"]) == set(range(300, 2000)) - set(range(301, 310))
    assert set(kept["decontamination"]) == set(kept["near duplicates"]) - set(range(310, 315))
    assert set(kept["mixing"]) <= set(kept["decontamination"]) and max(kept["mixing"].values()) > 1
    assert kept["sharding"] == kept["mixing"]

    whole = corpus_pipeline.run(spark, scratch)
    assert Counter(r.doc_id for r in whole.collect()) == kept["sharding"]
    assert {r.shard for r in whole.select("shard").distinct().collect()} <= set(shard_names(256))
