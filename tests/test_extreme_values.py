"""Values at the edge of their types must not stop a job, and tables may be files or folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelspark.operators import stats
from reelspark.plans import  streaming_jobs
from reelspark.streaming.rating_stream import topic_offset


def log_line(uid, mid, score, time):
    return f"INFO MOVIE_RATING_PREFIX:{uid}|{mid}|{score}|{time}"


def test_streams_read_a_folder_like_a_file(spark, small_dir, scratch):
    log = spark.read.parquet(f"{small_dir}/rating_log.parquet")
    log.repartition(13).write.parquet(f"{scratch}/rating_log.parquet")
    assert len(os.listdir(f"{scratch}/rating_log.parquet")) > 13
    for job in (streaming_jobs.log_processor_stream, streaming_jobs.stream_batch_averages):
        one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (small_dir, scratch))
        assert one and one == many


def test_topic_partitions_keep_their_events_apart(spark):
    rows = spark.createDataFrame([(5, 0), (5, 1), (6, 0)], "offset long, partition int")
    assert [r[0] for r in rows.select(topic_offset("offset", "partition")).distinct().orderBy(F.col("((offset * 4096) + partition)")).collect()] == [20480, 20481, 24576]


def test_scores_of_any_size(spark):
    rows = spark.createDataFrame([(1, 1e10), (1, float("nan")), (1, 5.0), (1, None)], "uid long, score double")
    assert {r.bucket: r.n for r in stats.rating_histogram(rows).collect() if r.n} == {10: 1}
