"""Streaming jobs over the rating log, run to completion on what is available.

Each job takes an ``output_dir`` holding its sink tables and its checkpoint;
running it again with the same folder resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators.similarity import write_movie_similarity
from reelspark.plans.common import Inputs, Outputs
from reelspark.plans.events import DISTINCT_EVENTS_SQL, SQL_WHITESPACE
from reelspark.plans.maintenance import UPSERT_RATINGS_SQL
from reelspark.session import use_utc
from reelspark.streaming import rating_stream as rs


def log_processor_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Relay rating lines of the log stream as ``(offset, payload)``; other lines are dropped."""
    use_utc(spark)
    out = Outputs(spark, "log_processor_stream", output_dir)
    rs.relay_rating_payloads(rs.record_stream(spark, tables_dir), out.path("payloads"), out.path("_checkpoint"))
    return spark.read.parquet(out.path("payloads"))


def stream_recent_ratings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each user's latest 40 rating events, kept as keyed state across batches and restarts."""
    use_utc(spark)
    out = Outputs(spark, "stream_recent_ratings", output_dir)
    lists = rs.recent_events_stream(rs.record_stream(spark, tables_dir))
    latest = rs.LatestRows(spark, out.path("lists"), ["uid"])
    rs.run_available(lists.writeStream.outputMode("update").foreachBatch(latest.write), out.path("_checkpoint"))
    return latest.latest()


def _window_totals(spark: SparkSession, tables_dir: str, job: str, output_dir: str | None, duration: str,
                   slide: str | None, by_movie: bool) -> DataFrame:
    use_utc(spark)
    out = Outputs(spark, job, output_dir)
    return rs.run_window_totals(rs.record_stream(spark, tables_dir), out.path("windows"), out.path("_checkpoint"), duration, slide, by_movie)


def stream_batch_averages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Event count and mean score per 15-second event-time window and movie."""
    totals = _window_totals(spark, tables_dir, "stream_batch_averages", output_dir, "15 seconds", None, True)
    return totals.select("window_start", "window_end", "mid", "n", (F.col("s") / F.col("n")).alias("avg_score"))


def stream_sliding_sum(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Global score sum and event count per 60-second window sliding by 15 seconds."""
    totals = _window_totals(spark, tables_dir, "stream_sliding_sum", output_dir, "60 seconds", "15 seconds", False)
    return totals.select("window_start", "window_end", F.col("s").alias("score_sum"), "n")


def stream_sliding_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every rating event once per 60-second window (sliding by 15 seconds) that contains it."""
    use_utc(spark)
    out = Outputs(spark, "stream_sliding_rows", output_dir)
    return rs.run_window_rows(rs.record_stream(spark, tables_dir), out.path("rows"), out.path("_checkpoint"), "60 seconds", "15 seconds")


def streaming_recommender_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Re-rank each rating user's similar unseen movies against their recent ratings as events stream in."""
    out = Outputs(spark, "streaming_recommender_job", output_dir)
    sims = write_movie_similarity(Inputs(spark, tables_dir)("movies", "mid", "genres"), out.path("movie_similarity"))
    return rs.run_recommender(rs.record_stream(spark, tables_dir), rs.stored_rating_stream(spark, tables_dir),
                              rs.RecommenderSink(spark, out.path("stream"), sims), out.path("_checkpoint"), out.path("rejects"))


def live_movie_stats_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep each movie's rating count and mean score current while rating events stream in."""
    use_utc(spark)
    out = Outputs(spark, "live_movie_stats_job", output_dir)
    return rs.run_movie_stats(rs.record_stream(spark, tables_dir), rs.stored_rating_stream(spark, tables_dir),
                              out.path("movie_stats"), out.path("_checkpoint"))


# ---------------------------------------------------------------- reference SQL (DuckDB, views named as tables)

STREAM_RECENT_RATINGS_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY event_time DESC, "offset" DESC) AS rank FROM e)
SELECT uid, CAST(rank AS INTEGER) AS rank, mid, score, event_time, "offset" FROM r WHERE rank <= 40
"""

PAYLOADS_SQL = f"""
SELECT "offset", trim(split_part(value, 'MOVIE_RATING_PREFIX:', 2), {SQL_WHITESPACE}) AS payload
FROM rating_log WHERE strpos(value, 'MOVIE_RATING_PREFIX:') > 0
"""

STREAM_BATCH_AVERAGES_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
w AS (SELECT mid, score, make_timestamp(CAST(floor(epoch_us(event_time) / 15000000) AS BIGINT) * 15000000) AS s
      FROM e)
SELECT s AS window_start, s + INTERVAL 15 SECOND AS window_end, mid, count(*) AS n, avg(score) AS avg_score
FROM w GROUP BY ALL
"""

_SLIDING = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
k AS (SELECT e.*, make_timestamp((CAST(floor(epoch_us(event_time) / 15000000) AS BIGINT) - j) * 15000000) AS s
      FROM e CROSS JOIN range(0, 4) AS r(j))
"""

STREAM_SLIDING_SUM_SQL = _SLIDING + """
SELECT s AS window_start, s + INTERVAL 60 SECOND AS window_end, sum(score) AS score_sum, count(*) AS n
FROM k GROUP BY ALL
"""

STREAM_SLIDING_ROWS_SQL = _SLIDING + """
SELECT s AS window_start, s + INTERVAL 60 SECOND AS window_end, "offset", uid, mid, score, event_time FROM k
"""

LIVE_MOVIE_STATS_SQL = f"""
SELECT mid, count(*) AS n, avg(score) AS avg_score FROM ({UPSERT_RATINGS_SQL}) WHERE score IS NOT NULL GROUP BY mid
"""
