"""Request-log jobs: raw log parsing and the preparation steps of request clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.text import clean_log_text as clean_text
from reelspark.functions.text import split_words
from reelspark.functions.time import iso_utc
from reelspark.operators import requests as rq
from reelspark.operators.abnormality import rank_by_abnormality
from reelspark.plans.common import Inputs, Outputs
from reelspark.session import use_utc
from reelspark.sources import logs
from reelspark.sources.text_formats import load_logs, read_csv_by_name

SERVER_ERROR = "^5[0-9][0-9]$"
PERF_DOC_COLUMNS = ("gid", "url", "ucpu", "mem", "timestamp", "sqlc", "sqlt", "rps", "rqt")
SERVER_DOC_COLUMNS = ("gid", "timestamp", "params", "log_content", "host")


# ---------------------------------------------------------------- raw logs

def write_by_day(out: Outputs, name: str, rows: DataFrame, day) -> DataFrame:
    """Write a parsed log partitioned by its day (so time-bounded reads prune folders); return its rows.

    Rows whose day is no date share one folder.
    """
    path = out.path(name)
    rows.withColumn("day", day.try_cast("date")).write.mode("overwrite").partitionBy("day").parquet(path)
    return out.spark.read.parquet(path).select(*rows.columns)


def parse_perf_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw performance lines to the 34-column table; lines without a comma go to rejects."""
    rows, rejects = logs.parse_perf_lines(Inputs(spark, tables_dir)("perf_lines", "line"))
    out = Outputs(spark, "parse_perf_log", output_dir)
    out.write("perf_rejects", rejects)
    return write_by_day(out, "perf_log", rows, F.substring("date_time", 1, 10))


def parse_access_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw access lines to fourteen typed columns; short or undated lines go to rejects."""
    rows, rejects = logs.parse_access_lines(Inputs(spark, tables_dir)("access_lines", "line"))
    out = Outputs(spark, "parse_access_log", output_dir)
    out.write("access_rejects", rejects)
    return write_by_day(out, "access_log", rows, F.date_format("time_local", "yyyy-MM-dd"))


def parse_server_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Server records to eight columns; continuation lines go to rejects."""
    rows, rejects = logs.parse_server_lines(Inputs(spark, tables_dir)("server_lines", "line"))
    out = Outputs(spark, "parse_server_log", output_dir)
    out.write("server_rejects", rejects)
    return out.write_read("server_log", rows)


def server_log_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server records keyed by ``time_level_ip`` with a compact detail string and the remaining text."""
    return logs.key_server_lines(Inputs(spark, tables_dir)("server_lines", "line"))


def process_logs_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the three raw logs, write them and their rejects, and join performance with access rows by gid."""
    read = Inputs(spark, tables_dir)
    out = Outputs(spark, "process_logs_job", output_dir)
    perf, perf_rej = logs.parse_perf_lines(read("perf_lines", "line"))
    access, access_rej = logs.parse_access_lines(read("access_lines", "line"))
    server, server_rej = logs.parse_server_lines(read("server_lines", "line"))
    perf = write_by_day(out, "perf_log", perf, F.substring("date_time", 1, 10))
    access = write_by_day(out, "access_log", access, F.date_format("time_local", "yyyy-MM-dd"))
    out.write("server_log", server)
    out.write("perf_rejects", perf_rej)
    out.write("access_rejects", access_rej)
    out.write("server_rejects", server_rej)
    p = perf.filter(F.col("gid").isNotNull() & (F.col("gid") != "-")).select("gid", "date_time", "url", "rqt")
    a = access.filter(F.col("gid").isNotNull() & (F.col("gid") != "-")).select(
        "gid", "time_local", "status", "request_time", "request_url")
    return rq.correlate_logs(p, a, "gid", "gid").select("gid", "date_time", "url", "rqt", "time_local", "status",
                                                         "request_time", "request_url")


def call_chain_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response time and number of records for every code path in the performance log's call chains."""
    rows, _ = logs.parse_perf_lines(Inputs(spark, tables_dir)("perf_lines", "line"))
    return rq.call_chain_times(rows)


def request_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL template and hour: requests, share slower than three seconds and share of server errors."""
    access, _ = logs.parse_access_lines(Inputs(spark, tables_dir)("access_lines", "line"))
    words = split_words("request_url")
    url = F.coalesce(F.get(words, 1), F.get(words, 0))
    return (access.groupBy(rq.bare_url_template(url).alias("url_template"), F.date_trunc("hour", "time_local").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("request_time") > 3).cast("int")).alias("slow_share"),
                 F.avg(F.col("status").rlike(SERVER_ERROR).cast("int")).alias("error_share")))


def request_log_counts(spark: SparkSession, perf_paths: str, access_paths: str, server_paths: str,
                       output_dir: str | None = None) -> DataFrame:
    """What each request left in the three raw logs, each given as ``;``-separated paths; writes the rejected lines.

    Returns ``(gid, n_perf, n_access, n_server, n_errors, n_5xx)``.
    """
    out = Outputs(spark, "request_log_counts", output_dir)
    marks = {"perf": [], "access": [F.col("status").rlike(SERVER_ERROR).alias("n_5xx")],
             "server": [(F.col("level") == "ERROR").alias("n_errors")]}
    records = None
    for kind, paths in [("perf", perf_paths), ("access", access_paths), ("server", server_paths)]:
        rows, rejects = load_logs(spark, paths, kind)
        out.write(f"{kind}_rejects", rejects)
        rows = rows.select("gid", F.lit(True).alias(f"n_{kind}"), *marks[kind])
        records = records.unionByName(rows, allowMissingColumns=True) if records else rows
    return records.filter(~F.col("gid").isin("", "-")).groupBy("gid").agg(
        *[F.count_if(c).alias(c) for c in ["n_perf", "n_access", "n_server", "n_errors", "n_5xx"]])


# ---------------------------------------------------------------- indexed requests

def _perf(spark, tables_dir) -> DataFrame:
    return Inputs(spark, tables_dir)("perf_docs", *PERF_DOC_COLUMNS)


def _server(spark, tables_dir) -> DataFrame:
    return Inputs(spark, tables_dir)("server_docs", *SERVER_DOC_COLUMNS)


def logs_in_time_range(spark: SparkSession, tables_dir: str,
                       start: str = "2024-03-05 00:00:00", end: str = "2024-03-07 00:00:00") -> DataFrame:
    """Requests with a gid strictly inside the time range, in time order."""
    return rq.requests_in_range(_perf(spark, tables_dir), start, end).orderBy("ts")


def slow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that took more than three seconds, with an ISO timestamp."""
    return rq.slow_requests(_perf(spark, tables_dir))


def generalize_request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request URL templates with user and tracking values blanked."""
    p = _perf(spark, tables_dir)
    return p.select("gid", "url", rq.request_url_template("url").alias("url_new"))


def generalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare URL templates with user, company and tracking values blanked."""
    p = _perf(spark, tables_dir)
    return p.select("gid", "url", rq.bare_url_template("url").alias("url_new"))


def clean_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages with punctuation replaced by spaces."""
    s = _server(spark, tables_dir)
    return s.select("gid", "log_content", clean_text("log_content").alias("cleaned"))


def request_message_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One digest string of each request's cleaned, shortened messages."""
    return rq.message_digests(_server(spark, tables_dir))


def tokenize_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of each request's message digest."""
    return rq.digest_tokens(rq.message_digests(_server(spark, tables_dir)))


def distinct_hosts_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct host names that logged each request, as one string."""
    return rq.distinct_hosts(_server(spark, tables_dir))


def standardize_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of CPU, memory and response time over the whole table."""
    p = _perf(spark, tables_dir)
    return rq.standardize(p, ["ucpu", "mem", "rqt"], keep=["gid"])


def slowest_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten URLs with the highest mean response time."""
    return rq.slowest_urls(_perf(spark, tables_dir))


def slow_request_ids(perf: DataFrame, min_rqt: float = 3.0) -> DataFrame:
    return (perf.filter((F.col("rqt") > min_rqt) & F.col("gid").isNotNull() & (F.col("gid") != "-"))
            .select("gid").distinct())


def logs_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server messages of every request slower than three seconds (no cap on the number of ids)."""
    ids = slow_request_ids(_perf(spark, tables_dir))
    return _server(spark, tables_dir).join(ids, "gid", "left_semi")


def request_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow requests with their metrics and message digest."""
    slow = _perf(spark, tables_dir).filter((F.col("rqt") > 3) & F.col("gid").isNotNull())
    digests = rq.message_digests(_server(spark, tables_dir).join(slow.select("gid").distinct(), "gid",
                                                                 "left_semi"))
    return slow.join(digests, "gid").select("gid", "url", "rqt", "ucpu", "mem", "digest")


def slow_url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL template: request count, mean response time and number of slow requests."""
    p = _perf(spark, tables_dir).filter(F.col("rqt").isNotNull())
    return (p.groupBy(rq.request_url_template("url").alias("url_new"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rqt").alias("avg_rqt"),
                 F.count_if(F.col("rqt") > 3).alias("n_slow")))


def abnormal_requests_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank the requests of each URL template by how unusual their metrics and log messages are.

    The ranked requests are written with their message digest.
    """
    perf = _perf(spark, tables_dir).filter(F.col("gid").isNotNull())
    requests = perf.join(rq.message_digests(_server(spark, tables_dir)), "gid").select(
        "gid", rq.request_url_template("url").alias("url_new"), "rqt", "ucpu", "mem", "digest")
    ranked = Outputs(spark, "abnormal_requests_job", output_dir).write_read(
        "ranked_requests", rank_by_abnormality(requests, "url_new", ["rqt", "ucpu", "mem"], "digest", "gid"))
    return ranked.select("gid", "url_new", "rqt", "ucpu", "mem", "score", "rank")


FEATURE_COLUMNS = ["ucpu", "mem", "rqt", "sqlc", "sqlt", "rps"]


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``array<double>`` of the six request metrics per complete request."""
    p = _perf(spark, tables_dir)
    complete = p.dropna(subset=FEATURE_COLUMNS)
    return complete.select("gid", rq.feature_array(FEATURE_COLUMNS).alias("features"))


def export_libsvm_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Request metrics as sparse labelled lines (label 1 when slower than three seconds); writes a text folder."""
    p = _perf(spark, tables_dir).filter(F.col("rqt").isNotNull())
    lines = rq.libsvm_lines(p, F.when(F.col("rqt") > 3, F.lit(1)).otherwise(F.lit(0)),
                            ["ucpu", "mem", "sqlc", "sqlt", "rps"])
    out = Outputs(spark, "export_libsvm_features", output_dir)
    path = out.write("features_libsvm", lines, fmt="text")
    return spark.read.text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- load series

SLOT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})_([0-9]{1,2})$"


def hourly_load(dc_load: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``M/d/yy_H`` slots to UTC hours; returns ``(series, rejects)``."""
    slot = F.col("slot")
    parts = [F.regexp_extract(slot, SLOT_PATTERN, i).try_cast("int") for i in range(1, 5)]
    month, day, yy, hour = parts
    matched = F.coalesce(slot.rlike(SLOT_PATTERN), F.lit(False))
    date = F.try_make_timestamp(2000 + yy, month, day, hour, F.lit(0), F.lit(0))
    staged = dc_load.select("host", "slot", "cpu_load",
                            F.when(matched & (hour <= 23), date).alias("ts"))
    series = staged.filter(F.col("ts").isNotNull()).select("host", "ts", "cpu_load")
    rejects = staged.filter(F.col("ts").isNull()).select("host", "slot", "cpu_load")
    return series, rejects


def import_load_series(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hourly data-centre load readings as a UTC time series; unparseable slots go to rejects."""
    series, rejects = hourly_load(Inputs(spark, tables_dir)("dc_load", "host", "slot", "cpu_load"))
    out = Outputs(spark, "import_load_series", output_dir)
    out.write("load_rejects", rejects)
    return out.write_read("load_series", series)


def forecast_last_day(series: DataFrame) -> DataFrame:
    """``(host, ts, real, predicted)`` for each host's last 24 hours, predicted from its earlier readings.

    The prediction is the mean earlier reading of the same hour of day, or of all hours where that hour has none.
    """
    hourly = series.filter(F.col("cpu_load").isNotNull()).groupBy("host", "ts").agg(F.avg("cpu_load").alias("real"))
    last = hourly.groupBy("host").agg(F.max("ts").alias("_last"))
    marked = hourly.join(last, "host").select("host", "ts", "real", F.hour("ts").alias("_hour"),
                                              (F.col("ts") > F.col("_last") - F.expr("INTERVAL 24 HOURS")).alias("_recent"))
    earlier = marked.filter(~F.col("_recent") & (F.abs("real") < float("inf")))
    by_hour = earlier.groupBy("host", "_hour").agg(F.avg("real").alias("_same_hour"))
    by_host = earlier.groupBy("host").agg(F.avg("real").alias("_any_hour"))
    return (marked.filter("_recent").join(by_host, "host").join(by_hour, ["host", "_hour"], "left")
            .select("host", "ts", "real", F.coalesce("_same_hour", "_any_hour").alias("predicted")))


def forecast_load_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast each data-centre host's last day of CPU load; write real and predicted values as CSV, by host."""
    series, _ = hourly_load(Inputs(spark, tables_dir)("dc_load", "host", "slot", "cpu_load"))
    out = Outputs(spark, "forecast_load_job", output_dir)
    forecast = out.write_read("forecast", forecast_last_day(series))
    forecast.select("host", F.date_format("ts", "MM/dd/yyyy HH:mm:ss").alias("DateTime"), "real", "predicted") \
        .write.mode("overwrite").option("header", "true").partitionBy("host").csv(out.path("forecast_csv"))
    return forecast


def timestamped_series(df: DataFrame, col: str = "date_time") -> DataFrame:
    """Rows of a ``M/d/yyyy H:mm:ss`` keyed file with an ISO UTC timestamp added."""
    ts = F.try_to_timestamp(F.col(col), F.lit("M/d/yyyy H:mm:ss"))
    return df.withColumn("iso", iso_utc(ts))


def forecast_errors(spark: SparkSession, paths: list[str], output_dir: str | None = None) -> DataFrame:
    """How far each host's forecast was off per UTC day: ``(host, day, n, mae, rmse)``.

    ``paths`` are CSV files or folders with the columns ``host``, ``DateTime`` (``M/d/yyyy H:mm:ss``), ``real`` and
    ``predicted``, in any order. All imported records are written with an ISO timestamp; records that lack a
    time or a finite value count for no day.
    """
    use_utc(spark)
    out = Outputs(spark, "forecast_errors", output_dir)
    records = read_csv_by_name(spark, paths, "host string, DateTime string, real double, predicted double")
    records = out.write_read("forecast_records", timestamped_series(records, "DateTime"))
    off = F.abs(F.col("real") - F.col("predicted"))
    days = records.select("host", F.to_date(F.substring("iso", 1, 10)).alias("day"), off.alias("off"))
    return days.filter(F.col("day").isNotNull() & (F.col("off") < float("inf"))).groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("off").alias("mae"), F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("rmse"))


# ---------------------------------------------------------------- reference SQL (DuckDB, views named as tables)

_DOC_TS = "try_strptime(timestamp, '%Y-%m-%d %H:%M:%S,%g')"
_CLEAN = "translate({0}, '/'':[](){{}}.\",=', '             ')"

LOGS_IN_TIME_RANGE_SQL = f"""
SELECT gid, url, ucpu, mem, {_DOC_TS} AS ts, sqlc, sqlt, rps, rqt FROM perf_docs
WHERE gid IS NOT NULL AND {_DOC_TS} > TIMESTAMP '2024-03-05 00:00:00' AND {_DOC_TS} < TIMESTAMP '2024-03-07 00:00:00'
"""

SLOW_REQUESTS_SQL = f"""
SELECT gid, url, rqt, timestamp, strftime({_DOC_TS}, '%Y-%m-%dT%H:%M:%S.%g+0000') AS iso
FROM perf_docs WHERE rqt > 3
"""

CLEAN_LOG_TEXT_SQL = f"SELECT gid, log_content, {_CLEAN.format('log_content')} AS cleaned FROM server_docs"

REQUEST_MESSAGE_DIGEST_SQL = f"""
WITH m AS (SELECT gid, timestamp, substr({_CLEAN.format('log_content')}, 1, 100) AS msg FROM server_docs
           WHERE gid IS NOT NULL AND log_content IS NOT NULL)
SELECT gid, string_agg(msg, '_*_' ORDER BY timestamp NULLS LAST, msg) AS digest FROM m GROUP BY gid
"""

DISTINCT_HOSTS_PER_REQUEST_SQL = """
SELECT gid, string_agg(DISTINCT host.name, '_' ORDER BY host.name) AS hosts FROM server_docs
WHERE gid IS NOT NULL AND host.name IS NOT NULL GROUP BY gid
"""

STANDARDIZE_METRICS_SQL = """
SELECT gid,
  CASE WHEN ucpu IS NULL THEN NULL WHEN coalesce(stddev_samp(ucpu) OVER (), 0) = 0 OR isnan(stddev_samp(ucpu) OVER ())
       THEN 0.0 ELSE (ucpu - avg(ucpu) OVER ()) / stddev_samp(ucpu) OVER () END AS ucpu_z,
  CASE WHEN mem IS NULL THEN NULL WHEN coalesce(stddev_samp(mem) OVER (), 0) = 0 OR isnan(stddev_samp(mem) OVER ())
       THEN 0.0 ELSE (mem - avg(mem) OVER ()) / stddev_samp(mem) OVER () END AS mem_z,
  CASE WHEN rqt IS NULL THEN NULL WHEN coalesce(stddev_samp(rqt) OVER (), 0) = 0 OR isnan(stddev_samp(rqt) OVER ())
       THEN 0.0 ELSE (rqt - avg(rqt) OVER ()) / stddev_samp(rqt) OVER () END AS rqt_z
FROM perf_docs
"""

SLOWEST_URLS_SQL = """
WITH u AS (SELECT url, count(*) AS n, avg(rqt) AS avg_rqt FROM perf_docs
           WHERE url IS NOT NULL AND rqt IS NOT NULL GROUP BY url),
r AS (SELECT *, row_number() OVER (ORDER BY avg_rqt DESC, url COLLATE "C") AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, url, n, avg_rqt FROM r WHERE rank <= 10
"""

LOGS_FOR_REQUESTS_SQL = """
SELECT gid, timestamp, params, log_content, host FROM server_docs
WHERE gid IN (SELECT gid FROM perf_docs WHERE rqt > 3 AND gid IS NOT NULL AND gid <> '-')
"""

REQUEST_TRACE_SQL = f"""
SELECT p.gid, p.url, p.rqt, p.ucpu, p.mem, d.digest FROM perf_docs p
JOIN ({REQUEST_MESSAGE_DIGEST_SQL}) d USING (gid) WHERE p.rqt > 3 AND p.gid IS NOT NULL
"""

ASSEMBLE_FEATURES_SQL = """
SELECT gid, [ucpu, mem, rqt, CAST(sqlc AS DOUBLE), sqlt, rps] AS features FROM perf_docs
WHERE ucpu IS NOT NULL AND mem IS NOT NULL AND rqt IS NOT NULL AND sqlc IS NOT NULL
  AND sqlt IS NOT NULL AND rps IS NOT NULL
"""

GENERALIZE_URLS_SQL = """
WITH f AS (SELECT gid, url, coalesce(regexp_extract(coalesce(url, ''), '(\\S+)', 1), '') AS u FROM perf_docs)
SELECT gid, url,
  CASE WHEN strpos(u, '?') > 0
       THEN split_part(u, '?', 1) || '?' || substr(regexp_replace('&' || substr(u, strpos(u, '?') + 1),
            '&([^&=]*(crb|user|company)[^&=]*)=[^&]*', '&\\1=', 'g'), 2)
       ELSE u END AS url_new
FROM f
"""

TOKENIZE_LOG_MESSAGES_SQL = f"""
SELECT gid, list_filter(regexp_split_to_array(translate(digest, '_,*', '   '), '\\s+'), lambda t: t <> '') AS tokens
FROM ({REQUEST_MESSAGE_DIGEST_SQL})
"""

_LIBSVM_VALUE = "CASE WHEN {0} IS NOT NULL AND {0} <> 0 THEN '{1}:' || CAST(CAST({0} AS DOUBLE) AS VARCHAR) END"

EXPORT_LIBSVM_FEATURES_SQL = f"""
SELECT concat_ws(' ', CASE WHEN rqt > 3 THEN '1' ELSE '0' END,
                 {_LIBSVM_VALUE.format('ucpu', 1)}, {_LIBSVM_VALUE.format('mem', 2)}, {_LIBSVM_VALUE.format('sqlc', 3)},
                 {_LIBSVM_VALUE.format('sqlt', 4)}, {_LIBSVM_VALUE.format('rps', 5)}) AS line
FROM perf_docs WHERE rqt IS NOT NULL
"""

_SLOT = "TRY_CAST(regexp_extract(slot, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})_([0-9]{1,2})$', GROUP) AS INTEGER)"
_SLOT_PARTS = ", ".join(_SLOT.replace("GROUP", str(i)) + f" AS {name}" for i, name in enumerate(["mo", "d", "y", "h"], 1))

IMPORT_LOAD_SERIES_SQL = f"""
WITH p AS (SELECT host, cpu_load, {_SLOT_PARTS} FROM dc_load),
v AS (SELECT host, cpu_load, TRY_CAST(printf('%04d-%02d-%02d', 2000 + y, mo, d) AS DATE) AS day, h FROM p
      WHERE mo IS NOT NULL AND h <= 23)
SELECT host, CAST(day AS TIMESTAMP) + to_hours(h) AS ts, cpu_load FROM v WHERE day IS NOT NULL
"""
