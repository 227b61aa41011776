"""Operators over indexed request documents (``perf_docs``) and their server messages (``server_docs``).

They prepare the request-clustering job: URL templates, message digests per
request, z-scores and feature arrays. All are native column expressions and
decomposable aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import clean_log_text, replace_chars_with_space, split_words, trim_ws
from reelspark.functions.time import iso_utc
from reelspark.operators.ranking import global_top_k

DOC_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
DIGEST_SEPARATOR = "_*_"
MESSAGE_LIMIT = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def doc_time(c="timestamp") -> Column:
    """``yyyy-MM-dd HH:mm:ss,SSS`` text as a timestamp in the session zone (UTC); null when unparseable."""
    return F.try_to_timestamp(_col(c), F.lit(DOC_TIME_FORMAT))


# ---------------------------------------------------------------- time filters

def requests_in_range(perf: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Requests with a gid whose time lies strictly between ``start`` and ``end`` (either optional).

    Times are stored as text that sorts by time, so the bounds are also given as text, which the scan can use.
    """
    df = perf.withColumn("ts", doc_time("timestamp")).filter(F.col("gid").isNotNull())
    if start is not None:
        low = F.to_timestamp(F.lit(start))
        df = df.filter((F.col("ts") > low) & (F.col("timestamp") >= F.date_format(low, DOC_TIME_FORMAT)))
    if end is not None:
        high = F.to_timestamp(F.lit(end))
        df = df.filter((F.col("ts") < high) & (F.col("timestamp") <= F.date_format(high, DOC_TIME_FORMAT)))
    return df.select("gid", "url", "ucpu", "mem", "ts", "sqlc", "sqlt", "rps", "rqt")


def slow_requests(perf: DataFrame, min_rqt: float = 3.0) -> DataFrame:
    """Requests slower than ``min_rqt`` seconds, with an ISO timestamp."""
    return perf.filter(F.col("rqt") > min_rqt).select(
        "gid", "url", "rqt", "timestamp", iso_utc(doc_time("timestamp")).alias("iso"))


# ---------------------------------------------------------------- URL templates

def blank_query_params(url: Column, name_parts: list[str]) -> Column:
    """Blank the value (up to the next '&') of every query parameter whose name contains a part.

    Parameter names and all other parameters stay; text before the first '?' is untouched.
    """
    has_query = F.instr(url, "?") > 0
    path = F.substring_index(url, "?", 1)
    query = F.substring(url, F.length(path) + 2, 1 << 30)
    names = "|".join(name_parts)
    blanked = F.regexp_replace(F.concat(F.lit("&"), query), rf"&([^&=]*(?:{names})[^&=]*)=[^&]*", "&$1=")
    return F.when(has_query, F.concat(path, F.lit("?"), F.substring(blanked, 2, 1 << 30))).otherwise(url)


def _occurs_after_first(u: Column, word: str) -> Column:
    return F.instr(F.substring(u, 2, 1 << 30), word) > 0


def request_url_template(url) -> Column:
    """Template of a request URL (``METHOD url PROTOCOL`` or bare), blanking user and tracking values.

    Acts only when ``crb``, ``user`` or ``company`` occurs after the first
    character: anything naming ``perfLogServlet`` becomes ``/perfLogServlet``; a
    request line gives its URL with ``crb``/``user`` parameter values blanked
    (company values stay); other text is unchanged. Null becomes ''.
    """
    u = F.coalesce(_col(url), F.lit(""))
    acts = _occurs_after_first(u, "crb") | _occurs_after_first(u, "user") | _occurs_after_first(u, "company")
    request_line = r"([A-Z]+)\s+(\S+)\s+(\S+)"
    inner = F.regexp_extract(u, request_line, 2)
    return (F.when(~acts, u)
            .when(_occurs_after_first(u, "perfLogServlet"), F.lit("/perfLogServlet"))
            .when(u.rlike(request_line), blank_query_params(inner, ["crb", "user"]))
            .otherwise(u))


def bare_url_template(url) -> Column:
    """First non-space run of the URL with ``crb``, ``user`` and ``company`` values blanked; null gives ''."""
    u = F.coalesce(_col(url), F.lit(""))
    first = F.regexp_extract(u, r"(\S+)", 1)
    return blank_query_params(first, ["crb", "user", "company"])


# ---------------------------------------------------------------- message digests

def message_digests(server: DataFrame) -> DataFrame:
    """``(gid, digest)``: each request's cleaned messages, cut to 100 characters, joined by ``_*_``.

    Messages are ordered by their timestamp text (nulls last), then by the cut
    text, so the digest does not depend on row order. ``collect_list`` merges
    partial lists map-side; the sort happens once per request.
    """
    msgs = server.filter(F.col("gid").isNotNull() & F.col("log_content").isNotNull()).select(
        "gid", F.col("timestamp").isNull().alias("_late"), F.col("timestamp").alias("_t"),
        F.substring(clean_log_text("log_content"), 1, MESSAGE_LIMIT).alias("_m"))
    per_gid = msgs.groupBy("gid").agg(F.array_sort(F.collect_list(F.struct("_late", "_t", "_m"))).alias("_l"))
    return per_gid.select("gid", F.array_join(F.transform("_l", lambda e: e["_m"]), DIGEST_SEPARATOR)
                          .alias("digest"))


def digest_tokens(digests: DataFrame) -> DataFrame:
    """``(gid, tokens)``: digest with ``_ , *`` as spaces, split on white space, empty tokens dropped."""
    return digests.select("gid", split_words(replace_chars_with_space("digest", "_,*")).alias("tokens"))


def distinct_hosts(server: DataFrame) -> DataFrame:
    """``(gid, hosts)``: distinct host names per request, sorted by code point, '_'-joined."""
    named = server.select("gid", F.col("host.name").alias("hosts"))
    return concat_distinct(named, "gid", "hosts")


# ---------------------------------------------------------------- metrics

def zscore_columns(df: DataFrame, cols: list[str]) -> dict[str, Column]:
    """z-score expressions ``(x - mean) / sample stddev`` over the whole table, per column.

    The means and deviations are one aggregate row (bounded size), fetched once
    and folded into the plan as literals. A zero or undefined deviation gives 0;
    null stays null.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        if mean is None or sd is None or sd != sd or sd == 0.0:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c) - F.lit(mean)) / F.lit(sd)
    return out


def standardize(df: DataFrame, cols: list[str], keep: list[str], suffix: str = "_z") -> DataFrame:
    """``keep`` columns plus one z-score column per metric."""
    z = zscore_columns(df, cols)
    return df.select(*keep, *[z[c].alias(c + suffix) for c in cols])


def feature_array(cols: list[str]) -> Column:
    """The columns as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def slowest_urls(perf: DataFrame, n: int = 10, url_col: str = "url") -> DataFrame:
    """``(rank, url, n, avg_rqt)``: the n URLs of highest mean response time, ties by URL."""
    per_url = (perf.filter(F.col(url_col).isNotNull() & F.col("rqt").isNotNull())
               .groupBy(F.col(url_col).alias("url"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg("rqt").alias("avg_rqt")))
    top = global_top_k(per_url, [F.col("avg_rqt").desc(), F.col("url").asc()], n)
    return top.select(F.col("rank").cast("int"), "url", "n", "avg_rqt")


def libsvm_lines(perf: DataFrame, label: Column, features: list[str]) -> DataFrame:
    """Sparse ``label index:value ...`` lines (1-based, null and zero values omitted)."""
    entries = F.array(*[
        F.when(F.col(c).isNotNull() & (F.col(c).cast("double") != 0.0),
               F.concat(F.lit(f"{i + 1}:"), F.col(c).cast("double").cast("string")))
        for i, c in enumerate(features)])
    return perf.select(F.concat_ws(" ", label.cast("string"),
                                   F.filter(entries, lambda e: e.isNotNull())).alias("line"))


def correlate_logs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   how: str = "inner") -> DataFrame:
    """Join two logs on their request ids with any join type, keeping one key column (``left_key``)."""
    r = right.withColumnRenamed(right_key, "_rkey")
    joined = left.join(r, F.col(left_key) == F.col("_rkey"), how)
    return joined.withColumn(left_key, F.coalesce(F.col(left_key), F.col("_rkey"))).drop("_rkey")


def concat_distinct(df: DataFrame, key: str, col: str, sep: str = "_") -> DataFrame:
    """``(key, col)``: the distinct non-null values per key, sorted by code point, joined by ``sep``."""
    return (df.filter(F.col(key).isNotNull() & F.col(col).isNotNull()).groupBy(key)
            .agg(F.array_join(F.array_sort(F.collect_set(col)), sep).alias(col)))


def call_chain_times(perf: DataFrame) -> DataFrame:
    """``(path, depth, n, total_rqt, n_end)``: response time of every leading part of the call chains.

    ``perf`` has ``stk``, calls separated by ``>`` with the outermost first, and ``rqt`` as text. ``n`` records start with the
    path and ``n_end`` are exactly it. Equal chains are added up before they are cut into paths.
    """
    calls = F.filter(F.transform(F.split("stk", ">"), trim_ws), lambda c: c != "")
    timed = perf.filter(F.col("stk").isNotNull() & F.col("rqt").cast("string").rlike(r"^[0-9]+(\.[0-9]+)?$"))
    chains = timed.select(calls.alias("calls"), F.col("rqt").cast("double").alias("rqt")).filter(F.size("calls") > 0) \
        .groupBy("calls").agg(F.count(F.lit(1)).alias("n"), F.sum("rqt").alias("total"))
    paths = chains.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("calls")))).select(
        F.array_join(F.slice("calls", 1, F.col("depth")), " > ").alias("path"), "depth", "n", "total",
        F.when(F.col("depth") == F.size("calls"), F.col("n")).otherwise(0).alias("end"))
    return paths.groupBy("path", "depth").agg(F.sum("n").alias("n"), F.sum("total").alias("total_rqt"), F.sum("end").alias("n_end"))
