"""Parsers for the three raw request logs: performance, access and server.

Each parser is a single projection of native column expressions over whole
lines (``read.text`` or a ``line`` column); nothing runs per row in Python, so
parsing stays inside whole-stage code generation and scales with the scan.
Each returns ``(rows, rejects)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import trim_ws

# ---------------------------------------------------------------- performance log

# Keys of the performance log, in column order (columns are the keys lower-cased).
PERF_KEYS = [
    "PLV", "CIP", "CMID", "CMN", "SN", "DPN", "UID", "UN", "LOC", "EID", "AGN", "RID",
    "MTD", "URL", "RQT", "MID", "PID", "PQ", "MEM", "CPU", "UCPU", "SCPU", "FRE", "FWR",
    "NRE", "NWR", "SQLC", "SQLT", "RPS", "SID", "GID",
]
PERF_COLUMNS = ["date_time", "cost_time", *[k.lower() for k in PERF_KEYS], "stk"]

# One field: KEY="quoted text" or KEY=value-up-to-white-space, KEY at the start or after white space.
# Group 1 is the tag: ``KEY=`` for a plain value, ``KEY="`` for a quoted one (a closing quote exists);
# group 2 is the value without its quotes. Both groups come from the same left-to-right matches.
_PERF_FIELD = r'(?<![^\s])([A-Z]+=(?:"(?=[^"]*"))?)((?<=")[^"]*|\S*)"?'


def _winner(key: str) -> Column:
    """Value of ``key``: its last quoted occurrence, else its last plain one (arrays are reversed)."""
    quoted = F.array_position("_tags", F.lit(key + '="')).cast("int")
    plain = F.array_position("_tags", F.lit(key + "=")).cast("int")
    return trim_ws(F.when(quoted > 0, F.element_at("_vals", quoted)).when(plain > 0, F.element_at("_vals", plain)))


def parse_perf_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``KEY=value`` performance lines to the 34-column table.

    ``date_time`` is the text before the first comma and ``cost_time`` the next
    four characters as an integer. ``stk`` is everything after the first
    ``STK=``; only the text before it holds fields. For a repeated key the last
    quoted occurrence wins, else the last unquoted one. Lines without a comma
    are rejects. Fields are found with two ``regexp_extract_all`` calls and
    looked up with ``array_position``, so the parse needs no lambda functions.
    """
    line = F.col(col)
    has_comma = F.instr(line, ",") > 0
    date_time = F.substring_index(line, ",", 1)
    after = F.substring(line, F.length(date_time) + 2, 1 << 30)
    cost_time = trim_ws(F.substring(after, 1, 4)).try_cast("int")
    rest = trim_ws(F.substring(after, 5, 1 << 30))
    stk_at = F.instr(rest, "STK=")
    stk = F.when(stk_at > 0, trim_ws(F.substring(rest, stk_at + 4, 1 << 30)))
    fields = F.when(stk_at > 0, F.substring(rest, 1, stk_at - 1)).otherwise(rest)
    parsed = lines.select(
        line.alias("_line"), has_comma.alias("_ok"), date_time.alias("date_time"),
        cost_time.alias("cost_time"), stk.alias("stk"),
        F.reverse(F.regexp_extract_all(fields, F.lit(_PERF_FIELD), 1)).alias("_tags"),
        F.reverse(F.regexp_extract_all(fields, F.lit(_PERF_FIELD), 2)).alias("_vals"),
    )
    rows = parsed.filter("_ok").select("date_time", "cost_time", *[_winner(k).alias(k.lower()) for k in PERF_KEYS],
                                       "stk")
    rejects = parsed.filter(~F.col("_ok")).select(F.col("_line").alias("line"))
    return rows, rejects


# ---------------------------------------------------------------- access log

ACCESS_COLUMNS = ["remote_addr", "proxy_addr", "remote_user", "time_local", "request_url", "status",
                  "bytes_sent", "http_referer", "http_user_agent", "jsession_id", "gid", "company_id",
                  "request_time", "request_length"]

_IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ACCESS_TIME = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000$"


def _ip_or_zero(c: Column) -> Column:
    return F.when(c.rlike(_IPV4), c).otherwise(F.lit("0.0.0.0"))


def _decimal_or_zero(c: Column) -> Column:
    return F.when(c.rlike(_DECIMAL), c.try_cast("double")).otherwise(F.lit(0.0))


def parse_access_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Access-log lines to fourteen typed columns.

    The first two white-space tokens are the client and proxy addresses (kept
    when dotted IPv4, else 0.0.0.0). In the rest, brackets act as double quotes
    and tokens are quoted strings or runs of non-space characters. Lines with
    fewer than 13 tokens, or whose time token is not ``dd/MMM/yyyy:HH:mm:ss +0000``,
    are rejects. An unparseable number becomes 0 on its own.
    """
    line = F.col(col)
    trimmed = F.ltrim(line)
    first = F.regexp_extract(trimmed, r"^(\S*)", 1)
    second = F.regexp_extract(trimmed, r"^\S*\s+(\S*)", 1)
    rest = F.regexp_extract(trimmed, r"^\S*\s+\S*(.*)$", 1)
    quoted_rest = F.translate(rest, "[]", '""')
    tokens = F.transform(F.regexp_extract_all(quoted_rest, F.lit(r'("[^"]*"|\S+)'), 1),
                         lambda t: F.regexp_replace(t, '"', ""))
    staged = lines.select(line.alias("_line"), first.alias("_a"), second.alias("_b"), tokens.alias("_t"))
    t = F.col("_t")

    def tok(i: int) -> Column:
        return F.get(t, i)

    time_text = tok(2)
    time_local = F.when(time_text.rlike(_ACCESS_TIME),
                        F.try_to_timestamp(F.substring(time_text, 1, 20), F.lit("dd/MMM/yyyy:HH:mm:ss")))
    staged = staged.withColumn("_time", time_local) \
        .withColumn("_ok", (F.size(t) >= 13) & F.col("_time").isNotNull())
    rows = staged.filter("_ok").select(
        _ip_or_zero(F.col("_a")).alias("remote_addr"), _ip_or_zero(F.col("_b")).alias("proxy_addr"),
        tok(0).alias("remote_user"), F.col("_time").alias("time_local"), tok(3).alias("request_url"),
        tok(4).alias("status"), _decimal_or_zero(tok(5)).alias("bytes_sent"),
        tok(6).alias("http_referer"), tok(7).alias("http_user_agent"), tok(8).alias("jsession_id"),
        tok(9).alias("gid"), tok(10).alias("company_id"),
        _decimal_or_zero(tok(11)).alias("request_time"), _decimal_or_zero(tok(12)).alias("request_length"))
    rejects = staged.filter(~F.col("_ok")).select(
        F.col("_line").alias("line"),
        F.when(F.size(t) < 13, F.lit("too few tokens")).otherwise(F.lit("bad time")).alias("reason"))
    return rows, rejects


# ---------------------------------------------------------------- server log

SERVER_COLUMNS = ["log_time", "level", "function", "ip_addr", "count", "gid", "db_info", "message"]

_RECORD_START = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}"
_BRACKET_TOKEN = r"\s+\[\S*\](?=\s|$)"


def _bracket_prefix(n: int) -> str:
    return r"^(\S+(?:\s+\S+)?(?:" + _BRACKET_TOKEN + r"){0," + str(n) + r"})"


def _server_parts(line: Column, n_brackets: int) -> tuple[Column, Column, Column]:
    """(log_time, level, brackets-array, rest) for a record line."""
    log_time = F.regexp_extract(line, r"^(\S+)", 1)
    level = F.regexp_extract(line, r"^\S+\s+(\S+)", 1)
    prefix = F.regexp_extract(line, _bracket_prefix(n_brackets), 1)
    after_level = F.regexp_extract(prefix, r"^\S+(?:\s+\S+)?(.*)$", 1)
    brackets = F.regexp_extract_all(after_level, F.lit(r"\[(\S*)\](?=\s|$)"), 1)
    rest = trim_ws(F.substring(line, F.length(prefix) + 1, 1 << 30))
    return log_time, level, brackets, rest


def parse_server_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Server-log records to eight columns; continuation lines (stack traces) are rejects.

    ``time level`` then up to five white-space-separated ``[text]`` tokens fill
    function, ip_addr, count, gid and db_info from the left (absent ones are
    empty strings); the trimmed remainder is the message, commas included.
    """
    line = F.col(col)
    is_record = line.rlike(_RECORD_START)
    log_time, level, brackets, rest = _server_parts(line, 5)
    fields = [F.coalesce(F.get(brackets, i), F.lit("")) for i in range(5)]
    staged = lines.select(line.alias("_line"), is_record.alias("_ok"))
    rows = lines.filter(is_record).select(
        log_time.alias("log_time"), level.alias("level"),
        *[f.alias(n) for f, n in zip(fields, SERVER_COLUMNS[2:7])],
        rest.alias("message"))
    rejects = staged.filter(~F.col("_ok")).select(F.col("_line").alias("line"))
    return rows, rejects


def key_server_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Server records as ``(key, detail, text)``.

    key = ``log_time_level_ip``; detail = ``function==count==<fourth bracket>``;
    text = everything after the fourth bracketed field, trimmed (db field included).
    """
    line = F.col(col)
    log_time, level, brackets, rest = _server_parts(line, 4)
    b = [F.coalesce(F.get(brackets, i), F.lit("")) for i in range(4)]
    return lines.filter(line.rlike(_RECORD_START)).select(
        F.concat_ws("_", log_time, level, b[1]).alias("key"),
        F.concat_ws("==", b[0], b[2], b[3]).alias("detail"),
        rest.alias("text"))
