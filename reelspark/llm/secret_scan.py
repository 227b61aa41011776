"""Secrets in texts, with weak candidates confirmed by the parts around them.

Assignments of secrets, access keys and long hex strings are reported wherever they stand. Account names,
random-looking strings and endpoints are common in clean text, so they are weak candidates: an identifier and
a secret within the same scope of characters confirm each other if they are different strings, and a confirmed
pair confirms the endpoints in its scope. Parts are joined as intervals, by blocks of positions within a document, so the work grows
with the parts per scope and not with the parts per document squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

#: Spans reported wherever they stand. Only the assigned value has a least length; a shorter one is matched and dropped.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Weak candidates.
IDENTIFIER = r"""(?i:access_?key_?id|client_?id|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}"
ENDPOINT = r"[a-z][a-z0-9+]{1,9}://[^\s\"'<>]+"
KINDS = ("assign", "access", "hex", "identifier", "candidate", "endpoint")
SPAN = "array<struct<start:int,rank:int,stop:int>>"
#: Matches added up together, see `spans`.
RUN = 500


def spans(text: Column, pattern: str, rank: int, least: int = 0) -> Column:
    """Position of every leftmost non-overlapping match, in code points; ``least`` is the least length of group 1.

    Splitting by the pattern gives the text between its matches, so adding up lengths gives their positions. An
    array is copied whenever it grows, so spans are gathered in runs of `RUN` matches before they join the rest.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if least else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), value.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("spans"))

    def add(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop")))
        wanted = part["match"].isNotNull() & (F.length(part["value"]) >= least)
        return F.struct(stop.alias("at"), F.when(wanted, F.concat(F.coalesce(acc["spans"], F.array().cast(SPAN)), span)).otherwise(
            acc["spans"]).alias("spans"))

    def add_run(acc: Column, run: Column) -> Column:
        found = F.aggregate(run, F.struct(acc["at"].alias("at"), F.lit(None).cast(SPAN).alias("spans")), add)
        return F.transform(F.array(found), lambda f: F.struct(f["at"].alias("at"), F.when(f["spans"].isNull(), acc["spans"]).otherwise(
            F.concat(F.coalesce(acc["spans"], F.array().cast(SPAN)), f["spans"])).alias("spans")))[0]

    def located(p: Column) -> Column:
        in_runs = F.transform(F.sequence(F.lit(1), F.size(p), F.lit(RUN)), lambda i: F.slice(p, i, RUN))
        return F.aggregate(in_runs, begin, add_run, lambda acc: acc["spans"])

    matched = F.when(text.rlike(pattern), F.transform(F.array(parts), located)[0])
    return F.coalesce(matched, F.array().cast(SPAN))


def _listed(found: Column) -> Column:
    """Spans as ``kind:start:stop``, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["stop"])), ",")


def _within(parts: DataFrame, others: DataFrame, scope: int, apart: bool = False) -> DataFrame:
    """The rows of ``parts`` that start within ``scope`` characters of a row of ``others`` in the same document.

    With ``apart``, rows whose spans overlap do not count.
    """
    block = (F.col("start") / scope).cast("int")
    near = others.select(F.col("row").alias("row_"), F.col("start").alias("start_"), F.col("stop").alias("stop_"), F.explode(
        F.array(block - 1, block, block + 1)).alias("block_"))
    close = (F.col("row") == F.col("row_")) & (F.col("block") == F.col("block_")) & (F.abs(F.col("start") - F.col("start_")) <= scope)
    if apart:
        close &= (F.col("start") >= F.col("stop_")) | (F.col("stop") <= F.col("start_"))
    return parts.withColumn("block", block).join(near, close, "left_semi").drop("block")


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id, base, linked`` per row of ``docs``: arrays of spans ``start, rank, stop`` in code points.

    ``docs`` needs ``doc_id`` and ``text``; more columns are ignored. ``rank`` is the place of the kind in `KINDS`; ``base`` holds
    the first three kinds, ``linked`` the weak candidates that complementary parts within ``scope`` confirm.
    Null texts count as empty; repeated rows are judged one by one.
    """
    text = F.col("text")
    strong = F.concat(spans(text, ASSIGN, 0, 8), spans(text, ACCESS, 1), spans(text, HEX, 2))
    weak = F.concat(spans(text, IDENTIFIER, 3), spans(text, CANDIDATE, 4), spans(text, ENDPOINT, 5))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", strong.alias("base"), weak.alias("weak")).withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows, work_dir(docs.sparkSession, "secrets"))  # fixes the row numbers

    parts = rows.filter(F.size("weak") > 0).select("row", F.explode(F.concat("base", "weak")).alias("part")).select("row", "part.*")
    # access keys and many account ids are random-looking themselves: a string inside an identifier is no secret
    named = F.max(F.when(F.col("rank").isin(1, 3), F.col("stop"))).over(Window.partitionBy("row").orderBy("start"))
    secrets = parts.withColumn("named", named).filter("rank in (0, 2) or rank = 4 and (named is null or named <= start)").drop("named")
    identifiers = parts.filter("rank in (1, 3)")
    known, confirmed = _within(identifiers, secrets, scope, apart=True), _within(secrets, identifiers, scope, apart=True)
    endpoints = _within(parts.filter("rank = 5"), confirmed, scope)
    linked = known.unionByName(confirmed).unionByName(endpoints).filter("rank >= 3").groupBy("row").agg(
        F.collect_set(F.struct("start", "rank", "stop")).alias("linked"))
    return rows.join(linked, "row", "left").select("doc_id", "base", F.coalesce("linked", F.array().cast(SPAN)).alias("linked"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in ``documents``: counts by kind and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "linked")).alias("spans"))
