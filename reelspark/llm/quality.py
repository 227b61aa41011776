"""Quality rules with robust outlier rejection.

Counts over a document's words, lines and symbols give a base rule and a vector of transformed rates. For each
language and source, the centre and covariance of these vectors are estimated on the half of the
documents that lie closest together (minimum covariance determinant), so junk cannot widen the estimate
that should reject it. Documents too far from their group's centre, by Mahalanobis distance, are rejected.
Groups with few documents are judged by wider ones, up to all documents.

Everything is DataFrame expressions; one pass reads the texts, later passes read one short row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

GAPS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
RATES = ("word_length", "symbol_rate", "line_rate", "repeat_rate")
#: Least standard deviation of each rate; most groups hold no symbol or repeated line at all.
FLOORS = (0.08, 0.5, 0.5, 0.1)
CORE = 0.5
#: A normal sample's covariance over its central half, in four dimensions, is this much too small.
CORE_SCALE = 2.11


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_array(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def words_in_repeats(words: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that occur more than once in the same text."""
    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.struct(
            F.xxhash64(*[w[i + k] for k in range(width)]).alias("window"), i.alias("at"))))

    def repeated(s: Column) -> Column:
        return F.sort_array(F.transform(F.filter(s, lambda x, i: (
            (i > 0) & (F.get(s, i - 1)["window"] == x["window"])) | F.coalesce(F.get(s, i + 1)["window"] == x["window"], F.lit(False))),
            lambda x: x["at"]))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last"))
        return F.aggregate(at, start, lambda acc, p: F.struct(
            (acc["words"] + F.least(F.lit(width), p - acc["last"])).alias("words"), p.alias("last")), lambda acc: acc["words"])

    return let(words, lambda w: F.when(F.size(w) < width, F.lit(0)).otherwise(let(windows(w), lambda s: covered(repeated(s)))))


def text_counts(text: Column) -> list[Column]:
    """The counts of `quality_verdicts`, from one text column without nulls."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, GAPS, "")) > 0)
    words = word_array(text)
    return [
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, GAPS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        words_in_repeats(words).cast("long").alias("n_repeat_words"),
    ]


def _rates() -> list[Column]:
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    return [
        F.log1p(share("word_chars", "n_words")).alias("word_length"),
        F.log1p(100 * share("n_symbols", "n_words")).alias("symbol_rate"),
        F.log1p(100 * share("n_dup_lines", "n_words")).alias("line_rate"),
        F.sqrt(share("n_repeat_words", "n_words")).alias("repeat_rate"),
    ]


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of the rates, per group."""
    n = range(len(RATES))
    found = rows.groupBy("lang_key", "source_key").agg(
        *[F.avg(RATES[i]).alias(f"m{i}") for i in n],
        *[F.covar_pop(RATES[i], RATES[j]).alias(f"c{i}{j}") for i in n for j in n if j <= i])
    for i in n:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") * CORE_SCALE - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOORS[i] ** 2) if i == j else rest / F.col(f"l{j}{j}")
            found = found.withColumn(f"l{i}{j}", factor)
    return found.select("lang_key", "source_key", *[f"m{i}" for i in n], *[f"l{i}{j}" for i in n for j in range(i + 1)])


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Mahalanobis distance of each row to its group's centre; null for a group without estimate."""
    joined = rows.join(estimate, ["lang_key", "source_key"], "left")
    for i, name in enumerate(RATES):
        known = sum((F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z{i}", (F.col(name) - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    distance = F.sqrt(sum((F.col(f"z{i}") ** 2 for i in range(len(RATES))), F.lit(0.0)))
    return joined.withColumn("distance", distance).select(*rows.columns, "distance")


def _with_groups(rows: DataFrame, min_group: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` keyed by the group that judges them, and the sound rows of each such group.

    The group is the source in its language, else the language's small sources, else the whole language, else all
    documents: the first with ``min_group`` sound rows, or the last. Languages differ in word length, so among
    all documents it counts from the median of the language.
    """
    sizes = rows.groupBy("lang_key", "source_key").agg(F.count_if(~F.col("base_failed")).alias("n"))
    sizes = materialize(sizes, f"{folder}/sizes")
    languages = rows.groupBy("lang_key").agg(
        F.percentile_approx(F.when(~F.col("base_failed"), F.col("word_length")), 0.5, 1000).alias("usual_length"))
    languages = materialize(sizes.groupBy("lang_key").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("n") < min_group, F.col("n")).otherwise(0)).alias("small"),
        F.max(F.col("n") < min_group).alias("has_small")).join(languages, "lang_key"), f"{folder}/languages")
    by_all = not languages.filter(F.col("total") < min_group).isEmpty()
    group = F.when(F.col("n") >= min_group, F.col("source_key")).when(F.col("small") >= min_group, "*").when(
        F.col("total") >= min_group, "**").otherwise("***")
    by_language = F.col("has_small") & (F.col("small") < min_group) & (F.col("total") >= min_group)
    known = materialize(sizes.join(languages, "lang_key").select(
        "lang_key", "source_key", "usual_length", group.alias("group"),
        F.array_distinct(F.array_compact(F.array(group, F.when(by_language, "**"), F.lit("***" if by_all else None)))).alias("groups")),
        f"{folder}/groups")  # with its size known, Spark broadcasts it if it fits
    joined = rows.join(known, ["lang_key", "source_key"])

    def keyed(found: DataFrame) -> DataFrame:
        over_all = F.col("group") == "***"
        length = F.when(over_all, F.col("word_length") - F.coalesce("usual_length", F.lit(0.0))).otherwise(F.col("word_length"))
        return found.withColumns({"lang_key": F.when(over_all, "***").otherwise(F.col("lang_key")), "source_key": F.col("group"),
                                  "word_length": length}).select(rows.columns)

    members = joined.filter(~F.col("base_failed")).withColumn("group", F.explode("groups"))
    return keyed(joined), keyed(members)


def quality_verdicts(docs: DataFrame, max_distance: float = 6.0, min_group: int = 100, steps: int = 4) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept`` per row of ``docs``.

    ``docs`` needs ``doc_id, text, lang, source``; more columns are ignored. Counts: ``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in three-word windows found more than once in the text.

    The base rule fails texts of fewer than 50 words, and texts with more than half of their words in
    repeated windows. Others are kept unless their distance exceeds ``max_distance``. Sources with fewer
    than ``min_group`` such documents in a language are judged together; if these are still too few, by the whole
    language, and if that is too small, by all documents. The distance is null only if every document fails the
    base rule. Null texts count as empty, null languages and sources as groups of their own.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "quality")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    label = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))
    counted = docs.select("doc_id", label("lang").alias("lang_key"), label("source").alias("source_key"), *text_counts(text))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = materialize(counted.select("*", failed.alias("base_failed"), *_rates()), f"{folder}/counts")

    rows, sound = _with_groups(rows, min_group, folder)
    medians = sound.groupBy("lang_key", "source_key").agg(
        *[F.percentile_approx(r, 0.5, 1000).alias(f"m{i}") for i, r in enumerate(RATES)])
    spreads = [F.lit(FLOORS[i] if i == j else 0.0).alias(f"l{i}{j}") for i in range(len(RATES)) for j in range(i + 1)]
    estimate = materialize(medians.select("*", *spreads), f"{folder}/0")
    for step in range(1, steps + 1):
        near = _with_distance(sound, estimate)
        edge = near.groupBy("lang_key", "source_key").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        edge = materialize(edge, f"{folder}/edge{step}")  # with its size known, Spark broadcasts it if it fits
        core = near.join(edge, ["lang_key", "source_key"]).filter(F.col("distance") <= F.col("edge"))
        estimate = materialize(_estimate(core), f"{folder}/{step}")
    judged = _with_distance(rows, estimate)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for ``documents``."""
    return quality_verdicts(read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang", "source"]))
