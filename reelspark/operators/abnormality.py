"""How unusual each row is among the rows of its group, by its numbers and the words of its text.

A row's score adds up

* per metric, its distance from the group's mean on a logarithmic scale, in standard deviations, pressed into 0 to 1;
* the mean rarity of its words: the share of the group's rows that lack the word;
* how many times its greatest metric exceeds that metric in all other rows, if it does.

Metrics count relative to their usual size in the group, so units don't matter. A group may hold most rows of the
table: its statistics are partial aggregates, and ranks come from one sort over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import replace_chars_with_space, split_words
from reelspark.operators.ranking import global_row_number
from reelspark.session import materialize, work_dir

LARGEST = 1e300
#: Least standard deviation on the logarithmic scale, so that tiny differences among equal values don't count.
LEAST_SPREAD = 0.1


def _finite(metric: str) -> Column:
    value = F.col(metric).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _level(metric: str) -> Column:
    """A metric on a scale that is linear below the group's usual size and logarithmic above."""
    value = _finite(metric)
    return F.signum(value) * F.log1p(F.least(F.abs(value) / F.col(f"usual_{metric}"), F.lit(LARGEST)))


def metric_scores(rows: DataFrame, group: str, metrics: list[str], folder: str) -> tuple[DataFrame, Column]:
    """One row of statistics per group, and the part of the score that a row joined with them gets for its metrics."""
    size = lambda m: F.coalesce(F.exp(F.avg(F.when(_finite(m) != 0, F.ln(F.abs(_finite(m)))))), F.lit(1.0))
    usual = materialize(rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"), *[size(m).alias(f"usual_{m}") for m in metrics],
        *[F.max(_finite(m)).alias(f"top_{m}") for m in metrics]), f"{folder}/usual")  # with its size known, Spark broadcasts it if it fits
    spread, top = [], lambda m: F.col(f"top_{m}")
    for m in metrics:
        spread += [F.avg(_level(m)).alias(f"mean_{m}"), F.stddev_pop(_level(m)).alias(f"spread_{m}"),
                   F.max(F.when(_finite(m) < top(m), _finite(m))).alias(f"next_{m}"), F.count_if(_finite(m) == top(m)).alias(f"ties_{m}")]
    known = materialize(rows.join(usual, group).groupBy(group).agg(*spread).join(usual, group), f"{folder}/spread")

    def distance(m: str) -> Column:
        away = F.abs(_level(m) - F.col(f"mean_{m}")) / (F.col(f"spread_{m}") + LEAST_SPREAD)
        return F.coalesce(1 - 1 / (1 + away), F.lit(0.0))

    def excess(m: str) -> Column:
        alone = (_finite(m) == top(m)) & (F.col(f"ties_{m}") == 1) & (F.col(f"next_{m}") > 0)
        return F.when(alone, F.least(_finite(m) / F.col(f"next_{m}"), F.lit(LARGEST)) - 1).otherwise(0.0)

    return known, sum((distance(m) for m in metrics), F.lit(0.0)) + F.greatest(F.lit(0.0), *[excess(m) for m in metrics])


def common_words(rows: DataFrame, group: str, text: str) -> DataFrame:
    """``(group, text_key, common)``: mean number of the group's rows that hold a word of the text, per different text.

    A text without words counts as one empty word. ``text_key`` is the MD5 of the text.
    """
    words = F.array_distinct(split_words(replace_chars_with_space(text, "_,*")))
    texts = rows.groupBy(group, text).agg(F.count(F.lit(1)).alias("n")).select(
        group, F.md5(text).alias("text_key"), "n", F.explode(F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))).alias("word"))
    holders = texts.groupBy(group, "word").agg(F.sum("n").alias("holders"))
    # whole numbers add up to the same sum in any order, so equal rows get equal scores
    return texts.join(holders, [group, "word"]).groupBy(group, "text_key").agg(
        (F.sum("holders") / F.count(F.lit(1))).alias("common"))


def rank_by_abnormality(rows: DataFrame, group: str, metrics: list[str], text: str, tie: str) -> DataFrame:
    """``rows`` with ``score`` and ``rank``, 1..n within each group by descending score, equal scores by ``tie``.

    ``group`` and ``text`` must not be null. Null and non-finite metrics add nothing to a score. Rows equal in group, metrics
    and text have equal scores.
    """
    folder = work_dir(rows.sparkSession, "abnormality")
    columns = rows.columns
    rows = materialize(rows.withColumn("text_key", F.md5(text)), f"{folder}/rows")
    known, by_metrics = metric_scores(rows, group, metrics, folder)
    words = materialize(common_words(rows, group, text), f"{folder}/words")
    scored = rows.join(known, group).join(words, [group, "text_key"]).select(
        *columns, (by_metrics + 1 - F.col("common") / F.col("n_rows")).alias("score"))
    placed = global_row_number(scored, [F.col(group), F.desc("score"), F.col(tie)], "row", "long")
    first = placed.groupBy(group).agg(F.min("row").alias("first"))
    return placed.join(first, group).select(*columns, "score", (F.col("row") - F.col("first") + 1).alias("rank"))
