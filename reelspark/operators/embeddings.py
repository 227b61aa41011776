"""Word vectors learned from the words that stand near each other; a document is the mean of its tokens' vectors.

Pairs of nearby words are counted and the counts factorised by implicit-feedback ALS. The vocabulary and its vectors
stay in tables throughout, so neither the driver nor a single task ever holds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import replace_chars_with_space, split_words
from reelspark.operators import factorization as fx
from reelspark.session import materialize, work_dir


def prose_tokens(c) -> F.Column:
    """Commas and full stops become spaces; split on white space; empty tokens dropped; case kept."""
    return split_words(replace_chars_with_space(c, ",."))


def near_words(docs: DataFrame, tokens: str = "tokens", window: int = 5) -> DataFrame:
    """``(word, near, n)``: how often two words stand within ``window`` places of each other, in both directions.

    Each occurrence of a word also counts as near itself, so a word that always stands alone is listed too.
    """
    pairs = F.flatten(F.transform(tokens, lambda word, at: F.transform(
        F.slice(tokens, at + 1, window + 1), lambda near: F.struct(word.alias("word"), near.alias("near")))))
    counts = docs.select(F.explode(pairs).alias("p")).groupBy("p.word", "p.near").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return counts.select("n", F.explode(both).alias("p")).groupBy("p.word", "p.near").agg(F.sum("n").alias("n"))


def fit_word_vectors(docs: DataFrame, tokens: str = "tokens", size: int = 10, window: int = 5, max_iter: int = 5,
                     reg: float = 0.01) -> DataFrame:
    """``(word, vector)`` with ``size`` values for every word of the token lists; no row when there is no word."""
    spark = docs.sparkSession
    pairs = near_words(docs, tokens, window).select("word", "near", F.log1p("n").cast("float").alias("score"))
    pairs = materialize(pairs, work_dir(spark, "near-words"))
    if pairs.isEmpty():
        return spark.createDataFrame([], "word string, vector array<double>")
    words = materialize(fx.id_table(pairs, "word", "i"), work_dir(spark, "words"))
    indexed = pairs.join(words, "word").join(words.select(F.col("word").alias("near"), F.col("i").alias("u")), "near")
    model = fx.fit_als(materialize(indexed.select("u", "i", "score"), work_dir(spark, "near-indexes")), size, max_iter, reg, implicit=True)
    factors = model.itemFactors.select(F.col("id").alias("i"), F.col("features").cast("array<double>").alias("vector"))
    return words.join(factors, "i").select("word", "vector")


def embed(words: DataFrame, docs: DataFrame, tokens: str = "tokens", out: str = "vector", size: int = 10,
          keep_all: bool = False) -> DataFrame:
    """``docs`` with each document's mean token vector as ``array<double>`` (repeated tokens weigh repeatedly).

    Equal token lists are embedded once and share their vector. Documents without any known word are left out, or
    get a vector of zeros with ``keep_all``.
    """
    keyed = docs.withColumn("_list", F.sha2(F.to_json(tokens), 256))
    counts = keyed.dropDuplicates(["_list"]).select("_list", F.explode(tokens).alias("word")) \
        .groupBy("_list", "word").agg(F.count(F.lit(1)).alias("n"))
    means = [F.sum(F.col("n") * F.col("vector")[i]) / F.sum("n") for i in range(size)]
    embedded = counts.join(words, "word").groupBy("_list").agg(F.array(*means).alias(out))
    if not keep_all:
        return keyed.join(embedded, "_list").drop("_list")
    return keyed.join(embedded, "_list", "left").withColumn(out, F.coalesce(out, F.array(*[F.lit(0.0)] * size))).drop("_list")
