"""Mixing sources to target weights by Poisson replication.

Each source gets the repetition rate that brings its share of text to its target weight. Every document is
then repeated a Poisson-distributed number of times with that mean, found by inverting the distribution at
a number hashed from the document's id, and the copies are shuffled over the whole table. The result depends
on ids and seed only, not on partitions, so a lost task writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

STEP = 16  # a Poisson number with a larger mean is drawn as a sum of several with means up to this
TERMS = 80  # the chance of more than this many events at mean STEP is far below 2 ** -53


def uniform(*parts: Column | str) -> Column:
    """A number in (0, 1) hashed from the given columns."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) / F.lit(float(1 << 53))


def poisson_table(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... events, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("total"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)), start,
        lambda acc, k: F.struct((acc["p"] * mean / k).alias("p"), F.concat(
            acc["total"], F.array(F.element_at(acc["total"], -1) + acc["p"] * mean / k)).alias("total")),
        lambda acc: acc["total"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 2.0) -> DataFrame:
    """``mix_source, draws, chances``: how often each source's documents repeat, as ``draws`` Poisson numbers.

    ``weights`` gives the target share of text per source (any positive scale; sources not named get none, so
    nothing that has text is left if no weight belongs to a source with text).
    Without it, the target is the source's own share to the power ``1 / temperature``, which raises small
    sources. Text is measured in characters; the mix has as many characters as ``docs``, on average.
    """
    sizes = docs.groupBy(F.col("source").cast("string").alias("mix_source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(1 / temperature))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        target = F.coalesce(named[F.col("mix_source")], F.lit(0.0))
    sizes = sizes.withColumn("target", F.when(F.col("size") > 0, target).otherwise(0.0))
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("target").alias("all_target"))
    rate = F.when(F.col("size") > 0, F.coalesce(
        F.try_divide("target", "all_target"), F.lit(0.0)) * F.col("all_size") / F.col("size")).otherwise(1.0)
    rates = sizes.join(F.broadcast(total)).withColumn("rate", rate)  # total is one row
    rates = rates.withColumn("draws", F.greatest(F.ceil(F.col("rate") / STEP), F.lit(1)).cast("int"))
    return rates.select("mix_source", "rate", "draws", poisson_table(F.col("rate") / F.col("draws")).alias("chances"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated to meet the target weights of its source, in a global random order.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all columns are kept. A null source is a source of its
    own, called null. Sources without any text keep a rate of one. Rows that repeat a ``doc_id`` repeat equally
    often. Rates are looked up by a join whose small side holds one row per source; Spark broadcasts it
    when its stored size allows and otherwise splits the rows of large sources.
    """
    spark = docs.sparkSession
    rates = materialize(repetition_rates(docs, weights, temperature), work_dir(spark, "mixing")).select(
        F.struct("mix_source", "draws", "chances").alias("mix_rate"))
    place, rate = _free_name(docs, "mix_place"), _free_name(docs, "mix_rate")
    rates = rates.withColumnRenamed("mix_rate", rate)
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col(f"{rate}.draws")), F.lit(0),
        lambda acc, draw: acc + F.size(F.filter(F.col(f"{rate}.chances"), lambda c: c < uniform(F.lit(seed), docs["doc_id"], draw))))
    return (
        docs.join(rates, docs["source"].cast("string").eqNullSafe(F.col(f"{rate}.mix_source")))
        .withColumn(place, copies).filter(F.col(place) > 0)
        .withColumn(place, F.explode(F.sequence(F.lit(1), F.col(place))))
        .withColumn(place, F.xxhash64(F.lit(seed), "doc_id", place))
        .repartition(place).sortWithinPartitions(place).select(*[docs[c] for c in docs.columns])
    )


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` mixed so that each source's share of text is the square root of its natural share, rescaled."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
