"""A stored full-text index that grows with its documents.

Postings ``(field, term, doc, tf)`` are kept in buckets by term, so a search reads the buckets of its own terms and
tokenises nothing but the query. Text added to a document later leaves postings of its own, marked with the
addition they came from; adding the same text again therefore changes nothing, and reading sums them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators.search import bm25_scores, postings, query_terms, word_tokens
from reelspark.session import materialize, work_dir
from reelspark.sources.buckets import BucketedTable


class TextIndex:
    """The index stored under ``folder``; documents are known by a number ``doc``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.terms = BucketedTable(spark, f"{folder}/terms", ["term"], buckets)
        self.lengths = BucketedTable(spark, f"{folder}/lengths", ["doc"], buckets)

    def exists(self) -> bool:
        return self.terms.exists() and self.lengths.exists()

    def build(self, docs: DataFrame, fields: list[str]) -> None:
        """Index the text ``fields`` of ``docs``, which has one row per ``doc``."""
        none = F.lit(None).cast("long").alias("addition")
        terms, lengths = postings(docs, fields)
        self.terms.create(terms.select("field", "term", "doc", "tf", none))
        self.lengths.create(lengths.select("field", "doc", F.col("len").cast("long").alias("len"), none))

    def add(self, texts: DataFrame) -> None:
        """Append texts ``(addition, doc, field, text)`` to fields of indexed documents; unknown documents are ignored.

        ``addition`` is a number of its own for each text.
        """
        known = self.lengths.read(texts).select("doc").distinct()
        words = texts.join(known, "doc", "left_semi").select("addition", "doc", "field", F.explode(word_tokens("text")).alias("term"))
        words = materialize(words, work_dir(self.spark, "added-words"))
        counts = F.count(F.lit(1))
        terms = words.groupBy("field", "term", "doc", "addition").agg(counts.alias("tf"))
        lengths = words.groupBy("field", "doc", "addition").agg(counts.alias("len"))
        self.terms.change(terms, lambda rows, new: rows.unionByName(new).dropDuplicates(["field", "term", "doc", "addition"]))
        self.lengths.change(lengths, lambda rows, new: rows.unionByName(new).dropDuplicates(["field", "doc", "addition"]))

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Postings ``(field, term, doc, tf)`` of all terms, or of those in ``wanted``."""
        rows = self.terms.read(wanted)
        if wanted is not None:
            rows = rows.join(wanted.select("term").distinct(), "term", "left_semi")
        return rows.groupBy("field", "term", "doc").agg(F.sum("tf").alias("tf"))

    def search(self, queries: DataFrame) -> DataFrame:
        """``(query, doc, score)``: BM25 of the best field of every document with a term of the query."""
        terms = materialize(query_terms(queries), work_dir(self.spark, "query-terms"))
        lengths = self.lengths.read().groupBy("field", "doc").agg(F.sum("len").alias("len"))
        return bm25_scores(terms, self.read(terms), lengths)
