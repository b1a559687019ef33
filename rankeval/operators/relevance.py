"""Judgments: one grade per (topic, document), relevant counts, joins to runs.

Keys are compared byte for byte (Spark's binary string collation), so
``0401`` and ``401`` are different topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


QREL_KEY = ["query_id", "doc_id"]


def normalize_qrels(qrels: DataFrame) -> DataFrame:
    """One row per (query_id, doc_id) holding the highest grade judged.

    Rows without topic or document are dropped.  A repeated judgment counts
    once and a conflicting one keeps the higher grade, so joining runs to the
    result never multiplies run rows.
    """
    return (
        qrels.filter(F.col("query_id").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(*QREL_KEY)
        .agg(F.max("relevance").alias("relevance"))
    )


def binarize_relevance(qrels: DataFrame) -> DataFrame:
    """Cap grades at 1; 0 and negative grades are left alone."""
    return qrels.withColumn("relevance", F.least(F.col("relevance"), F.lit(1)).cast("int"))


def expected_topics(qrels: DataFrame) -> DataFrame:
    """Distinct judged topics with ``has_relevant``; raises when there are none."""
    topics = qrels.groupBy("query_id").agg(F.max(F.col("relevance") > 0).alias("has_relevant"))
    if not topics.limit(1).collect():
        raise ValueError("the judgments hold no topic")
    return topics


def total_relevant(qrels: DataFrame) -> DataFrame:
    """R per judged topic: the number of documents with a grade above 0."""
    return qrels.groupBy("query_id").agg(
        F.count_if(F.col("relevance") > 0).cast("bigint").alias("total_relevant")
    )


def attach_relevance(ranked: DataFrame, qrels: DataFrame) -> DataFrame:
    """Left join ranked run rows to normalized judgments; unjudged is grade 0."""
    side = qrels.select(*QREL_KEY, "relevance")
    return ranked.join(side, QREL_KEY, "left").select(
        *[c for c in ranked.columns], F.coalesce("relevance", F.lit(0)).alias("relevance")
    )
