"""Chance that a retrieved document is relevant, learned from judged documents of other topics.

The evidence for a document is its reciprocal-rank sum over all systems.  Judged documents are counted
by level of evidence, per topic.  A topic's own counts are taken off the totals, so what is left is
learned from all other topics, for every topic at once and without training anything repeatedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankeval.functions.lineage import checkpointed
from rankeval.operators.metrics import TIE_DECIMALS
from rankeval.operators.pooling import FUSION_OFFSET, first_ranks
from rankeval.operators.relevance import QREL_KEY

# Levels for each doubling of the evidence.
LEVELS_PER_DOUBLING = 2
# Documents for which the overall share of relevant ones counts in each level.
SHARED_DOCUMENTS = 1


def predict_relevance(ranked: DataFrame, qrels: DataFrame) -> DataFrame:
    """``query_id, doc_id, judged, probability`` for each document that any system retrieved, once.

    Unjudged documents are examples of neither kind.  ``probability`` is NULL where no other topic has a
    judged retrieved document.
    """
    evidence = F.round(F.sum(F.lit(1.0) / (F.lit(FUSION_OFFSET) + F.col("rank"))), TIE_DECIMALS)
    found = first_ranks(ranked).groupBy(*QREL_KEY).agg(evidence.alias("evidence"))
    docs = checkpointed(found.join(qrels.select(*QREL_KEY, "relevance"), QREL_KEY, "left").select(
        *QREL_KEY, F.col("relevance").isNotNull().alias("judged"), (F.col("relevance") > 0).alias("relevant"),
        F.floor(LEVELS_PER_DOUBLING * F.log2("evidence")).alias("level")))

    def counts(name: str, *keys: str) -> DataFrame:
        """Judged and relevant documents per topic and level, added up by ``keys``."""
        return own.groupBy(*keys).agg(F.sum("n").alias(f"{name}_n"), F.sum("r").alias(f"{name}_r"))

    own = checkpointed(docs.groupBy("query_id", "level").agg(F.count_if("judged").alias("n"), F.count_if("relevant").alias("r")))
    n, r = own.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("r"), F.lit(0))).first()
    share = F.try_divide(r - F.col("topic_r"), n - F.col("topic_n"))
    chances = own.join(counts("level", "level"), "level").join(counts("topic", "query_id"), "query_id").select(
        "query_id", "level", ((F.col("level_r") - F.col("r") + SHARED_DOCUMENTS * share)
                              / (F.col("level_n") - F.col("n") + SHARED_DOCUMENTS)).alias("probability"))
    return docs.join(chances, ["query_id", "level"]).select(*QREL_KEY, "judged", "probability")


def prediction_quality(predicted: DataFrame, qrels: DataFrame) -> DataFrame:
    """One row on the judged documents with a probability: ``documents``, ``ordered``, ``mean_probability``, ``relevant_share``.

    ``ordered`` is the share of pairs of a relevant and another document in which the relevant one has the higher
    probability; equal ones count half.  Documents are counted by probability first, of which there are few.
    """
    by_value = predicted.filter("probability IS NOT NULL").join(qrels.select(*QREL_KEY, "relevance"), QREL_KEY).groupBy("probability").agg(
        F.count_if(F.col("relevance") > 0).alias("r"), F.count_if(F.col("relevance") <= 0).alias("n"))
    lower = F.coalesce(F.sum("n").over(Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = F.col("r") + F.col("n")
    return by_value.withColumn("lower", lower).agg(
        F.coalesce(F.sum(rows), F.lit(0)).alias("documents"),
        F.try_divide(F.sum(F.col("r") * (F.col("lower") + F.col("n") / 2)), F.sum("r") * F.sum("n")).alias("ordered"),
        F.try_divide(F.sum(F.col("probability") * rows), F.sum(rows)).alias("mean_probability"),
        F.try_divide(F.sum("r"), F.sum(rows)).alias("relevant_share"))
