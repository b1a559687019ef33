"""What several systems retrieve together: fused rankings, judging pools and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankeval.operators.metrics import TIE_DECIMALS
from rankeval.operators.ranking import LIST_KEY, number_rows, rerank_by_score
from rankeval.operators.relevance import QREL_KEY

# Constant of reciprocal rank fusion; it dampens the weight of the first few ranks.
FUSION_OFFSET = 60
DEFAULT_POOL_DEPTH = 100


def first_ranks(ranked: DataFrame) -> DataFrame:
    """Each document of each list once, at its smallest rank."""
    return ranked.groupBy(*LIST_KEY, "doc_id").agg(F.min("rank").alias("rank"))


def fuse_runs(ranked: DataFrame, offset: int = FUSION_OFFSET) -> DataFrame:
    """One ranking per topic out of all systems' lists, by reciprocal rank fusion.

    A document scores the sum of ``1 / (offset + rank)`` over the systems that
    retrieved it, ``systems`` of them.  Positions go by score, rounded so that the order
    of summation cannot decide them, then by doc_id.
    """
    # Rows dealt by topic and document serve both aggregates, so they are shuffled once.
    fused = first_ranks(ranked.repartition(*QREL_KEY)).groupBy(*QREL_KEY).agg(
        F.sum(F.lit(1.0) / (F.lit(offset) + F.col("rank"))).alias("score"),
        F.count(F.lit(1)).cast("bigint").alias("systems"))
    order = [F.round("score", TIE_DECIMALS).desc(), F.col("doc_id").asc()]
    return number_rows(fused, ["query_id"], order, "rank").select(*QREL_KEY, "rank", "score", "systems")


def assessment_pool(runs: DataFrame, qrels: DataFrame, k: int = DEFAULT_POOL_DEPTH) -> DataFrame:
    """Unjudged documents that some system ranks in its first ``k``, most widely retrieved first.

    Any judgment keeps a document out.  ``place`` orders a topic's documents by the number of
    systems, then the best rank, then doc_id.  A topic's pool holds at most ``k`` documents per system.
    """
    pool = rerank_by_score(runs, max_rank=k).join(qrels.select(*QREL_KEY), QREL_KEY, "left_anti")
    found = pool.groupBy(*QREL_KEY).agg(
        F.countDistinct("system_name").cast("bigint").alias("systems"), F.min("rank").alias("best_rank"))
    order = Window.partitionBy("query_id").orderBy(F.col("systems").desc(), F.col("best_rank").asc(), F.col("doc_id").asc())
    return found.select("query_id", F.row_number().over(order).cast("bigint").alias("place"), "doc_id", "systems", "best_rank")


def pool_overlap(runs: DataFrame, k: int = 10) -> DataFrame:
    """How many of their ``k`` best distinct documents each two systems share, per topic.

    Systems meet through the documents they share.  Pairs with nothing in common are added
    with 0.  ``share`` divides by ``k`` even where a list is shorter.
    """
    once = runs.groupBy(*LIST_KEY, "doc_id").agg(F.max("score").alias("score"))
    top = rerank_by_score(once, max_rank=k).select(*LIST_KEY, "doc_id")
    lists = runs.select(*LIST_KEY).distinct()

    def pairs(rows: DataFrame, *keys: str) -> DataFrame:
        left, right = (rows.withColumnRenamed("system_name", name) for name in ("system_a", "system_b"))
        return left.join(right, list(keys)).filter("system_a < system_b")

    key = ["query_id", "system_a", "system_b"]
    shared = pairs(top, *QREL_KEY).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    common = F.coalesce("n", F.lit(0)).cast("bigint")
    return pairs(lists, "query_id").join(shared, key, "left").select(
        *key, common.alias("common"), (common / F.lit(float(k))).alias("share"))
