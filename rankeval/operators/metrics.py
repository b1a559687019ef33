"""Effectiveness metrics per result list, and their means.

Position ``i`` counts from 1 in score order, ``hit`` means grade above 0 and
``cum(i)`` is the number of hits at positions up to ``i``.  For every list and
depth ``k``:

* precision   P@k   = hits with i <= k, divided by k;
* gain prec.        = summed raw grades with i <= k, divided by k;
* AP@k              = sum of cum(i)/i over hits with i <= k, divided by R
                      (all relevant judged documents of the topic), 0 if R = 0;
* DCG@k             = sum of g/log2(i+1) with i <= k, g the grade capped at 1;
* nDCG@k            = DCG@k / IDCG(min(R, k)), 0 if R = 0;
* AP (retrieved)    = sum of cum(i)/i over all hits / number of hits.

Plan shape.  Lists are ranked with one window on (system_name, query_id)
and cut to the largest depth inside each map task before the shuffle.  Only
judgments with a non-zero grade can change a metric, so only those are
joined (broadcast when proven small, keeping the lists' partitioning).  A
running hit count in rank order and one aggregate per list then yield every
metric at every depth from a single pass over the ranked rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankeval.operators.ranking import LIST_KEY, rerank_by_score
from rankeval.operators.relevance import QREL_KEY, total_relevant

DEFAULT_DEPTHS = (1, 10, 50, 500, 1000)
METRIC_FAMILIES = ("P", "MAP", "nDCG")
# Means are compared after rounding, so that summation order breaks no tie and makes none.
TIE_DECIMALS = 12
RECALL_LEVELS = tuple(range(0, 101, 10))
SCORE_COLUMNS = ["system_name", "query_id", "metric", "k", "value"]


def metric_label(metric: str, k: int) -> str:
    return f"{metric}@{k}"


def all_labels(depths: Sequence[int] = DEFAULT_DEPTHS) -> list[str]:
    """The 15 labels P@k, MAP@k, nDCG@k in family, then depth order."""
    return [metric_label(m, k) for m in METRIC_FAMILIES for k in depths]


def parse_label(label: str) -> tuple[str, int]:
    """Split ``'MAP@1000'`` into ``('MAP', 1000)``; raises on anything else."""
    metric, sep, depth = label.partition("@")
    if not sep or metric not in METRIC_FAMILIES or not depth.isdigit() or int(depth) <= 0:
        raise ValueError(f"unknown metric label {label!r}; expected P@k, MAP@k or nDCG@k")
    return metric, int(depth)


def label_column(metric: Column | str = "metric", k: Column | str = "k") -> Column:
    m = F.col(metric) if isinstance(metric, str) else metric
    d = F.col(k) if isinstance(k, str) else k
    return F.concat(m, F.lit("@"), d.cast("string"))


def ideal_dcg(n: Column) -> Column:
    """Sum of 1/log2(j+1) for j = 1..n (0 when n <= 0)."""
    return F.when(
        n > 0,
        F.aggregate(
            F.sequence(F.lit(1), n.cast("int")),
            F.lit(0.0),
            lambda acc, j: acc + F.lit(1.0) / F.log2(j + F.lit(1)),
        ),
    ).otherwise(F.lit(0.0))


def _discount(rank: Column) -> Column:
    return F.lit(1.0) / F.log2(rank + F.lit(1))


def list_gains(ranked: DataFrame, qrels: DataFrame, depths: Sequence[int] = DEFAULT_DEPTHS) -> DataFrame:
    """Per list and depth: hits, summed grades, AP numerator and DCG.

    ``ranked`` is already cut to ``max(depths)`` or deeper.  The ranked rows
    are left-joined to the non-zero judgments, a running hit count follows
    rank order inside each list, and one aggregate per list yields every sum
    at every depth.  The whole chain reads the ranked rows once, so the runs
    are scanned and parsed once.  Returns one row per list and depth.
    """
    judged_side = qrels.filter(F.col("relevance") != 0).select(*QREL_KEY, "relevance")
    joined = ranked.select(*LIST_KEY, "doc_id", "rank").join(judged_side, QREL_KEY, "left")
    # Rows without a grade add nothing, so they merge into one row per list, without a rank, before lists are shuffled.
    place = F.when(F.col("relevance").isNotNull(), F.col("rank"))
    joined = joined.groupBy(*LIST_KEY, place.alias("rank")).agg(F.max("relevance").alias("relevance"))
    grade = F.coalesce(F.col("relevance"), F.lit(0))
    hit = (grade > 0).cast("int")
    running = Window.partitionBy(*LIST_KEY).orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = joined.select(
        *LIST_KEY, "rank", grade.alias("grade"), hit.alias("hit"), F.sum(hit).over(running).alias("cum")
    )
    sums = []
    for k in depths:
        within = F.col("rank") <= k
        sums.append(F.struct(
            F.lit(k).alias("k"),
            F.sum(F.when(within, F.col("hit")).otherwise(0)).cast("bigint").alias("hits"),
            F.sum(F.when(within, F.col("grade")).otherwise(0)).cast("bigint").alias("gain"),
            F.sum(F.when(within & (F.col("hit") == 1), F.col("cum") / F.col("rank")).otherwise(0.0)).alias("ap_sum"),
            F.sum(F.when(within, F.least(F.col("grade"), F.lit(1)) * _discount(F.col("rank"))).otherwise(0.0))
            .alias("dcg"),
        ).alias(f"d{k}"))
    per_list = marked.groupBy(*LIST_KEY).agg(*sums)
    return per_list.select(*LIST_KEY, F.explode(F.array(*[F.col(f"d{k}") for k in depths])).alias("d")).select(
        *LIST_KEY, "d.k", "d.hits", "d.gain", "d.ap_sum", "d.dcg"
    )


def _with_relevant(per_depth: DataFrame, qrels: DataFrame) -> DataFrame:
    """Attach R and the ideal DCG of min(R, k), computed once per topic and depth."""
    r = total_relevant(qrels)
    out = per_depth.join(r, "query_id", "left").withColumn(
        "total_relevant", F.coalesce("total_relevant", F.lit(0))
    )
    return out.withColumn("idcg", ideal_dcg(F.least(F.col("total_relevant"), F.col("k"))))


def score_ranked(ranked: DataFrame, qrels: DataFrame, depths: Sequence[int],
                 metrics: Sequence[str]) -> DataFrame:
    """Per-list measures of lists that are ranked and cut already; see :func:`all_list_scores`."""
    per = _with_relevant(list_gains(ranked, qrels, depths), qrels)
    r = F.col("total_relevant")
    k = F.col("k").cast("double")
    formulas = {
        "P": F.col("hits") / k,
        "MAP": F.when(r > 0, F.col("ap_sum") / r).otherwise(F.lit(0.0)),
        "nDCG": F.when(r > 0, F.col("dcg") / F.col("idcg")).otherwise(F.lit(0.0)),
        "GP": F.col("gain") / k,
        "DCG": F.col("dcg"),
    }
    entries = [F.struct(F.lit(m).alias("metric"), formulas[m].cast("double").alias("value")) for m in metrics]
    return per.select(*LIST_KEY, "k", F.explode(F.array(*entries)).alias("e")).select(
        *LIST_KEY, F.col("e.metric").alias("metric"), F.col("k").cast("int").alias("k"), F.col("e.value").alias("value"),
    )


def all_list_scores(runs: DataFrame, qrels: DataFrame, depths: Sequence[int] = DEFAULT_DEPTHS,
                    metrics: Sequence[str] = ("P", "MAP", "nDCG", "GP", "DCG")) -> DataFrame:
    """Per-list measures in long form: P, MAP, nDCG, GP (gain precision), DCG.

    ``runs`` are valid run rows (see ``drop_invalid_rows``); ``qrels`` are
    normalized judgments.  Lists are ranked by score and cut to the deepest
    depth before anything is joined.
    """
    depths = sorted(set(int(k) for k in depths))
    ranked = rerank_by_score(runs, max_rank=max(depths))
    return score_ranked(ranked, qrels, depths, metrics)


def topic_scores(runs: DataFrame, qrels: DataFrame, depths: Sequence[int] = DEFAULT_DEPTHS) -> DataFrame:
    """P, MAP and nDCG at every depth for every list, in one long table."""
    return all_list_scores(runs, qrels, depths, METRIC_FAMILIES)


def scores_at_depths(runs: DataFrame, qrels: DataFrame, depths: Sequence[int] = (5, 20, 100)) -> DataFrame:
    """P, MAP and nDCG of every list at any depths from 1 up; a depth named twice counts once."""
    if not depths or any(k != int(k) or k < 1 for k in depths):
        raise ValueError(f"depths must be whole numbers from 1 up, got {list(depths)}")
    return topic_scores(runs, qrels, depths)


def _single(runs: DataFrame, qrels: DataFrame, metric: str, depths: Sequence[int]) -> DataFrame:
    return all_list_scores(runs, qrels, depths, (metric,)).select(
        "system_name", "query_id", "k", "value"
    )


def precision_at_k(runs, qrels, depths=DEFAULT_DEPTHS):
    """Relevant documents in the top k divided by k, per list and depth."""
    return _single(runs, qrels, "P", depths)


def gain_precision_at_k(runs, qrels, depths=DEFAULT_DEPTHS):
    """Summed raw grades in the top k divided by k, per list and depth."""
    return _single(runs, qrels, "GP", depths)


def average_precision_at_k(runs, qrels, depths=DEFAULT_DEPTHS):
    """AP at depth k over R, all relevant documents of the topic."""
    return _single(runs, qrels, "MAP", depths)


def dcg_at_k(runs, qrels, depths=DEFAULT_DEPTHS):
    """DCG at depth k with grades capped at 1 (negative grades stay)."""
    return _single(runs, qrels, "DCG", depths)


def ndcg_at_k(runs, qrels, depths=DEFAULT_DEPTHS):
    """DCG at depth k over the ideal DCG of min(R, k) relevant documents."""
    return _single(runs, qrels, "nDCG", depths)


def relevant_positions(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Rows of relevant documents, with their rank in the whole list.

    All rows are put in order, but only those of relevant documents get their rank computed.
    """
    positive = qrels.filter(F.col("relevance") > 0).select(*QREL_KEY)
    return rerank_by_score(runs, only=lambda rows: rows.join(positive, QREL_KEY, "left_semi"))


def recall_precision_curve(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """Interpolated precision at the 11 standard recall levels, averaged over each system's topics.

    At a level, a list has the highest precision of any position that reached this
    share of the topic's relevant documents, or 0 if none did.  Precision peaks at hits, so only
    those are looked at.  A repeated document is a hit at its first position alone.  Every system has all 11 rows.
    """
    hits = relevant_positions(runs, qrels).groupBy(*LIST_KEY, "doc_id").agg(F.min("rank").alias("rank"))
    count = F.row_number().over(Window.partitionBy(*LIST_KEY).orderBy("rank"))
    reached = hits.withColumn("hits", count).join(total_relevant(qrels), "query_id")
    precision = F.col("hits") / F.col("rank")
    curve = reached.groupBy(*LIST_KEY).agg(F.array(*[
        F.coalesce(F.max(F.when(100 * F.col("hits") >= level * F.col("total_relevant"), precision)), F.lit(0.0))
        for level in RECALL_LEVELS]).alias("curve"))
    none = F.array(*[F.lit(0.0)] * len(RECALL_LEVELS))
    lists = runs.select(*LIST_KEY).distinct().join(curve, LIST_KEY, "left")
    levels = F.arrays_zip(F.lit(list(RECALL_LEVELS)).alias("recall_pct"), F.coalesce("curve", none).alias("value"))
    return lists.select("system_name", F.inline(levels)).groupBy("system_name", F.col("recall_pct").cast("int").alias("recall_pct")).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).cast("bigint").alias("topics"))


def average_precision_retrieved(runs: DataFrame, qrels: DataFrame) -> DataFrame:
    """AP over the whole list, divided by the relevant documents retrieved.

    This needs every position of every list, so lists are ranked in full.  Only
    the relevant rows are then counted in rank order, which are at most as many
    as the topic's judgments; lists without any score 0.
    """
    found = relevant_positions(runs, qrels)
    count = F.row_number().over(Window.partitionBy(*LIST_KEY).orderBy("rank"))
    scored = found.select(*LIST_KEY, (count / F.col("rank")).alias("precision")).groupBy(*LIST_KEY).agg(
        F.avg("precision").alias("value"))
    none = runs.select(*LIST_KEY).distinct().withColumn("value", F.lit(0.0))
    return scored.unionByName(none).groupBy(*LIST_KEY).agg(F.max("value").alias("value"))


def system_means(scores: DataFrame) -> DataFrame:
    """Unweighted mean over each system's answered topics, per metric and k."""
    return scores.groupBy("system_name", "metric", "k").agg(F.avg("value").alias("value"))


def topic_means(scores: DataFrame) -> DataFrame:
    """Mean over systems per topic, metric and k, with the number of systems."""
    return scores.groupBy("query_id", "metric", "k").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).cast("bigint").alias("systems")
    )
