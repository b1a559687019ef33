"""Summaries, matrices and side-by-side layouts of scores.

Everything here reads the long per-topic table (system, topic, metric, k,
value) or the per-system means derived from it; wide layouts are produced
only at the export edge, with pivot values passed explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankeval.operators.metrics import (
    DEFAULT_DEPTHS,
    METRIC_FAMILIES,
    all_labels,
    label_column,
    parse_label,
    system_means,
    topic_means,
)

OVERALL = "Overall"
APPROX_EXACT_BELOW = 1000


def _for_label(df: DataFrame, label: str) -> DataFrame:
    metric, k = parse_label(label)
    return df.filter((F.col("metric") == metric) & (F.col("k") == k))


def score_matrix(scores: DataFrame, label: str = "MAP@1000") -> DataFrame:
    """Topics by systems for one metric with ``Overall`` margins, in long form.

    Cells are topic scores; (topic, Overall) is the topic mean over systems,
    (Overall, system) the system mean over topics, and the corner the mean of
    the topic means.  Raises when a system or topic is named ``Overall``.
    """
    cells = _for_label(scores, label).select("system_name", "query_id", "value")
    clash = cells.filter((F.col("system_name") == OVERALL) | (F.col("query_id") == OVERALL)).limit(1).collect()
    if clash:
        raise ValueError(f"a system or topic is named {OVERALL!r}, which the matrix margins use")
    body = cells.select(F.col("query_id").alias("row_label"), F.col("system_name").alias("column_label"), "value")
    row_means = cells.groupBy("query_id").agg(F.avg("value").alias("value"))
    col_means = cells.groupBy("system_name").agg(F.avg("value").alias("value"))
    corner = row_means.agg(F.avg("value").alias("value"))
    return (
        body.unionByName(row_means.select(F.col("query_id").alias("row_label"), F.lit(OVERALL).alias("column_label"), "value"))
        .unionByName(col_means.select(F.lit(OVERALL).alias("row_label"), F.col("system_name").alias("column_label"), "value"))
        .unionByName(corner.select(F.lit(OVERALL).alias("row_label"), F.lit(OVERALL).alias("column_label"), "value"))
    )


def metric_scores(means: DataFrame, label: str) -> DataFrame:
    """One mean per system for a label such as ``MAP@10``."""
    return _for_label(means, label).select("system_name", "value")


def per_topic_scores(scores: DataFrame, label: str = "MAP@1000") -> DataFrame:
    """The per-topic values of one metric, without margins."""
    return _for_label(scores, label).select("system_name", "query_id", "value")


def metric_comparison(means: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """(system, label, value) for each chosen label a system has."""
    labels = list(labels) if labels is not None else all_labels()
    for lab in labels:
        parse_label(lab)
    out = means.select("system_name", label_column().alias("label"), "value")
    return out.filter(F.col("label").isin(*labels))


def same_depth_comparison(means: DataFrame, k: int = 10) -> DataFrame:
    """P, MAP and nDCG at depth ``k`` per system, plus an ``Overall`` mean row.

    One rollup aggregate gives both levels: a system has one mean per metric,
    so the per-system average is that mean and the grand total is the plain
    mean over systems.
    """
    at_k = means.filter(F.col("k") == k)
    out = at_k.rollup("system_name").agg(
        *[F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(m.lower()) for m in METRIC_FAMILIES],
        F.grouping("system_name").alias("_total"),
    )
    return out.select(
        F.when(F.col("_total") == 1, F.lit(OVERALL)).otherwise(F.col("system_name")).alias("system_name"),
        "p", "map", "ndcg",
    )


def depth_summary(means: DataFrame, family: str = "MAP", depths: Sequence[int] = DEFAULT_DEPTHS) -> DataFrame:
    """One row per system with the family's means at each depth (``at_<k>``)."""
    if family not in METRIC_FAMILIES:
        raise ValueError(f"unknown metric family {family!r}")
    fam = means.filter(F.col("metric") == family)
    return fam.groupBy("system_name").agg(
        *[F.max(F.when(F.col("k") == k, F.col("value"))).alias(f"at_{k}") for k in depths]
    )


def combined_scores(means: DataFrame, retrieved_ap: DataFrame, depths: Sequence[int] = DEFAULT_DEPTHS) -> DataFrame:
    """Mean P at each depth beside the mean of whole-list AP, per system."""
    p = depth_summary(means, "P", depths)
    p = p.select("system_name", *[F.col(f"at_{k}").alias(f"p_at_{k}") for k in depths])
    m = retrieved_ap.groupBy("system_name").agg(F.avg("value").alias("map_retrieved"))
    return p.join(m, "system_name", "inner")


def approx_pool_size(runs: DataFrame, rsd: float = 0.01,
                     exact_below: int = APPROX_EXACT_BELOW) -> DataFrame:
    """Estimated distinct documents retrieved per topic across all systems.

    A HyperLogLog++ sketch per topic gives the estimate without shuffling
    the (topic, document) pairs.  Topics whose estimate is small enough that
    an exact count is cheap (below twice ``exact_below``) are counted
    exactly, so small pools are never approximated.
    """
    est = runs.groupBy("query_id").agg(F.approx_count_distinct("doc_id", rsd).alias("estimate"))
    small = est.filter(F.col("estimate") < 2 * exact_below).select("query_id")
    exact = (
        runs.select("query_id", "doc_id")
        .join(small, "query_id", "left_semi")
        .groupBy("query_id")
        .agg(F.countDistinct("doc_id").alias("exact"))
    )
    return est.join(exact, "query_id", "left").select(
        "query_id", F.coalesce("exact", "estimate").cast("bigint").alias("docs")
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each system's per-topic values, per metric and k."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return scores.groupBy("system_name", "metric", "k").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")
    ).select(
        "system_name", "metric", "k", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )


def means_and_topics(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """System means and topic means of a long score table."""
    return system_means(scores), topic_means(scores)
