"""How firmly a leaderboard stands: single topics left out, judgments added, topics compared."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankeval.functions.lineage import checkpointed
from rankeval.operators.correlation import agreement_with_first
from rankeval.operators.metrics import TIE_DECIMALS, parse_label, score_ranked, system_means
from rankeval.operators.ranking import number_rows, rerank_by_score
from rankeval.operators.relevance import total_relevant


def place_by(value: str, *groups: str) -> Column:
    """1-based place of a system within ``groups`` by its rounded value, then its name.

    The ordered rows are systems, one each, so their number is that of the systems.
    """
    return F.row_number().over(Window.partitionBy(*groups).orderBy(
        F.round(value, TIE_DECIMALS).desc(), F.col("system_name").asc())).cast("bigint")


def leaderboard_stability(topic_values: DataFrame) -> DataFrame:
    """Best and worst place of each system when any one topic is left out.

    ``topic_values`` has one value per system and answered topic.  A mean without one topic
    follows from the system's sum and count, so nothing is scored again.  A system that did not answer the
    topic keeps its mean; one that answered no other topic is absent from that placing.
    ``topics_moving`` counts the topics whose absence changes the system's place.
    """
    values = topic_values.select("system_name", "query_id", "value")
    totals = checkpointed(values.groupBy("system_name").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")))
    # One name per system; topics a system did not answer are found by set difference, without pairing all.
    names = [r[0] for r in totals.select("system_name").collect()]
    absent = values.groupBy("query_id").agg(F.collect_set("system_name").alias("present")).select(
        "query_id", F.explode(F.array_except(F.lit(names).cast("array<string>"), "present")).alias("system_name"),
        F.lit(None).cast("double").alias("value"))
    left_out = values.unionByName(absent).join(totals, "system_name").select(
        "query_id", "system_name", F.when(F.col("value").isNull(), F.col("total") / F.col("n")).when(
            F.col("n") > 1, (F.col("total") - F.col("value")) / (F.col("n") - 1)).alias("mean")).filter("mean IS NOT NULL")
    placings = left_out.select("system_name", place_by("mean", "query_id").alias("without"))
    board = totals.select("system_name", (F.col("total") / F.col("n")).alias("value")).withColumn("place", place_by("value"))
    return board.join(placings, "system_name", "left").groupBy("system_name", "value", "place").agg(
        F.min("without").alias("best_place"), F.max("without").alias("worst_place"),
        F.count_if(F.col("without") != F.col("place")).cast("bigint").alias("topics_moving"))


def rejudgment_impact(runs: DataFrame, first: DataFrame, everything: DataFrame, label: str = "MAP@1000") -> DataFrame:
    """Each system's mean and place under the first judgments and under all of them.

    Lists are ranked once and scored against both sets of normalized judgments.  ``climbed`` is positive
    where the later judgments help a system.
    """
    metric, k = parse_label(label)
    ranked = checkpointed(rerank_by_score(runs, max_rank=k))

    def half(qrels: DataFrame, name: str) -> DataFrame:
        means = system_means(score_ranked(ranked, qrels, [k], [metric])).select("system_name", F.col("value").alias(f"value_{name}"))
        return means.withColumn(f"place_{name}", place_by(f"value_{name}"))

    return half(first, "main").join(half(everything, "all"), "system_name").withColumn(
        "climbed", F.col("place_main") - F.col("place_all"))


def topic_difficulty_report(topic_values: DataFrame, qrels: DataFrame) -> DataFrame:
    """Topics from hardest to easiest by their mean over systems, with the spread between systems.

    Systems that did not answer a topic are left out of its mean.  ``spread`` is the sample standard
    deviation, NULL for a single system.
    """
    topics = topic_values.groupBy("query_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("systems"), F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) > 1, F.round(F.stddev_samp("value"), TIE_DECIMALS)).alias("spread"),
        F.min("value").alias("lowest"), F.max("value").alias("highest"))
    known = topics.join(total_relevant(qrels), "query_id", "left").withColumn("total_relevant", F.coalesce("total_relevant", F.lit(0)))
    order = [F.round("mean", TIE_DECIMALS).asc(), F.col("query_id").asc()]
    return number_rows(known, [], order, "place").select(
        "place", "query_id", "systems", "mean", "spread", "lowest", "highest", "total_relevant")


def representative_topics(topic_values: DataFrame, size: int = 10) -> DataFrame:
    """Topics chosen one by one so that the means over them rank the systems most like the means over all topics.

    Each step tries every topic left at once: one row per system holds its mean with each of them added, and every two
    systems meet once.  One row, the topic added, comes to the driver per step.  Ties go to the first query_id.
    ``kendall`` is NULL where tau is undefined.
    """
    topics = sorted(r[0] for r in topic_values.select("query_id").distinct().collect())
    names = F.lit(topics).cast("array<string>")
    own = topic_values.groupBy("system_name").agg(
        F.round(F.avg("value"), TIE_DECIMALS).alias("full"), F.map_from_entries(F.collect_list(F.struct("query_id", "value"))).alias("own"))
    table = checkpointed(own.select("system_name", "full", F.transform(names, lambda t: F.try_element_at("own", t)).alias("values")))
    chosen: list[int] = []
    rows = []
    for step in range(1, min(size, len(topics)) + 1):
        taken = [F.get("values", F.lit(i)) for i in chosen]
        total = reduce(add, [F.coalesce(v, F.lit(0.0)) for v in taken], F.lit(0.0))
        answered = reduce(add, [v.isNotNull().cast("int") for v in taken], F.lit(0))
        means = F.transform("values", lambda v: F.round(F.coalesce(F.try_divide(
            total + F.coalesce(v, F.lit(0.0)), answered + v.isNotNull().cast("int")), F.lit(0.0)), TIE_DECIMALS))
        taus = agreement_with_first(table.select("system_name", F.concat(F.array("full"), means).alias("xs")))
        best = (taus.select((F.col("position") - 1).alias("at"), F.round("kendall", TIE_DECIMALS).alias("kendall"))
                .filter(~F.col("at").isin(chosen)).orderBy(F.col("kendall").desc_nulls_last(), "at").first())
        # A single system forms no pairs, so nothing is tried and the first topic left is next.
        at, kendall = best or (next(i for i in range(len(topics)) if i not in chosen), None)
        chosen.append(at)
        rows.append((step, topics[at], kendall))
    return topic_values.sparkSession.createDataFrame(rows, "step int, query_id string, kendall double")
