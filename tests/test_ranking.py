"""Ranking operators, including lists numbered across many tasks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rankeval.operators import ranking as R
from rankeval.plans.campaign import Campaign
from tests.conftest import folder


def _runs(spark):
    return Campaign.from_tables(spark, folder("sf0.001")).valid_runs()


def test_full_numbering_matches_one_window(spark):
    runs = _runs(spark)
    window = Window.partitionBy(*R.LIST_KEY).orderBy(F.desc("score"), "doc_id")
    one = runs.select("system_name", "query_id", "doc_id", F.row_number().over(window).alias("rank"), "score")
    assert sorted(map(tuple, R.rerank_by_score(runs.repartition(5)).collect())) == sorted(map(tuple, one.collect()))


def test_identical_rows_get_dense_positions(spark):
    """One made-up row repeated many times: every position occurs once."""
    rows = spark.range(0, 40000, 1, 4).select(F.lit("s").alias("key"), F.lit(1.5).alias("score"))
    numbered = R.number_rows(rows, ["key"], [F.desc("score")])
    assert numbered.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).collect()[0] == (1, 40000, 40000)


def test_top_k_keeps_min_of_k_and_list_length(spark):
    runs = _runs(spark)
    top = R.rerank_by_score(runs, max_rank=10)
    sizes = {(r[0], r[1]): r[2] for r in runs.groupBy(*R.LIST_KEY).count().collect()}
    got = {(r[0], r[1]): r[2] for r in top.groupBy(*R.LIST_KEY).count().collect()}
    assert got == {k: min(10, n) for k, n in sizes.items()}


def test_sort_runs_positions_are_dense(spark):
    ranked = R.rerank_by_score(_runs(spark))
    seqs = sorted(r[0] for r in R.sort_runs(ranked).select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))


def test_sample_is_repeatable_across_partitionings(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    a = [tuple(r) for r in R.sample_rows(df, ["id"], 20, seed=3).collect()]
    b = [tuple(r) for r in R.sample_rows(df.repartition(9), ["id"], 20, seed=3).collect()]
    c = [tuple(r) for r in R.sample_rows(df, ["id"], 20, seed=4).collect()]
    assert a == b and len(a) == 20 and a != c
