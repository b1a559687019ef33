"""What jobs move between tasks: rows are shuffled no more often than they need.  All rows are made up for the test."""

from __future__ import annotations

from rankeval.operators import metrics, pooling
from rankeval.streaming import scoring

RANKED = "system_name string, query_id string, doc_id string, rank bigint, score double"
JUDGED = "query_id string, doc_id string, relevance int"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_batch_reads_only_the_systems_it_touches(spark, tmp_path, monkeypatch):
    lines = "file_name string, line string"
    graded = spark.createDataFrame([("7", "x", 1)], JUDGED)
    seen = []
    monkeypatch.setattr(scoring, "topic_scores", lambda runs, *rest: seen.append(runs) or metrics.topic_scores(runs, *rest))
    for name in ("a", "b"):
        batch = spark.createDataFrame([(f"runs/{name}", f"7 0 x 1 0.5 {name}")], lines)
        scoring.score_batch(batch, graded, str(tmp_path))
    assert [r.system_name for r in seen[1].collect()] == ["b"] and "Exchange" not in plan(seen[1])
    assert {r.system_name for r in scoring.read_scores(spark, str(tmp_path)).collect()} == {"a", "b"}


def test_fusion_shuffles_ranked_rows_once(spark, monkeypatch):
    ranked = spark.createDataFrame([("a", "7", "x", 1, 0.5), ("b", "7", "x", 2, 0.5), ("b", "7", "x", 3, 0.4)], RANKED)
    monkeypatch.setattr(pooling, "number_rows", lambda df, *rest: df.withColumn("rank", metrics.F.lit(1)))
    fused = pooling.fuse_runs(ranked)
    assert plan(fused).count("Exchange hashpartitioning") == 1 and [r.systems for r in fused.collect()] == [2]


def test_rows_without_a_grade_merge_before_lists_are_put_together(spark):
    ranked = spark.createDataFrame([("a", "7", d, i, 0.5) for i, d in enumerate("wxyz", 1)], RANKED)
    gains = metrics.list_gains(ranked, spark.createDataFrame([("7", "y", 1)], JUDGED), [2, 4])
    assert sorted((r.k, r.hits, r.ap_sum) for r in gains.collect()) == [(2, 0, 0.0), (4, 1, 1 / 3)]
    assert "partial_max(relevance" in plan(gains)
