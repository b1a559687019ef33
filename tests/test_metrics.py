"""Hand-computed metric values and metric properties on small lists."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rankeval.operators import metrics as M
from rankeval.operators.relevance import normalize_qrels

RUN_SCHEMA = "system_name string, query_id string, doc_id string, rank bigint, score double"
QREL_SCHEMA = "query_id string, doc_id string, relevance int"


@pytest.fixture()
def case(spark):
    # Judgments A=1, B=0, C=2, E=1 (R = 3); the run returns A, B, C, D by falling score.
    qrels = spark.createDataFrame([("1", "A", 1), ("1", "B", 0), ("1", "C", 2), ("1", "E", 1)], QREL_SCHEMA)
    runs = spark.createDataFrame(
        [("s", "1", "A", 9, 4.0), ("s", "1", "B", 8, 3.0), ("s", "1", "C", 7, 2.0), ("s", "1", "D", 6, 1.0)],
        RUN_SCHEMA,
    )
    return runs, qrels


def _values(df):
    return {r["k"]: r["value"] for r in df.collect()}


def test_precision(case):
    got = _values(M.precision_at_k(*case, depths=(1, 3, 10)))
    assert got[1] == pytest.approx(1.0) and got[3] == pytest.approx(2 / 3) and got[10] == pytest.approx(0.2)


def test_gain_precision_uses_raw_grades(case):
    assert _values(M.gain_precision_at_k(*case, depths=(10,)))[10] == pytest.approx(0.3)


def test_average_precision_divides_by_all_relevant(case):
    got = _values(M.average_precision_at_k(*case, depths=(1, 3, 10)))
    assert got[1] == pytest.approx(1 / 3)
    assert got[3] == pytest.approx(5 / 9) and got[10] == pytest.approx(5 / 9)


def test_average_precision_retrieved(case):
    (row,) = M.average_precision_retrieved(*case).collect()
    assert row["value"] == pytest.approx(5 / 6)


def test_dcg_and_ndcg(case):
    assert _values(M.dcg_at_k(*case, depths=(3,)))[3] == pytest.approx(1.5)
    got = _values(M.ndcg_at_k(*case, depths=(1, 3, 10)))
    ideal = 1 + 1 / math.log2(3) + 1 / math.log2(4)
    assert got[1] == pytest.approx(1.0)
    assert got[3] == pytest.approx(1.5 / ideal) and got[10] == pytest.approx(0.703918, abs=1e-6)


def test_lists_without_hits_and_topics_without_judgments_score_zero(spark):
    qrels = spark.createDataFrame([("1", "X", 0), ("2", "Y", 1)], QREL_SCHEMA)
    runs = spark.createDataFrame([("s", "1", "A", 1, 1.0), ("s", "3", "B", 1, 1.0)], RUN_SCHEMA)
    rows = M.topic_scores(runs, qrels).collect()
    assert len(rows) == 2 * 15
    assert all(r["value"] == 0.0 for r in rows)


def test_ties_break_by_document_and_duplicates_count_each_time(spark):
    qrels = spark.createDataFrame([("1", "B", 1)], QREL_SCHEMA)
    runs = spark.createDataFrame(
        [("s", "1", "A", 1, 5.0), ("s", "1", "B", 2, 5.0), ("s", "1", "B", 3, 5.0)], RUN_SCHEMA
    )
    got = _values(M.precision_at_k(runs, qrels, depths=(1, 2, 3)))
    assert got == pytest.approx({1: 0.0, 2: 0.5, 3: 2 / 3})


def test_negative_grades_lower_dcg_but_are_not_hits(spark):
    qrels = spark.createDataFrame([("1", "A", -1), ("1", "B", 1)], QREL_SCHEMA)
    runs = spark.createDataFrame([("s", "1", "A", 1, 2.0), ("s", "1", "B", 2, 1.0)], RUN_SCHEMA)
    assert _values(M.dcg_at_k(runs, qrels, depths=(2,)))[2] == pytest.approx(-1 + 1 / math.log2(3))
    assert _values(M.precision_at_k(runs, qrels, depths=(1,)))[1] == 0.0


def test_properties_on_binary_judgments(spark):
    path = __import__("tests.conftest", fromlist=["folder"]).folder("sf0.01")
    from rankeval.plans.campaign import Campaign
    c = Campaign.from_tables(spark, path)
    qrels = normalize_qrels(c.raw_qrels()).withColumn("relevance", F.least("relevance", F.lit(1)))
    runs = c.valid_runs().dropDuplicates(["system_name", "query_id", "doc_id"])
    scores = M.topic_scores(runs, qrels)
    assert scores.filter((F.col("value") < 0) | (F.col("value") > 1 + 1e-12)).count() == 0
    wide = scores.filter(F.col("metric") == "MAP").groupBy("system_name", "query_id").pivot("k").agg(F.first("value"))
    assert wide.filter((F.col("1") > F.col("10") + 1e-12) | (F.col("10") > F.col("50") + 1e-12)
                       | (F.col("50") > F.col("500") + 1e-12) | (F.col("500") > F.col("1000") + 1e-12)).count() == 0
    at1 = scores.filter(F.col("k") == 1).groupBy("system_name", "query_id").pivot("metric").agg(F.first("value"))
    assert at1.filter(F.abs(F.col("P") - F.col("nDCG")) > 1e-12).count() == 0


def test_scores_do_not_depend_on_partitioning(spark, case):
    runs, qrels = case
    a = sorted(tuple(r) for r in M.topic_scores(runs.repartition(3), qrels).collect())
    b = sorted(tuple(r) for r in M.topic_scores(runs.coalesce(1), qrels.repartition(2)).collect())
    assert a == b
