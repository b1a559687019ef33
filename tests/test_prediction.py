"""Predicted relevance on made-up lists in which better systems put relevant documents first."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rankeval.operators.prediction import predict_relevance, prediction_quality
from rankeval.operators.ranking import rerank_by_score


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(3)
    grades = {(str(t), f"d{i}"): int(i < 12) for t in range(6) for i in range(80)}
    rows = [(s, t, d, draw.gauss(2.0 * g, 1)) for s in "abcde" for (t, d), g in grades.items()]
    judged = [(*key, g) for key, g in grades.items() if draw.random() < 0.7]
    ranked = rerank_by_score(spark.createDataFrame(rows + rows[:50], "system_name string, query_id string, doc_id string, score double"))
    return ranked, spark.createDataFrame(judged, "query_id string, doc_id string, relevance int")


def test_relevant_documents_get_higher_probabilities(tables):
    ranked, qrels = tables
    found = predict_relevance(ranked, qrels)
    rows = found.join(qrels, ["query_id", "doc_id"], "left").collect()
    assert len(rows) == 480 and all(r.judged == (r.relevance is not None) and 0 <= r.probability <= 1 for r in rows)
    good, bad = ([r.probability for r in rows if r.relevance == g] for g in (1, 0))
    ordered = sum((a > b) + (a == b) / 2 for a in good for b in bad) / len(good) / len(bad)
    (quality,) = prediction_quality(found, qrels).collect()
    assert tuple(quality) == pytest.approx((len(good + bad), ordered, sum(good + bad) / len(good + bad), len(good) / len(good + bad)))
    assert ordered > 0.85 and abs(quality.mean_probability - quality.relevant_share) < 0.03


def test_a_topic_never_learns_from_its_own_judgments(tables):
    ranked, qrels = tables
    turned = qrels.withColumn("relevance", F.when(F.col("query_id") == "2", 1 - F.col("relevance")).otherwise(F.col("relevance")))

    def of_topic(judgments, topic):
        return {r.doc_id: r.probability for r in predict_relevance(ranked, judgments).filter(F.col("query_id") == topic).collect()}

    assert of_topic(qrels, "2") == of_topic(turned, "2")
    assert of_topic(qrels, "3") != of_topic(turned, "3")


def test_a_single_topic_and_no_judgments_give_no_probability(tables):
    ranked, qrels = tables
    one = ranked.filter("query_id = '1'")
    for judgments in (qrels, qrels.limit(0)):
        found = predict_relevance(one, judgments)
        assert {r.probability for r in found.collect()} == {None}
        assert tuple(prediction_quality(found, judgments).first()) == (0, None, None, None)
    assert predict_relevance(ranked.limit(0), qrels).isEmpty()
