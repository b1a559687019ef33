"""Leaderboards with topics or judgments changed, pools, and chosen pairs, against plain Python."""

from __future__ import annotations

import math
import random

import pytest
from rankeval.operators import significance as S
from rankeval.operators.pooling import assessment_pool, fuse_runs, pool_overlap
from rankeval.operators.ranking import rerank_by_score
from rankeval.operators.stability import leaderboard_stability

RUN_SCHEMA = "system_name string, query_id string, doc_id string, score double"


def places(means):
    order = sorted(means, key=lambda s: (-round(means[s], 12), s))
    return {s: i for i, s in enumerate(order, 1)}


def test_leaving_out_topics_matches_a_plain_jackknife(spark):
    draw = random.Random(2)
    values = {(s, t): draw.randrange(5) / 4 for s in "ABCDEf" for t in range(7) if draw.random() < 0.7}
    values = {k: v for k, v in values.items() if k[0] != "A"} | {("A", 3): 1.0}
    table = spark.createDataFrame([(s, str(t), v) for (s, t), v in values.items()], "system_name string, query_id string, value double")

    def means(without=None):
        own = {}
        for (s, t), v in values.items():
            if t != without:
                own.setdefault(s, []).append(v)
        return {s: sum(v) / len(v) for s, v in own.items()}

    board = places(means())
    others = [places(means(t)) for t in {t for _, t in values}]
    found = {r.system_name: r for r in leaderboard_stability(table).collect()}
    assert set(found) == set(board)
    for s, row in found.items():
        own = [p[s] for p in others if s in p]
        assert row.value == pytest.approx(means()[s]) and row.place == board[s]
        assert (row.best_place, row.worst_place, row.topics_moving) == (min(own), max(own), sum(p != board[s] for p in own))


def test_a_system_with_one_topic_is_in_no_placing_without_it(spark):
    table = spark.createDataFrame([("only", "1", 0.5)], "system_name string, query_id string, value double")
    assert [tuple(r) for r in leaderboard_stability(table).collect()] == [("only", 0.5, 1, None, None, 0)]


@pytest.fixture(scope="module")
def runs(spark):
    draw = random.Random(4)
    rows = [(s, t, f"d{draw.randrange(40)}", float(draw.randrange(9))) for s in ("a", "B", "b") for t in "12" for _ in range(30)]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_judging_the_pool_empties_it(spark, runs):
    judged = spark.createDataFrame([("1", "d1", -1), ("1", "d2", 0)], "query_id string, doc_id string, relevance int")
    pool = assessment_pool(runs, judged, k=10)
    assert pool.filter("query_id = '1' AND doc_id IN ('d1', 'd2')").isEmpty() and not pool.isEmpty()
    more = judged.unionByName(pool.selectExpr("query_id", "doc_id", "0 AS relevance"))
    assert assessment_pool(runs, more, k=10).isEmpty()


def test_fused_ranking_and_overlap_match_plain_python(spark, runs):
    lists = {}
    for r in rerank_by_score(runs).collect():
        own = lists.setdefault((r.query_id, r.system_name), {})
        own[r.doc_id] = min(own.get(r.doc_id, r["rank"]), r["rank"])
    scores = {}
    for (topic, _), own in lists.items():
        for doc, rank in own.items():
            scores.setdefault(topic, {}).setdefault(doc, []).append(1 / (60 + rank))
    expected = set()
    for topic, docs in scores.items():
        order = sorted(docs, key=lambda d: (-round(sum(docs[d]), 12), d))
        expected |= {(topic, d, i, len(docs[d])) for i, d in enumerate(order, 1)}
    fused = fuse_runs(rerank_by_score(runs.repartition(7)))
    assert {(r.query_id, r.doc_id, r["rank"], r.systems) for r in fused.collect()} == expected
    top = {k: set(sorted(own, key=own.get)[:5]) for k, own in lists.items()}
    pairs = {(t, a, b, len(top[t, a] & top[t, b])) for t in "12" for a in ("B", "a", "b") for b in ("B", "a", "b") if a < b}
    assert {tuple(r)[:4] for r in pool_overlap(runs, k=5).collect()} == pairs


@pytest.fixture(scope="module")
def scores(spark):
    draw = random.Random(8)
    rows = [(s, str(t), "MAP", 10, draw.random()) for s in ("x", "Y", "z") for t in range(9)] + [("alone", "99", "MAP", 10, 0.5)]
    return spark.createDataFrame(rows, "system_name string, query_id string, metric string, k int, value double")


def test_chosen_pairs_keep_their_order_and_turn_round(scores):
    pairs = [("z", "x"), ("x", "alone"), ("Y", "x"), ("z", "x"), ("x", "z")]
    found = S.test_system_pairs(scores, pairs, "MAP@10").collect()
    assert [(r.system_a, r.system_b) for r in found] == [("z", "x"), ("x", "alone"), ("Y", "x"), ("x", "z")]
    one, apart, _, turned = found
    assert (one.mean_diff, one.t_stat) == (pytest.approx(-turned.mean_diff), pytest.approx(-turned.t_stat))
    assert (one.t_p, one.w_stat, one.w_p) == (pytest.approx(turned.t_p), turned.w_stat, pytest.approx(turned.w_p))
    assert (apart.n, apart.mean_diff, apart.t_p, apart.w_p, apart.t_significant) == (0, None, None, None, False)
    every = {(r.system_a, r.system_b): r for r in S.pairwise_tests(scores).collect()}
    assert turned.t_stat == pytest.approx(every["x", "z"].t_stat) and turned.w_p == pytest.approx(every["x", "z"].w_p)
    with pytest.raises(ValueError, match="nobody"):
        S.test_system_pairs(scores, [("x", "nobody")], "MAP@10")


def test_flagged_pairs_are_those_below_alpha(scores):
    tests = S.pairwise_significance(S.pairwise_tests(scores), alpha=0.9)
    for test, p in (("t", "t_p"), ("wilcoxon", "w_p")):
        expected = {(r.system_a, r.system_b) for r in tests.collect() if r[p] is not None and r[p] < 0.9}
        assert {tuple(r)[:2] for r in S.significant_pairs(tests, test, "MAP@10").collect()} == expected != set()


def means(spark, columns):
    rows = [(f"s{i:03}", *label.split("@"), float(v)) for label, values in columns.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "system_name string, metric string, k string, value double").selectExpr(
        "system_name", "metric", "cast(k AS int) AS k", "value")
