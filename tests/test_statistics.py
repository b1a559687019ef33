"""Significance tests and correlations against hand values and plain Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from rankeval.operators import significance as S
from rankeval.plans import queries as Q
from tests import stats_reference as ref
from tests.conftest import folder

SCORE_SCHEMA = "system_name string, query_id string, metric string, k int, value double"
MEANS_SCHEMA = "system_name string, metric string, k int, value double"


def _paired_scores(spark, d, a="A", b="B"):
    rows = []
    for i, x in enumerate(d):
        rows.append((a, f"t{i}", "MAP", 10, 10.0 + x))
        rows.append((b, f"t{i}", "MAP", 10, 10.0))
    return spark.createDataFrame(rows, SCORE_SCHEMA)


def test_paired_t_hand_case(spark):
    (row,) = S.paired_t_test(_paired_scores(spark, [1, 2, 3, 4, -5])).collect()
    assert row["n"] == 5
    assert row["t_stat"] == pytest.approx(0.632456, abs=1e-6)
    assert row["t_p"] == pytest.approx(0.561438, abs=1e-6)


def test_wilcoxon_hand_case(spark):
    (row,) = S.wilcoxon_test(_paired_scores(spark, [1, 2, 3, 4, -5])).collect()
    assert row["w_stat"] == 5.0 and row["w_p"] == pytest.approx(0.625)


def test_swapping_systems_negates_t_and_keeps_p(spark):
    d = [0.3, -0.1, 0.25, 0.05, 0.4, -0.2]
    (ab,) = S.paired_t_test(_paired_scores(spark, d, "A", "B")).collect()
    (ba,) = S.paired_t_test(_paired_scores(spark, d, "B", "A")).collect()
    assert ab["t_stat"] == pytest.approx(-ba["t_stat"]) and ab["t_p"] == pytest.approx(ba["t_p"])


@pytest.mark.parametrize("d,expected", [
    ([0, 0, 0], (None, None)),
    ([0.5, 0.5, 0.5], (math.inf, 0.0)),
    ([0.5], (None, None)),
])
def test_paired_t_edges(spark, d, expected):
    (row,) = S.paired_t_test(_paired_scores(spark, d)).collect()
    assert (row["t_stat"], row["t_p"]) == expected


def test_published_exact_wilcoxon_tails(spark):
    # 50 topics with |d| = 1..50; W is the sum of the ranks given a negative sign.
    def signs_for(w):
        neg, left = set(), w
        for r in range(50, 0, -1):
            if r <= left:
                neg.add(r)
                left -= r
        return [-r if r in neg else r for r in range(1, 51)]

    for w, p in [(313, 0.00138), (450, 0.070826), (636, 0.992367)]:
        (row,) = S.wilcoxon_test(_paired_scores(spark, [x / 100 for x in signs_for(w)])).collect()
        assert row["w_stat"] == w and round(row["w_p"], 6) == pytest.approx(p, abs=1e-6)


@pytest.mark.parametrize("d", [
    [1, 1, 2, -2, 3, 0, 4],          # ties and a zero, 7 topics: sign flips
    [1, 2, 2, 3, -1, 5, 6, 7, 8, 9, 10, 11, 12, 13],  # ties, 14 topics: normal
    list(range(1, 52)),              # no ties, 51 topics: normal
    [3, -1, 4, -1.5, 5, -9, 2.6],    # no ties, exact
])
def test_wilcoxon_against_plain_python(spark, d):
    (row,) = S.wilcoxon_test(_paired_scores(spark, [x / 10 for x in d])).collect()
    w, p = ref.wilcoxon([round(x / 10, 12) for x in d])
    assert row["w_stat"] == pytest.approx(w) and row["w_p"] == pytest.approx(p, rel=1e-9)


def test_tests_match_plain_python_on_shared_tables(spark):
    path = folder("sf0.01")
    pairs = Q.paired_scores(spark, path).collect()
    groups = {}
    for r in pairs:
        groups.setdefault((r["metric"], r["k"], r["system_a"], r["system_b"]), []).append(round(r["diff"], 12))
    t = {(r["metric"], r["k"], r["system_a"], r["system_b"]): r for r in Q.paired_t_test(spark, path).collect()}
    w = {(r["metric"], r["k"], r["system_a"], r["system_b"]): r for r in Q.wilcoxon_test(spark, path).collect()}
    assert set(groups) <= set(t) and set(t) == set(w)
    for key, d in groups.items():
        t_stat, t_p = ref.paired_t(d)
        assert (t[key]["t_stat"] is None) == (t_stat is None)
        if t_stat is not None and not math.isinf(t_stat):
            assert t[key]["t_stat"] == pytest.approx(t_stat, rel=1e-9)
            assert t[key]["t_p"] == pytest.approx(t_p, rel=1e-7, abs=1e-12)
        w_stat, w_p = ref.wilcoxon(d)
        assert w[key]["w_stat"] == (None if w_stat is None else pytest.approx(w_stat))
        if w_p is not None:
            assert w[key]["w_p"] == pytest.approx(w_p, rel=1e-7, abs=1e-12)


def _means(spark, columns):
    rows = []
    for label, values in columns.items():
        metric, k = label.split("@")
        for i, v in enumerate(values):
            rows.append((f"s{i}", metric, int(k), float(v)))
    return spark.createDataFrame(rows, MEANS_SCHEMA)


def test_bonferroni_and_summaries(spark):
    scores = _paired_scores(spark, [1, 2, 3, 4, 5, 6]).unionByName(
        _paired_scores(spark, [1, -2, 3, -4, 5, 6], "A", "C").filter(F.col("system_name") == "C")
    )
    tests = S.pairwise_tests(scores)
    corrected = {(r["system_a"], r["system_b"]): r for r in S.bonferroni_significance(tests, "MAP@10").collect()}
    raw = {(r["system_a"], r["system_b"]): r for r in tests.collect()}
    assert len(corrected) == 3
    for key, r in corrected.items():
        if raw[key]["t_p"] is None:
            assert r["t_p_adj"] is None and r["t_significant"] is False
            continue
        assert r["t_p_adj"] == pytest.approx(min(1.0, round(raw[key]["t_p"] * 3, 6)), abs=1e-6)
        assert r["t_significant"] == (raw[key]["t_p"] <= 0.05 / 3)
    assert corrected[("B", "C")]["t_p_adj"] is None
    (summary,) = S.bonferroni_summary(S.bonferroni_significance(tests, "MAP@10"), "MAP@10").collect()
    assert summary["total_pairs"] == 3 and summary["adjusted_alpha"] == pytest.approx(0.05 / 3)
    sig = S.pairwise_significance(tests)
    by_label = {r["label"]: r for r in S.significance_summary(sig).collect()}
    assert by_label["MAP@10"]["total_pairs"] == 3 and by_label["P@1"]["total_pairs"] == 0
    matrix = S.p_value_matrix(sig, scores, "MAP@10").collect()
    assert len(matrix) == 9 and all(r["t_p"] == 1.0 for r in matrix if r["row_system"] == r["col_system"])


def test_all_zero_differences_give_missing_wilcoxon(spark):
    (row,) = S.wilcoxon_test(_paired_scores(spark, [0, 0, 0, 0])).collect()
    assert row["n"] == 0 and row["w_stat"] is None and row["w_p"] is None


def test_pairs_without_common_topics_are_reported(spark):
    scores = spark.createDataFrame([("A", "t1", "MAP", 10, 0.5), ("B", "t2", "MAP", 10, 0.4)], SCORE_SCHEMA)
    (t,) = S.paired_t_test(scores).collect()
    (w,) = S.wilcoxon_test(scores).collect()
    assert t["n"] == 0 and t["t_stat"] is None and t["t_p"] is None
    assert w["n"] == 0 and w["w_p"] is None
    (sig,) = S.pairwise_significance(S.pairwise_tests(scores)).collect()
    assert sig["t_significant"] is False and sig["w_significant"] is False
