"""Physical plan checks: pushdown, pruning, no Python, top-k cut early."""

from __future__ import annotations

from rankeval.plans import queries as Q
from tests.conftest import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_stays_in_the_jvm_and_cuts_lists_early(spark):
    plan = _plan(Q.topic_scores(spark, folder("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert "StringStartsWith(file_name,runs/)" in plan
    assert "ReadSchema: struct<file_name:string,line:string>" in plan


def test_validation_counts_read_only_needed_columns(spark):
    plan = _plan(Q.doc_counts(spark, folder("sf0.01")))
    assert "ReadSchema: struct<file_name:string,line:string>" in plan
    assert "file_time" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_significance_has_no_python_evaluation(spark):
    plan = _plan(Q.pairwise_significance(spark, folder("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
