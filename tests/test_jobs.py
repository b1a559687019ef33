"""The jobs end to end on a small campaign whose repair succeeds.  All lines are made up for the test."""

from __future__ import annotations

import csv
import glob

import pytest

from rankeval.operators.metrics import METRIC_FAMILIES, all_labels
from rankeval.plans import pipelines as P
from rankeval.plans.campaign import Campaign

TOPICS = ["7", "8", "9"]


@pytest.fixture(scope="module")
def campaign(spark):
    """Systems a, b and c are complete; torn lacks a topic and has the backup spare."""
    rows = []

    def file(path, system, topics, shift):
        for topic in topics:
            rows.extend((path, f"{topic} Q0 d{(i * 3 + shift * int(topic)) % 11} {i} {9 - i} {system}") for i in range(6))

    for shift, system in enumerate(["a", "b", "c"]):
        file(f"runs/{system}", system, TOPICS, shift)
    file("runs/torn", "torn", TOPICS[:2], 4)
    file("backups/spare", "spare", TOPICS, 5)
    judged = [("qrels/adhoc.qrels", f"{t} 0 d{i} {i % 3 % 2}") for t in TOPICS for i in range(8)]
    lines = "file_name string, line string"
    return Campaign(spark.createDataFrame(rows, lines), spark.createDataFrame(judged, lines),
                    spark.createDataFrame([("torn", "backups/spare")], "system_name string, backup_path string"))


def written(folder):
    """Data rows of a table written as CSV."""
    rows = []
    for path in glob.glob(f"{folder}/**/*.csv", recursive=True):
        with open(path, newline="", encoding="utf-8") as file:
            rows += list(csv.DictReader(file))
    return rows


def test_cleaning_repairs_checks_and_exports(campaign, tmp_path):
    result = P.clean_runs(campaign, 4, str(tmp_path / "clean"), doc_threshold=6)
    assert {r[0] for r in result.runs.select("system_name").distinct().collect()} == {"a", "b", "c", "spare"}
    assert [r.system_name for r in result.incomplete_before.collect()] == ["torn"]
    assert all(r.passed for r in result.validation.collect())
    assert len(written(result.paths["csv"])) == result.runs.count() == 4 * 18
    scores = P.evaluate_repaired_runs(campaign, 4, str(tmp_path / "repaired"), doc_threshold=6)
    assert scores.count() == 4 * 3 * 15 and {r[0] for r in scores.select("system_name").distinct().collect()} == {"a", "b", "c", "spare"}


def test_a_wrong_system_count_exports_nothing(campaign, tmp_path):
    with pytest.raises(ValueError, match="expected 9"):
        P.clean_runs(campaign, 9, str(tmp_path / "clean"), doc_threshold=6)
    assert not (tmp_path / "clean").exists()


def test_export_reports_the_rows_it_wrote(campaign, tmp_path):
    out = tmp_path / "all"
    report = {(r.family, r.table, r.metric): r.data_rows for r in P.export_results(campaign, str(out)).collect()}
    assert {family for family, _, _ in report} == {"PRECISION", "MAP", "NDCG", "SIGNIFICANCE"}
    # Three topics and the Overall row; eleven answered topics over four systems.
    assert report["MAP", "score_matrix", "MAP@1000"] == 4 and len(written(out / "MAP/score_matrix/label=MAP@1000")) == 4
    assert report["MAP", "per_topic", "MAP@10"] == 11 == len(written(out / "MAP/per_topic/label=MAP@10"))
    for table in ("pairwise", "bonferroni"):
        assert report["SIGNIFICANCE", table, "MAP@1000"] == 6 == len(written(out / f"SIGNIFICANCE/{table}"))
    assert len(written(out / "SIGNIFICANCE/test_summary")) == len(all_labels())


def test_correlation_study_writes_every_table(campaign, tmp_path):
    same = P.correlation_study(campaign, str(tmp_path / "c"))
    assert same.count() == 15 == len(written(tmp_path / "c/CORRELATION/same_depth"))
    assert [len(written(tmp_path / f"c/CORRELATION/depth_{f}")) for f in METRIC_FAMILIES] == [25] * 3
    assert len(written(tmp_path / "c/CORRELATION/delta")) == 225


def test_fusion_reports_its_means_beside_the_systems(campaign, tmp_path):
    fusion = P.fuse_and_score(campaign, str(tmp_path / "f"))
    means = fusion.means.collect()
    assert len(means) == 15 * 5 and sum(r.fused for r in means) == 15
    assert fusion.scores.count() == 3 * 15


def test_cleaning_counts_the_systems_it_should_end_with(campaign, tmp_path):
    result = P.clean_runs(campaign, None, str(tmp_path / "clean"), doc_threshold=6)
    assert result.validation.collect()[2].detail == "4 systems, expected 4"
