"""Flat run folders and the split of run lines into usable and rejected ones."""

from __future__ import annotations

import pytest

from rankeval.plans.pipelines import quarantine_run_lines
from rankeval.sources.runs import RUN_COLUMNS, load_run_folder

GOOD = "401 Q0 D-{} {} 1.5 sysA"


@pytest.fixture
def runs_folder(tmp_path):
    """Two runs, one of them with blanks and accents in its name, an empty file and a deeper one."""
    (tmp_path / "input.a").write_text("\n".join(GOOD.format(i, i) for i in range(3)) + "\n \n")
    (tmp_path / "input.é +%20b").write_text("401\tQ0\tD-1\tx\t2\tsysB\r\n")
    (tmp_path / "input.none").write_text("")
    (tmp_path / "Input.upper").write_text(GOOD.format(9, 9))
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "input.deep").write_text(GOOD.format(8, 8))
    return str(tmp_path)


def test_matching_files_of_the_folder_itself_are_read(spark, runs_folder):
    runs, report = load_run_folder(spark, runs_folder, "input.*")
    assert {tuple(r) for r in report.collect()} == {("input.a", 3), ("input.é +%20b", 1), ("input.none", 0)}
    rows = {(r.file_name, r.doc_id, r["rank"], r.score) for r in runs.collect()}
    assert rows == {("input.é +%20b", "D-1", None, 2.0), *(("input.a", f"D-{i}", i, 1.5) for i in range(3))}


def test_no_match_and_no_row_fail(spark, runs_folder):
    with pytest.raises(FileNotFoundError):
        load_run_folder(spark, runs_folder, "output.*")
    with pytest.raises(ValueError, match="readable"):
        load_run_folder(spark, runs_folder, "*.none")


def test_each_line_is_usable_rejected_or_blank(spark, tmp_path):
    # Lines made up for the test, several of them spoilt on purpose.
    lines = [(GOOD.format(1, 1), "usable"), (GOOD.format(1, 1), "usable"), ("401 Q0 D-1 1 1.5", "missing_field"), ("x", "missing_field"),
             ("401 Q0 D-1 x y sysA more", "extra_field"), ("401 Q0 D-1 x y sysA", "bad_rank"), ("401 Q0 D-1 1 nan sysA", "bad_score"),
             ("401 Q0 D-1 1 1,5 sysA\r", "bad_score"), ("401 Q0 D-1 -3.0 1e2 sysA\r", "usable"), (" \t ", None), ("\r", None), ("", None), (None, None)]
    table = spark.createDataFrame([(i, "pending/f", line) for i, (line, _) in enumerate(lines)], "line_id long, file_name string, line string")
    usable, rejected = quarantine_run_lines(table, str(tmp_path / "out"))
    assert usable.columns == RUN_COLUMNS and usable.count() == sum(kind == "usable" for _, kind in lines)
    assert {tuple(r) for r in rejected.collect()} == {
        (i, "pending/f", line, kind) for i, (line, kind) in enumerate(lines) if kind not in ("usable", None)}
