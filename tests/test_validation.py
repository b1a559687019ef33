"""Checks and repair of run tables, on one small library-search campaign.

All lines are made up for these tests.  Topics 7, 8 and 9 are judged and a list is
complete with two documents, unless a test says otherwise.
"""

from __future__ import annotations

import pytest

from rankeval.operators import validation as V
from rankeval.sources.runs import load_backup_run, read_run

FULL = {"7": "ab", "8": "cd", "9": "ef"}


class Shelf:
    """Collects run files and turns them into the tables the checks read."""

    def __init__(self, spark):
        self.spark, self.rows = spark, []

    def file(self, path, system, answers):
        """One file; ``answers`` maps each topic to its documents, best first, one letter each."""
        lines = [f"{topic}\t0\tbook-{doc}\t{place}\t{1 / place:.3f}\t{system}"
                 for topic, docs in answers.items() for place, doc in enumerate(docs, 1)]
        self.rows += [(path, line) for line in lines or [None]]
        return self

    @property
    def lines(self):
        return self.spark.createDataFrame(self.rows, "file_name string, line string")

    def repair(self, *swaps):
        """Systems after the repair, with their rows; ``swaps`` are (system, backup file)."""
        swaps = self.spark.createDataFrame(swaps, "system_name string, backup_path string")
        fixed = V.replace_noisy_runs(read_run(self.lines), self.lines, judged(self.spark), swaps, 2)
        return dict(map(tuple, fixed.groupBy("system_name").count().collect()))


def judged(spark, ids="789"):
    return spark.createDataFrame([(t,) for t in ids], "query_id string")


@pytest.fixture()
def shelf(spark):
    return Shelf(spark).file("runs/input.stacks", "stacks", FULL)


def test_completeness_counts_absent_topics_and_only_judged_ones(shelf):
    shelf.file("runs/input.torn", "torn", {"7": "abc", "8": "d"}).file("runs/input.wide", "wide", FULL | {"12": "x"})
    found = V.incomplete_runs(V.doc_counts(read_run(shelf.lines)), judged(shelf.spark), 2).collect()
    assert [r.system_name for r in found] == ["torn"]
    assert (round(found[0].avg_docs, 6), found[0].min_docs, found[0].topics_missing_docs) == (round(4 / 3, 6), 0, 2)


@pytest.mark.parametrize("torn, swaps, expected", [
    ([], [], {"stacks": 6}),
    (["t1"], [("t1", "spare/new")], {"stacks": 6, "fresh": 6}),
    (["t1", "t2"], [("t1", "spare/new"), ("t2", "spare/new")], {"stacks": 6, "fresh": 6}),
    (["t1"], [("t1", "spare/known")], {"stacks": 6}),
    (["t1"], [("t1", "spare/new"), ("stacks", "spare/nowhere")], {"stacks": 6, "fresh": 6}),
])
def test_repair_swaps_each_torn_system_once(shelf, torn, swaps, expected):
    for name in torn:
        shelf.file(f"runs/input.{name}", name, {"8": "a"})
    shelf.file("spare/new", "fresh", FULL).file("spare/known", "stacks", FULL)
    runs = Shelf(shelf.spark)
    runs.rows = [r for r in shelf.rows if r[0].startswith("runs/")]
    mapping = shelf.spark.createDataFrame(swaps, "system_name string, backup_path string")
    fixed = V.replace_noisy_runs(read_run(runs.lines), shelf.lines, judged(shelf.spark), mapping, 2)
    assert dict(map(tuple, fixed.groupBy("system_name").count().collect())) == expected


@pytest.mark.parametrize("backup, error, words", [
    (None, FileNotFoundError, "spare/x"),
    ([("new", {})], ValueError, "empty"),
    ([("new", {"7": "ab", "8": "c", "9": "ef"})], ValueError, "incomplete"),
    ([("new", FULL), ("other", FULL)], ValueError, "2 systems"),
    ([("new", FULL | {"77": "z"})], ValueError, "unknown|not know"),
])
def test_unusable_backups_stop_the_repair(shelf, backup, error, words):
    shelf.file("runs/input.torn", "torn", {"7": "a"})
    for system, answers in backup or []:
        shelf.file("spare/x", system, answers)
    with pytest.raises(error, match=words):
        shelf.repair(("torn", "spare/x"))


def test_every_offender_is_named(shelf):
    """Sixty unknown topics and sixty systems without a backup appear in full."""
    unknown = [str(t) for t in range(100, 160)]
    shelf.file("runs/input.far", "far", {t: "a" for t in unknown})
    with pytest.raises(ValueError) as problem:
        shelf.repair()
    assert all(f"'{t}'" in str(problem.value) for t in unknown)
    gate = V.validate_final_runs(read_run(shelf.lines), judged(shelf.spark), 1, 2, raise_on_failure=False).collect()
    assert gate[0].detail == "unknown topics: " + ", ".join(unknown)
    torn = Shelf(shelf.spark)
    for i in range(60):
        torn.file(f"runs/input.s{i}", f"s{i}", {"7": "a"})
    with pytest.raises(ValueError, match="without a backup") as problem:
        torn.repair()
    assert all(f"'s{i}'" in str(problem.value) for i in range(60))


@pytest.mark.parametrize("extra, count, failing", [
    ({}, 1, None), ({}, 3, "system_count"), ({"odd": {"7": "ab"}}, 2, "incomplete_systems"), ({"odd": FULL | {"70": "q"}}, 2, "unknown_topics")])
def test_final_gate_reports_or_raises(shelf, extra, count, failing):
    for name, answers in extra.items():
        shelf.file(f"runs/input.{name}", name, answers)
    runs = read_run(shelf.lines)
    report = V.validate_final_runs(runs, judged(shelf.spark), count, 2, raise_on_failure=False).collect()
    assert [r.check for r in report if not r.passed] == ([failing] if failing else [])
    if failing:
        with pytest.raises(ValueError):
            V.validate_final_runs(runs, judged(shelf.spark), count, 2)


def test_backup_files_are_reported(shelf):
    shelf.file("spare/full", "f", FULL).file("spare/bare", "b", {})
    mapping = shelf.spark.createDataFrame([("p", "spare/full"), ("q", "spare/bare"), ("r", "spare/gone")], "system_name string, backup_path string")
    found = {r.backup_path: tuple(r)[1:] for r in load_backup_run(shelf.lines, mapping).collect()}
    assert found == {"spare/full": ("loaded", 6, 1, 3), "spare/bare": ("empty", 0, 0, 0), "spare/gone": ("missing", 0, 0, 0)}


def test_repeats_missing_values_and_odd_topics(spark):
    lines = ["7 0 x 4 0.5 s", "7 0 x 9 nan s", "7 0 x 2 0.9 s", "07 0 y 1 1 s", "7b 0 y 1 1 s", "8 0 z 1 1"]
    runs = read_run(spark.createDataFrame([("runs/input.s", line) for line in lines], "file_name string, line string"))
    assert sorted((r["occurrence"], r["rank"]) for r in V.find_duplicates(runs).collect()) == [(2, 4), (3, 9)]
    missing = {r.column_name: r.null_count for r in V.null_profile(runs).collect()}
    assert missing == {"system_name": 1, "query_id": 0, "doc_id": 0, "rank": 0, "score": 1, "all": 2}
    assert sorted(r.query_id for r in V.malformed_topics(runs).collect()) == ["07", "7b"]
    assert {r.query_id for r in V.inspect_runs(runs, 2).collect() if r["malformed"]} == {"07", "7b"}
