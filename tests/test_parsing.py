"""Parsing of dirty run and judgment text into typed rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankeval.functions import parsing as P
from rankeval.sources.qrels import read_qrels
from rankeval.sources.runs import load_report, load_runs, read_run

import pytest


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line string")


def test_run_fields_split_on_any_blanks_and_tabs(spark):
    lines = _lines(spark, [
        ("runs/input.a", "401 Q0 D1 1 9.5 a"),
        ("runs/input.a", "401\tQ0\tD2\t2\t8.25\ta"),
        ("runs/input.a", "  401  Q0 \t D3   3 7 a  "),
        ("runs/input.a", "401 Q0 D4 4 6 a\r"),
        ("runs/input.a", "\t401 Q0 D5 5 5e-1 a"),
    ])
    rows = sorted(tuple(r) for r in read_run(lines).collect())
    assert rows == [
        ("runs/input.a", "a", "401", "D1", 1, 9.5),
        ("runs/input.a", "a", "401", "D2", 2, 8.25),
        ("runs/input.a", "a", "401", "D3", 3, 7.0),
        ("runs/input.a", "a", "401", "D4", 4, 6.0),
        ("runs/input.a", "a", "401", "D5", 5, 0.5),
    ]


def test_blank_lines_give_no_row(spark):
    lines = _lines(spark, [("runs/input.a", ""), ("runs/input.a", "   "), ("runs/input.a", "\t\r"),
                           ("runs/input.a", None), ("runs/input.a", "401 Q0 D1 1 1 a")])
    assert read_run(lines).count() == 1


def test_invalid_numbers_become_null_and_the_row_stays(spark):
    bad_scores = ["nan", "NaN", "x", "1d", "-", "1,5", "inf", "Infinity", "1e400"]
    lines = _lines(spark, [("runs/input.a", f"401 Q0 D{i} {i + 1} {s} a") for i, s in enumerate(bad_scores)])
    rows = read_run(lines).collect()
    assert len(rows) == len(bad_scores)
    assert all(r["score"] is None and r["rank"] is not None for r in rows)


def test_rank_is_truncated_toward_zero_and_bad_ranks_are_null(spark):
    lines = _lines(spark, [
        ("runs/input.a", "401 Q0 A 1.0 1 a"),
        ("runs/input.a", "401 Q0 B -3 1 a"),
        ("runs/input.a", "401 Q0 C -2.7 1 a"),
        ("runs/input.a", "401 Q0 D x 1 a"),
        ("runs/input.a", "401 Q0 E 0 1 a"),
        ("runs/input.a", "401 Q0 F 1e2 1 a"),
    ])
    got = {r["doc_id"]: r["rank"] for r in read_run(lines).collect()}
    assert got == {"A": 1, "B": -3, "C": -2, "D": None, "E": 0, "F": 100}


def test_short_and_long_lines(spark):
    lines = _lines(spark, [
        ("runs/input.a", "401 Q0 D1 1"),
        ("runs/input.a", "401 Q0 D2 2 5 a extra"),
        ("runs/input.a", "402"),
    ])
    got = {r["query_id"] + (r["doc_id"] or ""): tuple(r) for r in read_run(lines).collect()}
    assert got["401D1"] == ("runs/input.a", None, "401", "D1", 1, None)
    assert got["401D2"] == ("runs/input.a", "a", "401", "D2", None, None)
    assert got["402"] == ("runs/input.a", None, "402", None, None, None)


def test_values_are_kept_byte_for_byte(spark):
    lines = _lines(spark, [("runs/input.ñ", "0401 Q0 doc-Ä 1 1 ñandu5"), ("runs/input.ñ", "401 Q0 DOC-ä 2 1 Ñandu5")])
    got = sorted((r["query_id"], r["doc_id"], r["system_name"]) for r in read_run(lines).collect())
    assert got == [("0401", "doc-Ä", "ñandu5"), ("401", "DOC-ä", "Ñandu5")]


def test_folder_prefix_selects_files(spark):
    lines = _lines(spark, [("runs/input.a", "401 Q0 D1 1 1 a"), ("backups/input.b", "401 Q0 D1 1 1 b"),
                           ("pending/input.c", "401 Q0 D1 1 1 c")])
    assert read_run(lines).count() == 1
    assert read_run(lines, None).count() == 3
    assert read_run(lines, ["runs/", "backups/"]).count() == 2


def test_load_runs_fails_without_files_or_rows(spark):
    with pytest.raises(FileNotFoundError):
        load_runs(_lines(spark, [("backups/input.b", "401 Q0 D1 1 1 b")]))
    with pytest.raises(ValueError):
        load_runs(_lines(spark, [("runs/input.empty", None), ("runs/input.blank", "  ")]))


def test_load_report_lists_empty_files(spark):
    lines = _lines(spark, [("runs/input.empty", None), ("runs/input.a", "401 Q0 D1 1 x a"),
                           ("runs/input.a", "401 Q0 D2 2 1 a")])
    got = {r["file_name"]: tuple(r)[1:] for r in load_report(lines).collect()}
    assert got == {"runs/input.empty": (0, True, 0, False), "runs/input.a": (2, False, 1, True)}


def test_qrels_grades(spark):
    lines = _lines(spark, [
        ("qrels/q", "401 0 A 1"), ("qrels/q", "401\t0\tB\t2\r"), ("qrels/q", "401 0 C -1"),
        ("qrels/q", "401 0 D 1.5"), ("qrels/q", "401 0 E x"), ("qrels/q", "401 0 F"),
        ("qrels/q", "0401 1 G 3"), ("qrels/q", ""),
    ])
    got = sorted((r["query_id"], r["doc_id"], r["relevance"]) for r in read_qrels(lines).collect())
    assert got == [("0401", "G", 3), ("401", "A", 1), ("401", "B", 2), ("401", "C", -1),
                   ("401", "D", 1), ("401", "E", 0), ("401", "F", 0)]


def test_large_ranks_and_stray_carriage_returns(spark):
    """Made-up values: digits beyond a double's precision stay, and a line end is no part of a number."""
    rows = [("9007199254740993",), ("-7.9",), ("1.9999999999",), ("12e2",), ("2\r",), ("2\n",), ("",), (None,)]
    text = spark.createDataFrame(rows, "v string")
    found = [r[0] for r in text.select(P.plain_integer(F.col("v"))).collect()]
    assert found == [9007199254740993, -7, 1, 1200, None, None, None, None]
