"""Text-file scans, exports that round-trip, and idempotent ingestion."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rankeval.plans.pipelines import ingest_run_files, read_ingested
from rankeval.sources.lines import text_lines
from rankeval.sources.runs import read_run
from rankeval.sources.sinks import export_runs, read_exported_csv
from tests.helpers import same_rows


def test_text_files_read_like_line_tables(spark, scratch, tmp_path):
    root = tmp_path / "campaign"
    (root / "runs").mkdir(parents=True)
    (root / "runs" / "input.a").write_bytes(b"401 Q0 D1 1 2.5 a\r\n401\tQ0\tD2\t2\t1.5\ta\n\n")
    (root / "runs" / "input.empty").write_bytes(b"")
    lines = text_lines(spark, str(root))
    rows = sorted(tuple(r) for r in read_run(lines).collect())
    assert rows == [("runs/input.a", "a", "401", "D1", 1, 2.5), ("runs/input.a", "a", "401", "D2", 2, 1.5)]


def test_export_round_trip_keeps_nulls_and_repeats(spark, tmp_path):
    runs = spark.createDataFrame(
        [("a", "401", "D1", 1, 2.5), ("a", "401", "D1", 1, 2.5), ("a", "401", "D2", None, None)],
        "system_name string, query_id string, doc_id string, rank bigint, score double",
    )
    folder = str(tmp_path / "export")
    paths = export_runs(runs, folder, "20260101T000000Z")
    assert "20260101T000000Z" in paths["csv"] and "20260101T000000Z" in paths["parquet"]
    assert same_rows(read_exported_csv(spark, paths["csv"]).collect(), runs.collect())
    assert same_rows(spark.read.parquet(paths["parquet"]).collect(), runs.collect())
    header = [p for p in os.listdir(paths["csv"]) if p.endswith(".csv")]
    first = open(os.path.join(paths["csv"], header[0])).readline().strip()
    assert first == "system_name,query_id,doc_id,rank,score"


def test_ingest_replaces_a_file_on_reload(spark, tmp_path):
    schema = "file_name string, line string, file_time timestamp"
    stamp = F.to_timestamp(F.lit("2026-03-01 00:00:00"))
    first = spark.createDataFrame(
        [("runs/input.a", "401 Q0 D1 1 2 a", None), ("runs/input.a", "401 Q0 D2 2 1 a", None),
         ("runs/input.b", "401 Q0 D1 1 2 b", None), ("runs/input.e", None, None)], schema,
    ).withColumn("file_time", stamp)
    table = str(tmp_path / "typed")
    once = ingest_run_files(first, table).collect()
    again = ingest_run_files(first, table).collect()
    assert len(once) == 3 and same_rows(once, again)
    changed = spark.createDataFrame([("runs/input.a", "401 Q0 D9 1 5 a", None)], schema).withColumn("file_time", stamp)
    ingest_run_files(changed, table)
    rows = read_ingested(spark, table).collect()
    assert sorted((r["file_name"], r["doc_id"]) for r in rows) == [("runs/input.a", "D9"), ("runs/input.b", "D1")]
    emptied = spark.createDataFrame([("runs/input.a", None, None)], schema).withColumn("file_time", stamp)
    ingest_run_files(emptied, table)
    assert [r["file_name"] for r in read_ingested(spark, table).collect()] == ["runs/input.b"]


def test_text_file_names_keep_blanks_signs_and_repeated_folders(spark, tmp_path):
    root = tmp_path / "runs"
    (root / "runs").mkdir(parents=True)
    (root / "runs" / "input.a b+c%").write_text("401 Q0 D1 1 2 a\n")
    lines = text_lines(spark, str(root))
    assert [r["file_name"] for r in lines.collect()] == ["runs/input.a b+c%"]
    typed = ingest_run_files(lines, str(tmp_path / "typed")).collect()
    assert [(r["file_name"], r["doc_id"]) for r in typed] == [("runs/input.a b+c%", "D1")]
    assert typed[0]["file_time"] is not None


def test_campaign_from_text_files_scores_like_line_tables(spark, tmp_path):
    from rankeval.plans.campaign import Campaign
    from tests.conftest import folder

    tables = Campaign.from_tables(spark, folder("sf0.001"))
    root_runs, root_qrels = tmp_path / "runs_root", tmp_path / "qrels_root"
    for table, root in ((tables.run_lines, root_runs), (tables.qrel_lines, root_qrels)):
        files = {}
        for r in table.select("file_name", "line_id", "line").orderBy("file_name", "line_id").collect():
            files.setdefault(r["file_name"], []).append(r["line"])
        for name, lines in files.items():
            path = root / name
            path.parent.mkdir(parents=True, exist_ok=True)
            body = "\n".join(line for line in lines if line is not None)
            path.write_bytes((body + "\n").encode() if body else b"")
    text = Campaign.from_text(spark, str(root_runs), str(root_qrels))
    a = sorted(tuple(r) for r in text.scores().collect())
    b = sorted(tuple(r) for r in tables.scores().collect())
    assert len(a) == len(b) > 0
    assert same_rows(a, b)
