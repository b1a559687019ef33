"""The corpus pipeline from end to end on a few documents made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rankeval.llm import sentence_pieces, toxicity


@pytest.fixture()
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 300)
    passage = " ".join(f"exam{i}" for i in range(30))
    copy = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, copy), (4, copy), (5, copy + " more"), (6, passage), (7, "write to joe@example.com please now")]
    rows += [(i, f"day{i} sun{i} good{i} " + ("utter fool" if i % 2 else "kind friend")) for i in range(100, 180)]
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
    (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(str(tmp_path / "documents.parquet")))
    labels = [(i, i % 2 if i >= 100 else 0) for i, _ in rows if i >= 100 or i in (3, 6, 7)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # One of three near copies stays, the benchmark passage and the insults go.
    assert len({3, 4, 5} & set(found)) == 1 and 6 not in found
    assert {1, 2, 7} <= set(found)
    kept = [i for i in found if i >= 100]
    assert sum(i % 2 for i in kept) <= 2 and sum(1 - i % 2 for i in kept) >= 36
    ids = next(v for v in found[7].asDict().values() if isinstance(v, list))
    assert sentence_pieces.coder(sentence_pieces.model_bytes()).decode(ids) == "write to <email> please now"


def test_an_empty_table_passes_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.collect() == [], name
