"""Batch-wise columns and what Python workers hold.  All texts are made up for the tests."""

from __future__ import annotations

import gc

from rankeval.llm.text import add_columns, broadcast_once, built_once


def test_a_kept_input_is_sent_once(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    sized = add_columns(docs, ["Text", "doc_id"], "size long", lambda texts, ids: [[len(t or "") + i for t, i in zip(texts, ids)]])
    assert sorted(map(tuple, sized.collect())) == [(1, "one two", 8), (2, None, 2)]
    assert "input" not in sized._jdf.queryExecution().analyzed().toString()
    replaced = add_columns(docs, ["doc_id", "text"], "text string", lambda ids, texts: [[f"{i} {t}" for i, t in zip(ids, texts)]])
    assert sorted(map(tuple, replaced.collect())) == [(1, "1 one two"), (2, "2 None")]


def test_what_is_built_goes_with_its_broadcast(spark):
    class Built(list):
        alive = 0

        def __init__(self, value):
            super().__init__(value)
            Built.alive += 1

        def __del__(self):
            Built.alive -= 1

    shared = spark.sparkContext.broadcast([1, 2])
    assert built_once(shared, Built) is built_once(shared, Built)
    assert Built.alive == 1
    del shared
    gc.collect()
    assert Built.alive == 0


def test_equal_values_share_a_broadcast(spark):
    context = spark.sparkContext
    assert broadcast_once(context, "a made-up model") is broadcast_once(context, "a made-up " + "model")
    assert broadcast_once(context, "another") is not broadcast_once(context, "a made-up model")
