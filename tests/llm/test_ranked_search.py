"""Ranked search against scoring every document, and against SQL."""

from __future__ import annotations

import random
from collections import Counter
from math import floor, log

import duckdb
import numpy as np
import pytest

from rankeval.llm import ranked_search as search
from tests.conftest import folder


def best_by_scoring_all(docs, items, count):
    counts = {i: Counter(search.terms_of(t)) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    total, terms = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * lengths[i] * total // terms
            score = sum(floor(1000 * log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(search.terms_of(text)) if c[t])
            scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1) if s]
    return sorted(found)


def tables(spark, docs, items):
    return (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS rank", "2 AS term"),
            spark.createDataFrame(items, "item_id long, text string").selectExpr("item_id", "text", "3 AS score"))


@pytest.mark.parametrize("block_postings", [1, 1 << 19])
def test_matches_scoring_every_document(spark, monkeypatch, block_postings):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", block_postings)
    draw = random.Random(3)
    words = ["Zoo", "a", "b1", "été", "ÉTÉ", "naïve", "x_y", "the", "the", "the", "of", "end.", "日本"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([0, 1, 5, 30, 200])))) for i in range(300)]
    docs += [(1000 + i, "the same text of w1 w2 w3") for i in range(60)] + [(2000, None), (2001, ""), (2002, "w5 " * 60_000)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(20)] + [(50, None), (51, "?!"), (52, "w1 W1 w2"), (53, "unseen")]
    found = search.ranked_search(*tables(spark, docs, items), count=7)
    assert sorted(map(tuple, found.collect())) == best_by_scoring_all(docs, items, 7)


def test_range_maxima_match_plain_maxima():
    draw = np.random.default_rng(1)
    found = search.Postings(*(np.array(x) for x in zip(*[(r, t, int(draw.integers(1, 9))) for r in range(50) for t in range(6)
                                                          if draw.random() < 0.4])), np.full(50, 9))
    block = search.Block(found, np.arange(1, 7), np.full(50, 100))
    for term in range(6):
        begin, end = block.starts[term], block.starts[term + 1]
        for low in range(begin, end + 1):
            for high in range(low, end + 1):
                expected = max(block.impacts[low:high].tolist(), default=0)
                assert block.highest(np.array([low]), np.array([high]))[0] >> block.row_bits == expected


def test_repeated_queries_merge_and_many_queries_take_several_passes(spark, monkeypatch):
    docs, items = [(1, "a b"), (2, "b c"), (2, "b c"), (3, "d")], [(1, "a"), (1, "c"), (2, "b"), (3, "d")]
    expected = [(1, 1, 2), (1, 2, 2), (1, 3, 1), (2, 1, 1), (2, 2, 2), (2, 3, 2), (3, 1, 3)]
    once = search.ranked_search(*tables(spark, docs, items)).collect()
    assert [r[:2] for r in sorted(map(tuple, once))] == [e[:2] for e in expected]
    monkeypatch.setattr(search, "PASS_BYTES", 1)
    assert sorted(search.ranked_search(*tables(spark, docs, items)).collect()) == sorted(once)


def test_empty_tables_give_no_rows(spark):
    assert search.ranked_search(*tables(spark, [], [(1, "a")])).collect() == []
    assert search.ranked_search(*tables(spark, [(1, "a"), (None, "a")], [])).collect() == []
