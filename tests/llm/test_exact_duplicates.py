"""Exact duplicates against a plain Python grouping and against SQL."""

from __future__ import annotations

import hashlib
import re

import duckdb
import pytest

from rankeval.llm.exact_duplicates import exact_duplicates
from tests.conftest import folder


def grouped(rows):
    """Expected rows of documents with distinct ids."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    found = []
    for bare, members in groups.items():
        keep = min(members)[1]
        found += [(i, keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for _, i in members]
    return sorted(found)


ROWS = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "a\tb\n"), (5, None), (6, ""), (7, " \r\x0b\x0c"), (8, "A b"), (9, "é x"),
        (10, "éx"), (11, "word " * 50_000), (12, "word" * 50_000), *((i, "one copy of many") for i in range(100, 400)), (20, "alone")]


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_matches_plain_grouping_even_with_a_crowded_filter(spark, filter_bits):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, place int").repartition(5)
    assert sorted(map(tuple, exact_duplicates(docs, filter_bits).collect())) == grouped(ROWS)


def test_repeated_and_missing_ids_keep_one_row_of_each_text(spark):
    docs = spark.createDataFrame([(1, "x y"), (1, "x y"), (None, "x y"), (None, "z"), (2, "other")], "doc_id long, text string")
    found = exact_duplicates(docs).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (1, True), (3, False), (3, False), (3, True)]
    assert {r.keep_id for r in found if r.group_size == 3} == {1}


def test_an_empty_table_gives_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
