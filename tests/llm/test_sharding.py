"""Shards against every way to cut, and their promises on odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np

from rankeval.llm.sharding import assign_shards, even_cuts, group_shards, smallest_capacity


def test_capacity_is_the_smallest_possible():
    draw = random.Random(8)
    for _ in range(200):
        sizes = [draw.randint(0, 9) for _ in range(draw.randint(1, 8))]
        shards = draw.randint(1, 4)
        ways = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *w), (*w, len(sizes)))) for w in ways)
        assert smallest_capacity(np.array(sizes), shards) == best


def test_cuts_keep_the_smallest_capacity():
    draw = random.Random(9)
    for _ in range(2000):
        sizes = np.array([draw.randint(0, 9) for _ in range(draw.randint(1, 12))])
        shards = draw.randint(1, 6)
        cuts = even_cuts(sizes, shards)
        assert len(cuts) == shards and cuts == sorted(cuts) and cuts[0] == 0
        assert max(sizes[a:b].sum() for a, b in zip(cuts, [*cuts[1:], len(sizes)])) == smallest_capacity(sizes, shards)


def test_large_groups_leave_the_other_shards_even():
    for share in (0.05, 0.33, 0.9):
        sizes = np.random.default_rng(1).integers(50, 150, 20000)
        sizes[7000] = int(sizes.sum() * share / (1 - share))
        sizes[100] = sizes[7000] // 2
        filled = np.bincount(group_shards(sizes, 40), sizes, minlength=40)
        others = np.sort(filled)[:38]
        assert filled.max() == sizes[7000] and others.min() > 0.98 * others.max()


def test_large_group_of_copies_fills_all_shards(spark):
    rows = [(i, "the same text again" if i % 3 == 0 else f"text {i}") for i in range(6000)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 10).groupBy("shard").sum("size").collect()
    assert sorted(r.shard for r in found) == list(range(10))


def test_rows_are_whole_and_slots_gapless(spark):
    rows = [(i, ["same", None, "", f"text {i} " * (i % 9)][i % 4]) for i in range(400)] + [(None, "x"), (7, "twice")]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(d) for d, _ in rows)
    for shard in {r.shard for r in found}:
        mine = sorted(r.slot for r in found if r.shard == shard)
        assert mine == list(range(len(mine)))
    assert len({r.shard for r in found if r.text_crc32 == 0}) == 1
    assert sum(r.size for r in found) == sum(16 + len(t or "") for _, t in rows)
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
