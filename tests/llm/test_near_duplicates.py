"""Near-duplicate components against every pair compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rankeval.llm import near_duplicates as N
from rankeval.llm.near_duplicates import near_duplicates


def components(rows, size, similarity):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        step = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + step]) for i in range(len(words) - step + 1)} if words else set()
    label = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return {d: (len(sets[d]), label[d]) for d in sets}


def made_up_texts(seed):
    """Texts invented for the test: copies with a few words changed, odd and empty rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \t ", "one", "ONE", "one two", "One  two\n", "É a b", "é a b"]
    for length in (3, 5, 9, 14, 30, 70, 200, 700):
        for _ in range(4):
            base = [draw.choice(vocabulary) for _ in range(length)]
            texts += [" ".join(base), " ".join(base).upper()]
            for _ in range(5):
                copy = list(base)
                for _ in range(draw.randint(1, 1 + length // 25)):
                    copy[draw.randrange(length)] = draw.choice(vocabulary)
                texts.append(" ".join(copy + draw.sample(vocabulary, draw.randint(0, 1 + length // 40))))
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size, similarity", [(3, 0.9), (5, 0.8)])
def test_components_match_all_pairs(spark, size, similarity):
    rows = made_up_texts(size)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, similarity).collect()}
    assert found == components(rows, size, similarity)


def test_large_group_is_compared_in_blocks(spark):
    """More near copies than one block holds, each two words away from a common text."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(600):
        copy = list(base)
        copy[draw.randrange(150)] = f"x{i}"
        copy[draw.randrange(150)] = f"y{i}"
        rows.append((i, " ".join(copy + base[: i % 20])))
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9).collect()}
    assert found == components(rows, 3, 0.9)


def test_sets_of_one_key_spread_over_tasks(spark, monkeypatch):
    """Every pair of a large key meets in a task, and no task holds more than two blocks."""
    monkeypatch.setattr(N, "BLOCK_SKETCHES", 20)
    sharing = spark.createDataFrame([(1, i) for i in range(200)] + [(2, i) for i in range(5)], "key long, one long")
    tasks = {}
    for row in N._sketch_tasks(sharing, 4).collect():
        tasks.setdefault((row.part, row.i, row.j), []).append((row.key, row.one))
    assert max(map(len, tasks.values())) < 100
    pairs = {(min(a[1], b[1]), max(a[1], b[1])) for rows in tasks.values() for a in rows for b in rows if a[0] == b[0] == 1 and a[1] != b[1]}
    assert len(pairs) == 200 * 199 // 2


def test_components_match_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_SKETCHES", 3)
    rows = made_up_texts(11)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9).collect()}
    assert found == components(rows, 3, 0.9)


def test_sketches_rule_out_no_link():
    """Sets of different sketch lengths: whoever links across sides and parts stays, unlike sets go."""
    draw = np.random.default_rng(2)
    sets = []
    for size in (40, 1000, 1100, 2040, 9000):
        base = draw.integers(0, 1 << 63, size, np.uint64)
        sets += [base, np.concatenate([base[size // 25 :], draw.integers(0, 1 << 63, size // 12, np.uint64)])]
    sets += [draw.integers(0, 1 << 63, size, np.uint64) for size in (1500, 9000)]
    sizes = np.array([len(s) for s in sets])
    sketches = [N.parity_sketch(s, max(N.FILTER_BITS, 1 << len(s).bit_length())) for s in sets]
    assert len(sketches[2]) < len(sketches[3])
    sides, parts = np.arange(12) % 2, np.arange(12)
    linked = [True] * 10 + [False] * 2
    assert N.partners_possible(sizes, sketches, sides, parts, 0.8).tolist() == linked
    assert not N.partners_possible(sizes, sketches, sides, parts // 2, 0.8).any()
    assert not N.partners_possible(sizes, sketches, parts // 2, parts, 0.8).any()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
