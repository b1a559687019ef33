"""Shared benchmark passages against a window-by-window search in plain Python."""

from __future__ import annotations

import random
import re

from rankeval.llm.decontamination import benchmark_overlap


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, found = split(text), set(), set()
        for item_id, item in items:
            theirs = split(item)
            size = min(13, len(theirs))
            for i in range(len(theirs) - size + 1 if size else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == theirs[i : i + size]:
                        hit |= set(range(j, j + size))
                        found |= {str(item_id)} - {"None"}
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out)


def test_hits_match_a_plain_search(spark):
    """Texts invented for the test; some documents quote benchmark items in part."""
    draw = random.Random(3)
    vocabulary = ["The", "of", "x1", "été", "Ünder", "b", "cc", "d4", "it", "was"]
    text = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", "", ",", ".\n", " -- "]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([13, 14, 20, 40, 60, 12, 7, 5, 4, 4, 13, 80])]
    items += [(None, items[2][1]), (50, items[3][1]), (51, None), (52, " . "), (4, text(30))]
    docs = [(0, None), (1, ""), (2, text(3)), (3, items[0][1].upper())]
    for i in range(60):
        quoted = split(draw.choice(items)[1])
        at = draw.randrange(max(1, len(quoted) - 10))
        docs.append((10 + i, f"{text(draw.randint(0, 40))} {' '.join(quoted[at:at + draw.randint(10, 30)])} {text(draw.randint(0, 40))}"))
    found = benchmark_overlap(spark.createDataFrame([(a, b, "x") for a, b in docs], "doc_id long, text string, items string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in benchmark_overlap(docs, none).collect()] == [(1, 2, 0, [])]
    assert benchmark_overlap(docs.limit(0), none).collect() == []
