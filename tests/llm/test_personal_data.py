"""Personal data: patterns against plain regular expressions, the model on unseen lines."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np

from rankeval.llm import personal_data as P


def plain_spans(text):
    """The patterns tried at every place, as their definitions read."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, rule, check in rules for m in re.finditer(rule, text) if check(m[0])]


def test_patterns_match_plain_search():
    """Invented strings of characters that matter to the patterns."""
    draw = random.Random(4)
    parts = ["a", "b.c", "@", ".", "-", " ", "12", "255", "256", "7", "+", "(", ")", "4111 1111 1111 1111", "é", "x@y.z", "_", "\n"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert P.pattern_spans(text) == plain_spans(text), text


def test_decode_finds_the_best_sequence():
    random_values = np.random.default_rng(0)
    model = P.ChainModel(random_values.normal(size=(P.FEATURES, 3)), random_values.normal(size=(3, 3)))
    chains = [[[int(x)] for x in random_values.integers(0, 50, n)] for n in (1, 2, 5, 6, 3)]
    for chain, labels in zip(chains, P.decode(model, chains)):
        value = lambda way: sum(model.emit[w[0], k] for w, k in zip(chain, way)) + sum(model.move[a, b] for a, b in zip(way, way[1:]))
        assert tuple(labels) == max(itertools.product(range(3), repeat=len(chain)), key=value)


def test_model_adds_local_numbers_and_leaves_other_numbers():
    """Lines and numbers invented for the test, none of them in the training table."""
    model = P.train()
    yes = ["Please call 555-010-8899 tomorrow", "phone (555) 010-3131", "write to bob(at)example.com today"]
    no = ["Released in 2019 as version 4.1", "Licensed under CC BY-NC 4.0.", "password=93ab12cd9912ff01 x", "4111111111111112 units", ""]
    _, spans = P.find_spans(model, yes + no + [None])
    assert [len(s) for s in spans] == [1, 1, 1, 0, 0, 0, 0, 0, 0], spans


def test_neighbours_in_lists_stay_apart():
    """Lists invented for the test."""
    model = P.train()
    lists = [["+1 555 010 4477", "555-010-7788"], ["a@x.com", "b(at)y.org"], ["555-010-1234", "555-010-4321"],
             ["555 010 1122", "555 010 3344"], ["555-010-1234", "555-010-4321", "555-010-8765"]]
    texts = ["reach us on " + ", ".join(items) + " today" for items in lists]
    _, spans = P.find_spans(model, texts)
    assert [sorted(t[b:e] for _, b, e in s) for t, s in zip(texts, spans)] == [sorted(items) for items in lists]


def test_only_covered_words_are_cut_out():
    assert P._free_words([(0, 3), (4, 8), (9, 12), (13, 20)], [(4, 7), (30, 40)]) == [[(0, 3)], [(9, 12), (13, 20)]]


def test_columns_and_redaction(spark):
    rows = [(1, "mail a.b@example.com or 10.0.0.1.", 5), (2, None, None), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans int")
    found = {r.doc_id: r for r in P.personal_data(docs).collect()}
    assert [tuple(s) for s in found[1].spans] == [("email", 5, 20), ("ip", 24, 32)] and found[2].spans == [] == found[3].spans
    clean = P.redacted(docs.select("doc_id", "text"))
    assert sorted(map(tuple, clean.collect())) == [(1, "mail <email> or <ip>."), (2, None), (3, "")]
    assert P.redacted(docs.select("doc_id", "text").limit(0)).collect() == []


def test_long_runs_of_zeros_and_long_words_are_read_whole():
    """Addresses made up for the test."""
    assert P.pattern_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]
    assert P.pattern_spans("1.1.1." + "0" * 5000 + "999") == []
    first, second = ("x" * 50 + end for end in ("-1", "-@"))
    rows = [P.chain_features(w, [(0, len(w))]) for w in (first, second)]
    assert rows[0] != rows[1]
