"""Periodic runs against comparing all words at every lag."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rankeval.llm import periodic_runs as periodic
from rankeval.llm.periodic_runs import find_runs, periodic_runs, search_texts


def runs_at_every_lag(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def invented_words(draw):
    """Words with planted runs, runs inside periods, near misses and few distinct words."""
    words = []
    while len(words) < draw.choice([0, 20, 100, 700]):
        kind = draw.random()
        period = draw.choice([1, 2, 3, 7, 8, 9, 11, 12, 13, 16, 17, 25, 33, 48, 49, 90])
        part = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(period)]
        if kind < 0.3:
            part = part[: max(1, period // 4)] * 4
        repeated = part * draw.choice([1, 2, 3, 4, 9])
        words += repeated[: len(repeated) - draw.randrange(period)]
        if kind > 0.8:
            words += [draw.randrange(1000) for _ in range(draw.randrange(40))]
    return words


def test_matches_every_lag_on_invented_words():
    draw = random.Random(5)
    for _ in range(400):
        words = invented_words(draw)
        assert find_runs(np.array(words, np.int64)) == runs_at_every_lag(words)


@pytest.mark.parametrize("period", [1, 8, 9, 10, 11, 12, 16, 17, 21, 22, 24, 32, 33, 64, 65, 100, 257])
@pytest.mark.parametrize("pattern", ["distinct", "one odd word"])
def test_finds_the_shortest_run_of_each_period(period, pattern):
    part = list(range(1, period + 1)) if pattern == "distinct" else [1] * (period - 1) + [2]
    length = max(24, 3 * period)
    words = [-5, *(part * 24)[:length], -6]
    assert (1, length, period) in find_runs(np.array(words))
    assert (1, length - 1, period) not in find_runs(np.array(words[:length] + [-6]))


def test_two_symbol_words_without_cubes_have_no_run():
    # The parity of the ones in each number's binary form never repeats anything three times.
    assert find_runs(np.array([bin(i).count("1") % 2 for i in range(1 << 14)])) == []


def test_texts_are_searched_apart_and_collapsed(monkeypatch):
    draw = random.Random(6)
    texts = [" ".join(f"w{i}" for i in invented_words(draw)) for _ in range(60)] + ["a b " * 20] * 3
    runs, collapsed = search_texts(texts)
    for text, own, short in zip(texts, runs, collapsed):
        words = text.split()
        assert own == runs_at_every_lag(words)
        dropped = {i for s, n, p in own for i in range(s + p, s + n)}
        assert short == " ".join(w for i, w in enumerate(words) if i not in dropped)
    monkeypatch.setattr(periodic, "SEARCHED_WORDS", 1)
    assert search_texts(texts) == (runs, collapsed)


def test_null_blank_long_and_clashing_columns(spark):
    rows = [(1, None, 1), (2, " \n\x0b ", 2), (3, "Été\u00a0x y\t" * 30, 3), (4, "no no " * 100_000 + "end", 4), (4, "A a " * 11, 5)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, Runs int")).collect()
    by_text = {r.text: r for r in found}
    assert found[0].__fields__ == ["doc_id", "text", "runs", "collapsed"] and len(found) == 5
    assert by_text[None].runs == [] and by_text[None].collapsed == "" == by_text[rows[1][1]].collapsed
    assert [tuple(r) for r in by_text[rows[2][1]].runs] == [(0, 60, 2)]
    assert by_text[rows[2][1]].collapsed == "Été\u00a0x y"
    assert [tuple(r) for r in by_text[rows[3][1]].runs] == [(0, 200_000, 1)] and by_text[rows[3][1]].collapsed == "no end"
    assert by_text[rows[4][1]].runs == []
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
