"""Periodic runs of words: stretches that repeat the same few words over and over.

A run is a stretch of consecutive words in which words one period apart are equal, at least ``MIN_LENGTH``
words and three periods long, and as long as that period allows.  Two searches find all of them:

* Short periods are scanned directly: words are compared with those one lag further on.
* Longer periods are found scale by scale.  At the scale of ``w`` words every place gets a hash of the next ``w`` words,
  and each window of ``w // 3`` places keeps its smallest hash (its minimizer).  Inside a run whose period fits the
  scale, equal windows lie one period apart and keep equal minimizers, so two neighbouring
  occurrences of one minimizer name the period.  Such a pair is extended word by word in both directions.

The texts of a batch are searched together, with a word of its own between any two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from rankeval.llm.text import add_columns, mix

# Fewest words of a run, and fewest periods in it.
MIN_LENGTH = 24
MIN_PERIODS = 3
# Periods up to this one are scanned directly.
SHORT_PERIODS = 8
# Words searched together, unless one text alone has more.
SEARCHED_WORDS = 1 << 20
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def _least_length(period: int) -> int:
    return max(MIN_LENGTH, MIN_PERIODS * period)


def _scanned(words: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    """All runs with this period, or a divisor of it, by comparing all words with those one period on."""
    same = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
    long = lengths >= _least_length(period)
    return zip(starts[long].tolist(), lengths[long].tolist(), [period] * int(long.sum()))


def _scales(longest: int) -> list[int]:
    """Scales ``w`` that between them cover every period beyond the short ones: from over ``w / 1.5`` to ``w``."""
    scales, power = [], SHORT_PERIODS
    while True:
        for w in (power + power // 2, 2 * power):
            if MIN_PERIODS * (2 * w // 3 + 1) > longest:
                return scales
            scales.append(w)
        power *= 2


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places that hold the smallest hash of some window of so many places."""
    least, span = hashes, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[: len(hashes) - window + 1], least[window - span :])
    # A place is a minimizer if one of the windows over it has its hash as the smallest.
    highest = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    span = 1
    while 2 * span <= window:
        highest = np.maximum(highest[:-span], highest[span:])
        span *= 2
    if span < window:
        highest = np.maximum(highest[: len(hashes)], highest[window - span :][: len(hashes)])
    return np.flatnonzero(highest[: len(hashes)] == hashes)


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many places from ``at`` on, in one direction, equal the word one period on."""
    reached, size = 0, 64
    while True:
        begin, end = (at + reached, min(at + reached + size, len(words) - period)) if step > 0 else (max(at - reached - size + 1, 0), at - reached + 1)
        if begin >= end:
            return reached
        differ = np.flatnonzero(words[begin:end] != words[begin + period : end + period])
        if len(differ):
            return reached + int(differ[0] if step > 0 else end - begin - 1 - differ[-1])
        reached, size = reached + end - begin, 2 * size


def _extended(words: np.ndarray, seeds: np.ndarray, periods: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The run around each seed; seeds inside a stretch already extended with their period are passed over."""
    order = np.lexsort((seeds, periods))
    last, covered = 0, -1
    for at, period in zip(seeds[order].tolist(), periods[order].tolist()):
        if period == last and at < covered:
            continue
        start = at - _reach(words, at - 1, period, -1)
        last, covered = period, at + _reach(words, at, period, 1)
        if covered - start + period >= _least_length(period):
            yield start, covered - start + period, period


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in an array of word numbers, ordered by start and period.

    ``longest`` bounds the length of a run; without it a run may span all words.
    """
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}

    def add(runs: Iterator[tuple[int, int, int]]) -> None:
        # A run is also periodic in multiples of its period; the smallest counts.
        for start, length, period in runs:
            found[start, length] = min(period, found.get((start, length), period))

    if longest < MIN_LENGTH:
        return []
    for period in range(1, SHORT_PERIODS + 1):
        add(_scanned(words, period))
    # Hashes of the next ``span`` words, doubled from scale to scale.
    grams, span = mix(words.astype(np.uint64) + np.uint64(1)), 1
    for w in _scales(longest):
        while 2 * span <= w:
            grams, span = mix(grams[:-span] + mix(grams[span:] + np.uint64(span))), 2 * span
        hashes = grams if span == w else mix(grams[: span - w] + mix(grams[w - span :] + np.uint64(w)))
        places = _minimizers(hashes, w // 3)
        places = places[np.argsort(hashes[places], kind="stable")]
        gaps = np.diff(places)
        near = np.flatnonzero((hashes[places[1:]] == hashes[places[:-1]]) & (gaps <= w) & (gaps > SHORT_PERIODS))
        add(_extended(words, places[near], gaps[near]))
    return sorted((start, length, period) for (start, length), period in found.items())


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by blanks, without what a run repeats after its first period."""
    parts, free = [], 0
    for begin, end in sorted((s + p, s + n) for s, n, p in runs):
        if begin > free:
            parts += words[free:begin]
        free = max(free, end)
    return b" ".join(parts + words[free:])


def search_texts(texts: list[str | None]) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """Runs of each whole text, with word numbers from 0, and each text without their repeats."""
    all_runs, collapsed = [], []
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    group: list[list[bytes]] = []

    def search() -> None:
        lengths = np.array([len(words) for words in group])
        starts = np.cumsum(lengths + 1) - lengths - 1
        joined = np.empty(int(lengths.sum()) + len(group), np.int64)
        for i, (begin, words) in enumerate(zip(starts, group)):
            joined[begin : begin + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            joined[begin + len(words)] = -2 - i
        runs: list[list[tuple[int, int, int]]] = [[] for _ in group]
        for start, length, period in find_runs(joined, int(lengths.max())):
            at = int(np.searchsorted(starts, start, "right")) - 1
            runs[at].append((start - int(starts[at]), length, period))
        all_runs.extend(runs)
        collapsed.extend(_kept(words, own).decode() for words, own in zip(group, runs))
        numbers.clear()
        group.clear()

    size = 0
    for text in texts:
        # bytes.split cuts at the ASCII blanks alone.
        words = (text or "").encode().split()
        if group and size + len(words) > SEARCHED_WORDS:
            search()
            size = 0
        group.append(words)
        size += len(words)
    if group:
        search()
    return all_runs, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` of the whole ``text`` and ``collapsed``, the text without their repeats.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` is
    ordered by start, then period.  ``collapsed`` joins the kept words by one blank: of each run the first period
    stays.  A NULL or empty text has no runs and an empty ``collapsed``.  Columns of
    ``docs`` with these names are replaced.
    """
    def compute(texts):
        runs, collapsed = search_texts(texts)
        return [[dict(start=s, length=n, period=p) for s, n, p in own] for own in runs], collapsed

    return add_columns(docs, ["text"], f"runs {RUN_TYPE}, collapsed string", compute)
