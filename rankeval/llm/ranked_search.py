"""Ranked lexical search: the best documents of a corpus for each of a set of queries.

Documents are searched in blocks.  A block has one posting list per query term, holding
the documents with the term and the term's share of their score (its impact).  A sparse table over
the lists gives the highest impact within any range of documents.  The sum of these maxima over a query's
terms bounds the score of every document in an interval.  A query starts with the whole block as one interval.  The
intervals of the highest bounds are split, again and again, at the document of their highest impact, which is
scored; an interval whose bound cannot reach the best scores found so far is dropped whole.

A document's score is the sum over the query's terms, once each, of
``weight * (10**9 * tf div (1000 * tf + 8 * m))``.  The weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and
``m = 10 + 90 * n * N div L``, for ``n`` terms in the document, ``L`` in all documents, ``N`` documents with a
term, ``df`` with this one, and ``tf`` occurrences of it in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rankeval.llm.text import pieces

# Terms are runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z is folded.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Bytes of query texts that are searched for in one pass over the documents; more queries take more passes.
PASS_BYTES = 1 << 25
# Postings of one block.
BLOCK_POSTINGS = 1 << 19
# Intervals of one query that are split together.
SPLIT_TOGETHER = 64
# Numbers under which a partition reports its documents with a term and all its terms.
_DOCUMENTS, _LENGTH = -1, -2


def terms_of(text: str | bytes | None) -> list[bytes]:
    """The terms of one whole text, in order; NULL has none."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_FOLD).split()


@dataclass
class Postings:
    """Terms found in some documents: document row, term number and occurrences, and each document's length."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def postings_of(texts: list[bytes | None], numbers: dict[bytes, int]) -> Postings:
    """Occurrences of the numbered terms in each text, by row and then term."""
    found, lengths = [], np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        words = terms_of(text)
        lengths[row] = len(words)
        ids = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
        found.append(ids[ids >= 0] + row * len(numbers))
    keys, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
    return Postings(keys // max(len(numbers), 1), keys % max(len(numbers), 1), counts, lengths)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes | None]]]:
    """Ids and texts of a partition, a bounded number of bytes at a time."""
    for batch in batches:
        for piece in pieces(batch, [1]):
            yield piece.column(0).to_pylist(), piece.column(1).to_pylist()


class Block:
    """Posting lists of some documents with their impacts, and the range maxima over them."""

    def __init__(self, found: Postings, weights: np.ndarray, spread: np.ndarray):
        impacts = weights[found.terms] * (10**9 * found.counts // (1000 * found.counts + 8 * spread[found.rows]))
        self.size = len(spread)
        keys = found.terms * self.size + found.rows
        order = np.argsort(keys)
        self.keys, self.impacts = keys[order], impacts[order]
        # The row stands below the impact, so the maximum names its document.
        self.row_bits = self.size.bit_length()
        level = (self.impacts << self.row_bits) | found.rows[order]
        starts = np.searchsorted(self.keys, np.arange(len(weights) + 1) * self.size)
        longest = int(np.diff(starts).max(initial=1))
        self.maxima = [level]
        for step in range(longest.bit_length() - 1):
            level = level.copy()
            np.maximum(level[: -(1 << step)], self.maxima[-1][1 << step :], out=level[: -(1 << step)])
            self.maxima.append(level)
        self.maxima = np.stack(self.maxima)
        self.starts = starts

    def highest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Highest impact (with its row) of posting ranges; 0 for empty ones."""
        some = high > low
        level = np.frexp(np.maximum(high - low, 1).astype(np.float64))[1] - 1
        low = np.where(some, low, 0)
        return np.where(some, np.maximum(self.maxima[level, low], self.maxima[level, np.where(some, high - (1 << level), 0)]), 0)

    def best(self, terms: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``count`` best documents and those tied with the last, none below ``least``."""
        low, high = self.starts[terms][None], self.starts[terms + 1][None]
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        tops = self.highest(low, high)
        bounds = (tops >> self.row_bits).sum(1)
        while len(bounds):
            open_ = bounds >= least
            if not open_.all():
                low, high, tops, bounds = low[open_], high[open_], tops[open_], bounds[open_]
                continue
            now = np.argsort(-bounds, kind="stable")[:SPLIT_TOGETHER]
            row = tops[now].max(1) & ((1 << self.row_bits) - 1)
            at = np.searchsorted(self.keys, terms[None] * self.size + row[:, None])
            here = np.minimum(at, len(self.keys) - 1)
            holds = self.keys[here] == terms[None] * self.size + row[:, None]
            rows = np.concatenate([rows, row])
            scores = np.concatenate([scores, (self.impacts[here] * holds).sum(1)])
            if len(scores) >= count:
                least = max(least, int(np.partition(scores, -count)[-count]))
                keep = scores >= least
                rows, scores = rows[keep], scores[keep]
            rest = np.ones(len(bounds), bool)
            rest[now] = False
            new_low = np.concatenate([low[now], at + holds])
            new_high = np.concatenate([at, high[now]])
            new_tops = self.highest(new_low, new_high)
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            tops = np.concatenate([tops[rest], new_tops])
            bounds = np.concatenate([bounds[rest], (new_tops >> self.row_bits).sum(1)])
        return rows, scores


def _statistics(numbers: dict[bytes, int]):
    """One row per term that a partition holds: the documents with it.  Two more rows have the totals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(numbers), np.int64)
        documents = length = 0
        for _, texts in _pieces(batches):
            found = postings_of(texts, numbers)
            holding += np.bincount(found.terms, minlength=len(numbers))
            documents += int((found.lengths > 0).sum())
            length += int(found.lengths.sum())
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([*some, _DOCUMENTS, _LENGTH], pa.int64()),
                                          pa.array([*holding[some], documents, length], pa.int64())], ["term", "value"])

    return run


@dataclass
class Queries:
    """The queries of one pass: their ids and term numbers, the numbered terms, and the terms' weights."""

    ids: list
    terms: list[np.ndarray]
    numbers: dict[bytes, int]
    weights: np.ndarray
    documents: int
    length: int


def _search(shared, count: int, kinds: list[pa.DataType]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        best: list[list[tuple]] = [[] for _ in queries.ids]
        ids, parts, size = [], [], 0

        def search_block() -> None:
            before = np.cumsum([0] + [len(p.lengths) for p in parts])
            found = Postings(np.concatenate([p.rows + b for p, b in zip(parts, before)]),
                             *(np.concatenate([getattr(p, name) for p in parts]) for name in ("terms", "counts", "lengths")))
            block = Block(found, queries.weights, 10 + 90 * found.lengths * queries.documents // queries.length)
            for i, terms in enumerate(queries.terms):
                rows, scores = block.best(terms, count, -best[i][-1][0] if len(best[i]) == count else 1)
                new = [(-s, ids[r]) for r, s in zip(rows.tolist(), scores.tolist())]
                best[i] = nsmallest(count, best[i] + new)

        for own_ids, texts in _pieces(batches):
            ids += own_ids
            parts.append(postings_of(texts, queries.numbers))
            size += len(parts[-1].rows)
            if size >= BLOCK_POSTINGS:
                search_block()
                ids, parts, size = [], [], 0
        if size:
            search_block()
        rows = [(q, d, -s) for q, found in zip(queries.ids, best) for s, d in found]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["item_id", "doc_id", "score"])

    return run


def ranked_search(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``count`` best documents of each query with a score above 0.

    ``docs`` needs doc_id and text, ``queries`` item_id and text; other columns are ignored.
    Ranks count from 1 by descending score, then ascending doc_id.  NULL texts have no
    terms.  Rows of ``queries`` with one item_id are one query with the terms of all; a NULL item_id
    is an id like any other.  Documents without doc_id are left out altogether; rows that repeat a
    doc_id are documents of their own.
    """
    spark = docs.sparkSession
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    asked = queries.select("item_id", "text")
    types = [asked.schema["item_id"].dataType, texts.schema["doc_id"].dataType]
    fields = f"item_id {types[0].simpleString()}, doc_id {types[1].simpleString()}, score long"
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = None
    for number in range(passes):
        terms: dict = {}
        for item_id, text in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            terms.setdefault(item_id, set()).update(terms_of(text))
        numbers = {t: i for i, t in enumerate(sorted(set().union(*terms.values())))}
        totals = dict(texts.mapInArrow(_statistics(numbers), "term long, value long")
                      .groupBy("term").agg(F.sum("value")).collect())
        documents = totals.get(_DOCUMENTS, 0)
        weights = [floor(1000 * log((2 * documents + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(numbers))]
        shared = spark.sparkContext.broadcast(Queries(
            list(terms), [np.array(sorted(map(numbers.get, t)), np.int64) for t in terms.values()], numbers,
            np.array(weights, np.int64), documents, max(totals.get(_LENGTH, 0), 1)))
        part = texts.mapInArrow(_search(shared, count, [*map(to_arrow_type, types), pa.int64()]), fields)
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
