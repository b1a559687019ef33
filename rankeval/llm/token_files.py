"""Token-id files compressed by pair grammars, with random access.

Documents are encoded in ascending id order and cut into shards.  In each shard the
frequent pairs of neighbouring ids are replaced by new symbols, again and again
(Re-Pair).  A shard is one row of a Parquet file: its rules, how many ids each
symbol expands to, the remaining symbols, and where each document starts.  A range of
ids is decoded from the symbols that cover it alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankeval.llm.pretokens import encoder
from rankeval.llm.text import broadcast_once

# Every document ends with this id.  It is never part of a pair, so symbols don't cross documents.
END = 0
# Ids after which a shard is closed; a document is never split.
SHARD_IDS = 1 << 20
# New symbols per pass over a shard, and the repeats that make a pair worth a symbol.
SYMBOLS = 4096
REPEATS = 8
_BINS = 20


def pair_bins(pairs: np.ndarray) -> np.ndarray:
    """A short hash of each pair."""
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BINS)).astype(np.int64)


def frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Frequent pairs of which no two can overlap in a text or share a bin."""
    values, counts = np.unique(pairs, return_counts=True)
    lefts, rights = values >> np.uint64(32), values & np.uint64(0xFFFFFFFF)
    able = np.flatnonzero((counts >= REPEATS) & (lefts != rights) & (lefts != END) & (rights != END))
    order = able[np.argsort(-counts[able], kind="stable")[: 4 * SYMBOLS]]
    begun, ended, chosen = set(), set(), []
    for at, left, right in zip(order.tolist(), lefts[order].tolist(), rights[order].tolist()):
        if left not in ended and right not in begun:
            begun.add(left)
            ended.add(right)
            chosen.append(at)
            if len(chosen) == SYMBOLS:
                break
    found = values[chosen] if chosen else values[:0]
    return found[np.sort(np.unique(pair_bins(found), return_index=True)[1])]


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``(first, rules, lengths, symbols)``: symbol ``first + i`` stands for the pair ``rules[i]``.

    A pair that was rare stays rare, so each pass counts only those that were not and those with a new symbol.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    lengths = np.ones(first, np.uint32)
    # Whether the pair that starts at a symbol may be frequent.
    able = np.ones(len(symbols), bool)
    able[-1:] = False
    while True:
        places = np.flatnonzero(able)
        pairs = (symbols[places].astype(np.uint64) << np.uint64(32)) | symbols[places + 1]
        bins = pair_bins(pairs)
        # Fewer, wider bins do for few pairs.
        wide = bins >> 4 if len(bins) < 1 << 17 else bins
        often = (np.bincount(wide) >= REPEATS)[wide]
        able[places] = often
        often = np.flatnonzero(often)
        places, pairs, bins = places[often], pairs[often], bins[often]
        chosen = frequent_pairs(pairs)
        if not len(chosen):
            break
        slots = np.zeros(1 << _BINS, np.int32)
        slots[pair_bins(chosen)] = np.arange(len(chosen))
        slots = slots[bins]
        found = chosen[slots] == pairs
        at = places[found]
        symbols[at] = len(lengths) + slots[found]
        able[at] = able[np.maximum(at - 1, 0)] = True
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, able = symbols[stays], able[stays]
        able[-1] = False
        rule = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        rules.append(rule)
        lengths = np.concatenate([lengths, lengths[rule].sum(1, dtype=np.uint32)])
    return first, np.concatenate(rules), lengths[first:], symbols


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= first)):
        pair = rules[symbols[at] - first]
        symbols = np.repeat(symbols, 1 + (symbols >= first))
        at = at + np.arange(len(at))
        symbols[at], symbols[at + 1] = pair[:, 0], pair[:, 1]
    return symbols


def expand_many(first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Like ``expand``, for more symbols than rules: each rule is spelled out once and then copied."""
    spelled = np.concatenate([np.arange(first, dtype=np.uint32), expand(first, rules, np.arange(first, first + len(rules), dtype=np.uint32))])
    sizes = np.concatenate([np.ones(first, np.int64), lengths])
    begins = np.cumsum(sizes) - sizes
    own = sizes[symbols]
    ends = np.cumsum(own)
    return spelled[np.repeat(begins[symbols] - ends + own, own) + np.arange(ends[-1] if len(ends) else 0)]


def read_ids(shard, begin: int, end: int) -> np.ndarray:
    """Ids ``begin`` to ``end`` (exclusive) of one shard row, from the symbols that cover them."""
    first = shard["first_symbol"]
    symbols = np.frombuffer(shard["symbols"], "<u4")
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    own = np.frombuffer(shard["lengths"], "<u4")
    lengths = np.concatenate([np.ones(1, np.uint32), own])
    ends = np.cumsum(lengths[np.maximum(symbols.astype(np.int64) - first + 1, 0)], dtype=np.int64)
    low, high = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, end, "left") + 1
    before = int(ends[low - 1]) if low else 0
    symbols = symbols[low:high]
    ids = expand_many(first, rules, own, symbols) if len(symbols) > first + len(rules) else expand(first, rules, symbols)
    return ids[begin - before : end - before]


def _shards(shared, id_kind: pa.DataType):
    names = ["part", "number", "first_symbol", "n_ids", "rules", "lengths", "symbols", "doc_ids", "starts"]

    def pack(part: int, number: int, docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.cumsum([0] + [len(i) for i in ids])
        first, rules, lengths, symbols = compress(np.concatenate(ids))
        row = [part, number, first, int(starts[-1]), rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(),
               symbols.astype("<u4").tobytes(), docs, starts[:-1].tolist()]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * 3 + [pa.list_(id_kind), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, docs, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        end = np.full(1, END, np.uint32)
        for batch in batches:
            coded = encoder(shared).encode(batch.column(1).to_pylist())
            for doc_id, own in zip(batch.column(0).to_pylist(), coded):
                docs.append(doc_id)
                ids.append(np.concatenate([own, end]))
                size += len(ids[-1])
                if size >= SHARD_IDS:
                    yield pack(part, number, docs, ids)
                    number, docs, ids, size = number + 1, [], [], 0
        if docs:
            yield pack(part, number, docs, ids)

    return run


def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) in ascending doc_id order into files under ``path``.

    A NULL or empty text is its end id alone; rows without doc_id come first.
    """
    shared = broadcast_once(docs.sparkSession.sparkContext, definition)
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_kind = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_shards(shared, id_kind), "part int, number int, first_symbol long, n_ids long, rules binary, "
                 f"lengths binary, symbols binary, doc_ids array<{kind}>, starts array<long>").write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids = read_ids(shard, 0, shard["n_ids"]).astype("<u4")
            bounds = [*shard["starts"], shard["n_ids"]]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
            count = len(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard["part"]] * count, pa.int32()), pa.array([shard["number"]] * count, pa.int32()),
                 pa.array(shard["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                 pa.array(shard["starts"], pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files under ``path``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers its ids,
    the end id included, as little-endian 32-bit integers.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per shard: a running total over a few numbers for every million ids.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    rows = shards.mapInArrow(_documents, f"part int, number int, doc_id {kind}, start long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, ["part", "number"]).select(
        "doc_id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
