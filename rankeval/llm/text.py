"""Shared helpers: word splitting on bytes, word hashes and batch-wise columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Text bytes worked on at once, unless one text or one word alone has more; bounds a worker's memory.
PIECE_BYTES = 1 << 20


def _byte_codes(separators: set[int]) -> np.ndarray:
    """A random odd 64-bit code per byte; 0 for separators, and A-Z as a-z."""
    codes = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


# Words of ASCII letters, digits and non-ASCII characters.
LETTERS = _byte_codes({b for b in range(128) if not chr(b).isalnum()})
# Words between ASCII blanks and the controls 9 to 13.
SPACED = _byte_codes({32, *range(9, 14)})
_STEP = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the position multiplier and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < count:
        count = 1 << (count - 1).bit_length()
        steps = np.full((2, count), [[_STEP], [pow(_STEP, -1, 1 << 64)]], np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers


def pieces(batch: pa.RecordBatch, columns: list[int]) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``PIECE_BYTES`` of text in the given columns.

    After the last slice, memory that Arrow holds without need goes back to the system.
    """
    sizes = np.zeros(batch.num_rows, np.int64)
    for i in columns:
        kind = batch.schema.field(i).type
        if pa.types.is_string(kind) or pa.types.is_binary(kind):
            sizes += pc.binary_length(batch.column(i)).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PIECE_BYTES)) + 1 if len(sizes) else []
    for begin, end in zip([0, *cuts], [*cuts, len(sizes)]):
        yield batch.slice(begin, end - begin)
    pa.default_memory_pool().release_unused()


def _between_words(text: bytes, codes: np.ndarray) -> Iterator[bytes]:
    """``text`` cut at separators into parts of about ``PIECE_BYTES``."""
    begin = 0
    while begin < len(text):
        end = begin + PIECE_BYTES
        while end < len(text):
            free = np.flatnonzero(codes[np.frombuffer(text[end : end + 4096], np.uint8)] == 0)
            if len(free):
                end += int(free[0])
                break
            end += 4096
        yield text[begin:end]
        begin = end


def word_hashes(text: bytes, codes: np.ndarray = SPACED, stem: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
    """One unsigned 64-bit hash per word, and one of its first ``stem`` bytes if asked.

    A word's hash is the sum of its byte codes, each times a power of its
    place in the word, so equal words have equal hashes wherever they stand.
    """
    if len(text) <= PIECE_BYTES:
        return _word_hashes(text, codes, stem)
    parts = [_word_hashes(part, codes, stem) for part in _between_words(text, codes)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]) if stem else None


def _word_hashes(text: bytes, codes: np.ndarray = SPACED, stem: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
    coded = codes[np.frombuffer(text + b" " * (stem + 1), np.uint8)]
    inside = coded != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64) if stem else None
    powers, inverse = _powers_up_to(len(coded))
    hashes = mix(np.add.reduceat(coded * powers[: len(coded)], starts) * inverse[starts])
    if not stem:
        return hashes, None
    begins, alive = coded[starts], np.ones(len(starts), bool)
    for i in range(1, stem):
        here = coded[starts + i]
        alive = alive & (here != 0)
        begins = begins + np.where(alive, here * powers[i], np.uint64(0))
    return hashes, mix(~begins)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    A text of fewer words gives one shingle, its whole sequence; a text
    without words, or NULL, gives none.
    """
    hashes, _ = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    joined = np.full(count, size, np.uint64)
    for i in range(size):
        joined = mix(joined + hashes[i : i + count])
    return np.unique(joined)


@lru_cache(8)
def broadcast_once(context: SparkContext, value: str | bytes) -> Broadcast:
    """One broadcast for equal values, so that jobs in a row share what workers built from it."""
    return context.broadcast(value)


_built: WeakKeyDictionary[Broadcast, object] = WeakKeyDictionary()


def built_once(shared: Broadcast, build: Callable):
    """What ``build`` makes of a broadcast value, made once per Python worker.

    It goes when Spark takes the broadcast from the worker, which is when a task comes that doesn't use it.
    So what one job remembers doesn't take memory from the next.
    """
    if shared not in _built:
        _built[shared] = build(shared.value)
    return _built[shared]


def add_columns(df: DataFrame, inputs: list[str], fields: str,
                compute: Callable[..., Iterable[Iterable]]) -> DataFrame:
    """``df`` with columns computed in Python from slices of Arrow batches.

    ``compute`` gets one list of values per name in ``inputs`` and returns one
    sequence per field of the DDL string ``fields``.  A column of ``df`` that
    has a new field's name is replaced.
    """
    added = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in taken]
    # An input that is kept is sent to Python once.
    places = {c.lower(): i for i, c in enumerate(kept)}
    extra = [c for c in inputs if c.lower() not in places]
    places |= {c.lower(): len(kept) + i for i, c in enumerate(extra)}
    fed = [places[c.lower()] for c in inputs]
    feed = df.select(*[df[f"`{c}`"] for c in kept], *[df[f"`{c}`"].alias(f"input {i}") for i, c in enumerate(extra)])
    kinds = [to_arrow_type(f.dataType) for f in added]
    names = kept + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, fed):
                new = [pa.array(v, k) for v, k in zip(compute(*(piece.column(i).to_pylist() for i in fed)), kinds)]
                yield pa.RecordBatch.from_arrays(piece.columns[: len(kept)] + new, names)
        # The worker lives on for other tasks; what Arrow still holds goes back to the system.
        pa.default_memory_pool().release_unused()

    return feed.mapInArrow(run, T.StructType([df.schema[c] for c in kept] + list(added)))
