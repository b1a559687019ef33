"""Deal documents into shards of nearly equal size that keep equal texts together.

Documents are grouped by a hash of their text.  A group larger than an equal share gets
a shard of its own.  The others, in hash order, are cut into contiguous shards so that the largest
shard is as small as possible: a binary search finds the smallest capacity with which a greedy
pass needs no more shards than asked.  Within that capacity each cut lies as near to an equal share as it can.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rankeval.functions.lineage import Scratch, checkpointed

# Atomic groups: texts are equal only within one.  Their sizes are all that the driver reads.
GROUPS = 1 << 16
# Bytes that each document counts besides its text.
DOCUMENT_BYTES = 16


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """First group of each shard when shards fill up to ``capacity``; None if they don't suffice.

    ``ends`` are running totals of the group sizes.
    """
    cuts, at, filled = [], 0, 0
    while at < len(ends):
        if len(cuts) == shards:
            return None
        cuts.append(at)
        at = int(np.searchsorted(ends, filled + capacity, "right"))
        if at == cuts[-1]:
            return None
        filled = int(ends[at - 1])
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which the ordered groups fit into ``shards`` contiguous shards."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(int(sizes.max()) if len(sizes) else 0, -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def even_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of each shard: no shard exceeds the smallest capacity, and none stays short without need."""
    ends = np.cumsum(sizes)
    capacity = smallest_capacity(sizes, shards)
    # The earliest start of each shard with which it and the later ones still hold all that is left.
    earliest = [len(sizes)]
    for _ in range(shards):
        over = int(ends[earliest[-1] - 1]) - capacity if earliest[-1] else 0
        earliest.append(int(np.searchsorted(ends, over, "left")) + 1 if over > 0 else 0)
    cuts, filled = [0], 0
    for left in range(shards - 1, 0, -1):
        share = filled + (int(ends[-1]) - filled) / (left + 1)
        at = int(np.searchsorted(ends, share, "left"))
        before = int(ends[at - 1]) if at else 0
        at += int(ends[at]) - share < share - before
        latest = int(np.searchsorted(ends, filled + capacity, "right"))
        at = min(max(at, earliest[left], cuts[-1]), latest)
        cuts.append(at)
        filled = int(ends[at - 1]) if at else 0
    return cuts


def group_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group."""
    alone: list[int] = []
    rest = np.array(sizes, np.int64)
    while len(alone) < shards - 1 and rest.max() * (shards - len(alone)) > rest.sum():
        alone.append(int(rest.argmax()))
        rest[alone[-1]] = 0
    cuts = even_cuts(rest, shards - len(alone))
    found = np.searchsorted(cuts, np.arange(len(rest)), "right") - 1
    found[alone] = np.arange(shards - len(alone), shards)
    return found


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 16; a NULL text has no bytes and the checksum
    of an empty one.  ``slot`` numbers the rows of a shard from 0 without gaps.  Equal texts share a
    shard, so one large group of copies may exceed an equal share; the other shards divide the rest evenly.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        "doc_id", (F.length(data) + DOCUMENT_BYTES).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.pmod(F.xxhash64(data), F.lit(GROUPS)).cast("int").alias("group"))
    with Scratch(spark) as scratch:
        rows = scratch.keep(rows)
        totals = np.zeros(GROUPS, np.int64)
        for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
            totals[group] = size
        numbers = group_shards(totals, shards)
        # One step where the shard changes from one group to the next.
        shard = F.lit(int(numbers[0]))
        for at in (np.flatnonzero(np.diff(numbers)) + 1).tolist():
            shard = shard + F.when(F.col("group") >= at, int(numbers[at] - numbers[at - 1])).otherwise(0)
        # A shard's rows are numbered in cells, so that no task holds a whole shard.
        cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
        placed = rows.withColumn("shard", shard).withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells)))
        before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        offsets = scratch.keep(placed.groupBy("shard", "cell").agg(F.count("*").alias("rows")).select(
            "shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
        place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
        numbered = placed.withColumn("place", place).join(offsets, ["shard", "cell"])
        return checkpointed(numbered.select(
            "doc_id", "size", "text_crc32", F.col("shard").cast(T.IntegerType()).alias("shard"),
            (F.col("offset") + F.col("place") - 1).alias("slot")))
