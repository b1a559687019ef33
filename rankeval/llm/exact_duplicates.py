"""Exact duplicates among texts, found by two passes of Bloom filtering.

Two texts are equal when they agree after white space is deleted.  The first pass hashes every
text's fingerprint to one place of a fixed number of places and keeps the places that were hit more than once.  The second
pass does the same with another hash, over the rows that the first let through.  A row that
misses either filter has no copy anywhere and passes straight through; only possibly repeated
fingerprints are shuffled to be grouped.  The texts themselves never leave the task that reads them.

Both filters are broadcast.  Their size is bounded by ``filter_bits``, whatever the table holds.  With
many more texts than places more rows are grouped, and the result stays the same.

Everything is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankeval.functions.lineage import Scratch, checkpointed
from rankeval.llm.groups import join_groups

# ASCII white space: the blank and the controls 9 to 13.
WHITE_SPACE = "[\\x20\\x09-\\x0D]"
# Places of each filter.  It is broadcast as words of 64 places, so at most a million rows of two numbers.
FILTER_BITS = 1 << 26


def _place(number: int, filter_bits: int) -> Column:
    """The place of a row's fingerprint in the filter of one pass."""
    return F.pmod(F.xxhash64("text_sha256", F.lit(number)), F.lit(filter_bits))


def _repeated_places(rows: DataFrame, number: int, filter_bits: int) -> DataFrame:
    """Places hit by more than one row, as ``word, mask`` with one bit per place."""
    hit = rows.groupBy(_place(number, filter_bits).alias("place")).count().filter("count > 1")
    return hit.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("mask"))


def _maybe_repeated(rows: DataFrame, places: DataFrame, number: int, filter_bits: int) -> DataFrame:
    """``rows`` with ``hit``: whether the filter holds the row's place."""
    here = rows.withColumn("place", _place(number, filter_bits)).withColumn("word", F.shiftright("place", 6))
    found = here.join(F.broadcast(places), "word", "left")
    hit = F.expr("coalesce(shiftright(mask, cast(place & 63 AS int)) & 1, 0L) = 1")
    return found.select(*rows.columns, hit.alias("hit"))


def exact_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (doc_id, text).

    Of equal texts one row stays: the longest original text, then the smallest
    doc_id; ``keep_id`` is its doc_id.  A NULL text counts as empty.  Of rows that repeat a
    doc_id with equal texts exactly one is kept.  A row without doc_id stays only where no
    other row of its length has one.  Other columns of ``docs`` are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        text = F.coalesce("text", F.lit(""))
        bare = F.regexp_replace(text, WHITE_SPACE, "")
        rows = scratch.keep(docs.select(
            "doc_id", F.length(text).alias("length"), F.sha2(bare.cast("binary"), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row")))
        first = _maybe_repeated(rows, scratch.keep(_repeated_places(rows, 1, filter_bits)), 1, filter_bits)
        passed = first.filter("hit").drop("hit")
        second = _maybe_repeated(passed, scratch.keep(_repeated_places(passed, 2, filter_bits)), 2, filter_bits)
        unique = first.filter("NOT hit").drop("hit").unionByName(second.filter("NOT hit").drop("hit"))
        candidates = scratch.keep(second.filter("hit").drop("hit"))
        best = F.min(F.struct((-F.col("length")).alias("shortness"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))
        groups = scratch.keep(candidates.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size")))
        grouped = join_groups(candidates, groups, "text_sha256", "group_size").select(
            "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
            (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
        alone = unique.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                              F.lit(True).alias("kept"), "text_sha256")
        return checkpointed(alone.unionByName(grouped))
