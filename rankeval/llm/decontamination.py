"""Find benchmark passages inside documents by winnowed fingerprints.

Of every nine consecutive five-word hashes a text keeps the smallest.  Two texts that
share 13 consecutive words share nine such hashes in a row, so they keep the
same one, and a join on kept hashes misses no shared passage of that length.  Each
kept hash carries the words around it, so a join hit is extended to the exact run of
shared words on the spot, and the documents' texts are never shuffled.

Everything is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankeval.functions.lineage import Scratch, checkpointed

# Consecutive words that make a passage.
WINDOW_WORDS = 13
GRAM_WORDS = 5
# Hashes of which one is kept: a passage holds exactly this many.
KEEP_ONE_OF = WINDOW_WORDS - GRAM_WORDS + 1
# Words before a kept hash that a passage with it can begin with.
BEFORE = WINDOW_WORDS - GRAM_WORDS
# A kept value holds the hash in its upper bits and the word position below.
POSITION_BITS = 31

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and non-ASCII characters, with A-Z lower-cased."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.size(values))


def _grams(hashes: Column, count: int) -> Column:
    """Hashes of ``count`` consecutive words, each packed with its position."""
    grams = hashes
    for i in range(1, count):
        grams = F.zip_with(grams, _shifted(hashes, i), lambda a, b: F.xxhash64(a, b))
    grams = F.slice(grams, 1, F.greatest(F.size(hashes) - count + 1, F.lit(0)))
    return F.transform(grams, lambda h, i: h.bitwiseAND(F.lit(-(1 << POSITION_BITS))).bitwiseOR(i.cast("long")))


def _winnowed(df: DataFrame) -> DataFrame:
    """``kept``: the smallest of every ``KEEP_ONE_OF`` neighbours in ``grams``, each once.

    Minima over 2, 4 and 8 neighbours are columns of their own, as each is read twice.
    """
    span, least, values = 1, F.col("grams"), df
    while span * 2 <= KEEP_ONE_OF:
        values = values.withColumn(f"least{span * 2}", F.zip_with(least, _shifted(least, span), lambda a, b: F.least(a, b)))
        span *= 2
        least = F.col(f"least{span}")
    if span < KEEP_ONE_OF:
        least = F.zip_with(least, _shifted(least, KEEP_ONE_OF - span), lambda a, b: F.least(a, b))
    count = F.greatest(F.size("grams") - KEEP_ONE_OF + 1, F.lit(0))
    return values.withColumn("kept", F.array_distinct(F.slice(least, 1, count)))


def _benchmark_texts(benchmark: DataFrame) -> DataFrame:
    """Distinct word sequences with the ids of the items that have them."""
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
            .filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select("items", F.size("words").alias("n_item"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")))


def _surroundings(df: DataFrame, at: str) -> DataFrame:
    """One row per value in ``kept``: its hash, its position ``at`` and the word hashes ``near`` it.

    ``near`` has the 8 words before the position and 13 from it on; NULL stands beyond the text's ends.
    The size test keeps Spark from computing ``padded`` anew for every element.
    """
    nothing = F.lit(None).cast("long")
    padded = df.withColumn("padded", F.concat(
        F.array_repeat(nothing, BEFORE), F.col("hashes"), F.array_repeat(nothing, WINDOW_WORDS)))

    def place(kept: Column) -> Column:
        position = kept.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
        near = F.when(F.size("padded") > 0, F.slice("padded", position + 1, BEFORE + WINDOW_WORDS))
        return F.struct(F.shiftright(kept, POSITION_BITS).alias("hash"), position.alias(at), near.alias(f"{at}_near"))

    others = [c for c in df.columns if c not in ("hashes", "grams", "kept") and not c.startswith("least")]
    # For explode, Spark would infer a filter on the array's size and compute it all a second time below the scan.
    rows = padded.select(*others, F.explode_outer(F.transform("kept", place)).alias("place"))
    return rows.select(*others, "place.*")


def _shared_run(seeds: DataFrame) -> DataFrame:
    """The run of equal words around each seed, ``begin`` to ``end`` in the document, if it is long enough."""
    same = F.array_join(F.zip_with("doc_at_near", "item_at_near", lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    runs = seeds.withColumn("same", same)
    left, right = F.substring("same", 1, BEFORE), F.substring("same", BEFORE + 1, WINDOW_WORDS)
    before = F.lit(BEFORE) - F.length(F.rtrim(left, F.lit("1")))
    after = F.lit(WINDOW_WORDS) - F.length(F.ltrim(right, F.lit("1")))
    return (runs.select("doc_id", "items", "n_item", (F.col("doc_at") - before).alias("begin"), (F.col("doc_at") + after).alias("end"))
            .filter(F.col("end") - F.col("begin") >= F.least("n_item", F.lit(WINDOW_WORDS))))


def _covered(runs: Column) -> Column:
    """Words inside at least one of the ranges."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def step(seen: Column, run: Column) -> Column:
        new = F.greatest(run["end"] - F.greatest(seen["end"], run["begin"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], run["end"]).alias("end"), (seen["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(runs), start, step, lambda seen: seen["total"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in passages shared with benchmark items.

    A passage is 13 consecutive words of an item, or the whole of a shorter one.  Returns
    one row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    passage), ``items`` (sorted ids, as strings, of the items found) and ``runs`` (word ranges,
    end exclusive).  A NULL or empty text has no words and no hits.  Items without words
    match nothing; an item without id marks words but is not listed.  Rows without doc_id are
    returned without hits.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.keep(_benchmark_texts(benchmark))
        hashed = docs.select("doc_id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))

        def seeds(doc_grams: DataFrame, item_grams: DataFrame) -> DataFrame:
            return _shared_run(_surroundings(doc_grams, "doc_at").join(
                scratch.keep(_surroundings(item_grams, "item_at")), "hash"))

        def winnowed(df: DataFrame) -> DataFrame:
            return _winnowed(df.withColumn("grams", _grams(F.col("hashes"), GRAM_WORDS)))

        found = seeds(winnowed(hashed), winnowed(texts.filter(F.col("n_item") >= WINDOW_WORDS)))
        # Items shorter than a passage: all of the document's grams meet the item's first one.
        short_texts = texts.filter(F.col("n_item") < WINDOW_WORDS).withColumn("size", F.least("n_item", F.lit(GRAM_WORDS)))
        for size in sorted(row["size"] for row in short_texts.select("size").distinct().collect()):
            firsts = short_texts.filter(F.col("size") == size).drop("size")
            found = found.unionByName(seeds(
                hashed.withColumn("kept", _grams(F.col("hashes"), size)),
                firsts.withColumn("kept", F.slice(_grams(F.col("hashes"), size), 1, 1))))
        hits = scratch.keep(found.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
            F.collect_set(F.struct("begin", "end")).alias("runs"), F.collect_set("items").alias("items")))
        sized = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        runs = F.coalesce("runs", F.array().cast("array<struct<begin:int,end:int>>"))
        items = F.coalesce(F.flatten("items"), F.array().cast("array<string>"))
        return checkpointed(sized.join(hits, "doc_id", "left").select(
            "doc_id", "n_words", _covered(runs).alias("n_hit"),
            F.array_sort(F.array_distinct(items)).alias("items"), F.array_sort(runs).alias("runs")))
