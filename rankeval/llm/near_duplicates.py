"""Near-duplicate texts: an exact Jaccard join on word shingles through parity sketches.

Every distinct shingle of a text is XOR-ed into one word of a sketch, the word
chosen by the shingle's hash.  A shingle that only one of two texts has can
change one word only, so the number of differing words never exceeds the
symmetric difference of the two sets.  Two texts as similar as asked differ in at
most ``d`` shingles; a sketch of more than ``d`` words therefore has an equal
word in both (pigeonhole).  Texts that share a word, within bands of set size, become
candidates if the Hamming distance of a second sketch of single bits, which has the same
bound, allows a link.  Exact set intersections decide.  No link is missed.

Texts with the same set are handled once.  Texts that share a word, and then clusters of candidates, are
compared in blocks, so a large group of copies spreads over many tasks and only
the links that connect its members leave them.  Each member of a cluster is first compared within one block.  Blocks meet
only where members are still apart, so a group of near copies is not sent to many tasks.  There, sketches as long
as the sets ask for go first, and shingles follow only for members that may still link.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankeval.functions.lineage import Scratch, checkpointed
from rankeval.llm.components import connected_components
from rankeval.llm.text import mix, pieces, shingles

# Texts of one block; two blocks meet in one task.
BLOCK_TEXTS = 256
# Sketches with a common key that are compared at once; two such blocks meet in one task.
BLOCK_SKETCHES = 2048
# Sets with small common keys that one task compares.
BIN_ROWS = 20_000
# Bits of the sketch that rules out pairs inside a block.
FILTER_BITS = 1024


def most_different(a: int, b: int, similarity: float) -> int:
    """Largest symmetric difference of sets of ``a`` and ``b`` elements that are similar enough."""
    return floor((a + b) * (1 - similarity) / (1 + similarity) + 1e-9)


def sketch_keys(values: np.ndarray, similarity: float) -> np.ndarray:
    """Join keys of one shingle set: a hash per sketch word, for each band the set belongs to.

    Band ``i`` joins sets of 2**i shingles and more with each other and with the sets
    up to 1/similarity times as large as the band's end.  A word without
    shingles says nothing, so it becomes a key only for a set that has so many
    of them that a partner might share no other.
    """
    size = len(values)
    if not size:
        return np.zeros(0, np.uint64)
    band = size.bit_length() - 1
    bands = [band] + ([band - 1] if band and (1 << band) >= size * similarity - 1e-9 else [])
    keys = []
    for i in bands:
        end = 1 << (i + 1)
        words = floor(1.1 * most_different(end, floor(end / similarity), similarity)) + 2
        where = ((values >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
        order = np.argsort(where, kind="stable")
        filled, starts = np.unique(where[order], return_index=True)
        sketch = np.bitwise_xor.reduceat(mix(values[order]), starts)
        if words - len(filled) >= words - most_different(size, floor(size / similarity), similarity):
            empty = np.setdiff1d(np.arange(words, dtype=np.uint64), filled)
            filled, sketch = np.concatenate([filled, empty]), np.concatenate([sketch, np.zeros(len(empty), np.uint64)])
        keys.append(mix(sketch + mix(filled + np.uint64(i << 32) + np.uint64(1))))
    return np.concatenate(keys)


def _sets(size: int, similarity: float):
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (piece for whole in batches for piece in pieces(whole, [1])):
            rows = []
            for text in batch.column(1).to_pylist():
                values = shingles(text, size)
                one = int(np.bitwise_xor.reduce(mix(values)).view(np.int64)) if len(values) else 0
                two = int(values.sum(dtype=np.uint64).view(np.int64)) if len(values) else 0
                new = one not in seen
                seen.add(one)
                rows.append((len(values), one, two, parity_sketch(values).tobytes() if new else None, sketch_keys(values, similarity).view(np.int64) if new else []))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "one", "two", "sketch", "keys"])

    return run


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, each key's first set with every other one; keys of one set vanish."""
    key = hub = None
    for batch in batches:
        keys, sets = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(keys):
            continue
        fresh = np.concatenate([[key is None or keys[0] != key], keys[1:] != keys[:-1]])
        hubs = sets[np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))]
        if not fresh[0]:
            later = np.flatnonzero(fresh)
            hubs[: later[0] if len(later) else len(keys)] = hub
        key, hub = keys[-1], hubs[-1]
        far = hubs != sets
        yield pa.RecordBatch.from_arrays([pa.array(keys[far]), pa.array(hubs[far]), pa.array(sets[far])], ["key", "a", "b"])


def parity_sketch(values: np.ndarray, size: int = FILTER_BITS) -> np.ndarray:
    """``size`` bits, each the parity of the shingles hashed to it."""
    bits = np.bincount((values % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _sketch_tasks(sharing: DataFrame, bins: int) -> DataFrame:
    """Deal the sets of each key into tasks ``part, i, j``; ``side`` tells the two blocks of a task apart.

    The small keys of one bin are one task.  The sets of a large key are cut into blocks by hash.
    """
    large = (sharing.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_SKETCHES).alias("blocks")).filter("blocks > 1"))
    placed = sharing.join(large, "key", "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("one"), "blocks"), F.lit(0)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)).alias("other")
    part = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("key"), F.lit(bins))).otherwise(F.col("key"))
    return placed.select("*", other).select("key", "one", part.alias("part"), F.least("block", "other").alias("i"),
                                            F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).alias("side"))


def _near_sketches(similarity: float):
    """Edges that connect all sets of a task with a common key whose sketches allow a link."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "side", "one"], kind="stable")
        keys, ids, sizes = (group[c].to_numpy() for c in ("key", "one", "n_shingles"))
        sketches = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(ids), -1)
        sides = group["side"].to_numpy(bool)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        edges: set[tuple[int, int]] = set()
        for begin, end in zip(starts, [*starts[1:], len(ids)]):
            label, separate = np.arange(end - begin), end - begin
            # Two blocks are compared with each other only: each has a task of its own.
            second = begin + int((~sides[begin:end]).sum())
            for i in range(begin, second if begin < second < end else end - 1):
                if separate == 1:
                    break
                after = second if begin < second < end else i + 1
                bound = np.floor((sizes[i] + sizes[after:end]) * (1 - similarity) / (1 + similarity) + 1e-9)
                near = np.flatnonzero(np.bitwise_count(sketches[i] ^ sketches[after:end]).sum(1) <= bound) + after
                apart, first = np.unique(label[near - begin], return_index=True)
                for other, at in zip(apart, near[first]):
                    if other != label[i - begin]:
                        label[label == other] = label[i - begin]
                        separate -= 1
                        edges.add((int(ids[i]), int(ids[at])))
        return pd.DataFrame(list(edges), columns=["a", "b"], dtype="int64")

    return run


def linking_pairs(ids: list, sets: list[np.ndarray], sides: np.ndarray, similarity: float) -> list[tuple]:
    """Links that connect every linked pair of different sides, without closing a cycle."""
    label = np.arange(len(ids))
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([parity_sketch(s) for s in sets])
    across = len(set(sides.tolist())) > 1
    links = []
    for i in range(len(ids) - 1):
        others = slice(i + 1, None)
        bound = np.floor((sizes[i] + sizes[others]) * (1 - similarity) / (1 + similarity) + 1e-9)
        near = np.bitwise_count(sketches[i] ^ sketches[others]).sum(1) <= bound
        if across:
            near &= sides[others] != sides[i]
        near = np.flatnonzero(near & (label[others] != label[i])) + i + 1
        if not len(near):
            continue
        # Shared shingles with all of them at once.
        values = np.concatenate([sets[j] for j in near])
        same = sets[i][np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)] == values
        common = np.add.reduceat(same, np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
        for j in near[common >= similarity * (sizes[i] + sizes[near] - common) - 1e-9]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((ids[i], ids[j]))
    return links


def partners_possible(sizes: np.ndarray, sketches: list[np.ndarray], sides: np.ndarray, parts: np.ndarray,
                      similarity: float) -> np.ndarray:
    """Whether each set may link with one of another side and another part, judged by their sketches.

    Sketches have a power of two of words, more for larger sets.  A longer one is folded to the length of the shorter.
    """
    words = np.array([len(s) for s in sketches])
    across = len(set(sides.tolist())) > 1
    possible = np.zeros(len(sizes), bool)
    for width in np.unique(words):
        at = np.flatnonzero(words >= width)
        folded = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, width), axis=0) for i in at])
        for row in np.flatnonzero(words[at] == width):
            i = at[row]
            others = (parts[at] != parts[i]) & (
                np.minimum(sizes[at], sizes[i]) >= similarity * np.maximum(sizes[at], sizes[i]) - 1e-9)
            if across:
                others &= sides[at] != sides[i]
            others = np.flatnonzero(others)
            bound = np.floor((sizes[i] + sizes[at[others]]) * (1 - similarity) / (1 + similarity) + 1e-9)
            near = at[others[np.bitwise_count(folded[row] ^ folded[others]).sum(1) <= bound]]
            if len(near):
                possible[i] = possible[near] = True
    return possible


def _still_possible(similarity: float):
    """The members of a task that may still link across its blocks."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sketches = [np.frombuffer(s, np.uint64) for s in group["long_sketch"]]
        possible = partners_possible(group["size"].to_numpy(), sketches, group["side"].to_numpy(),
                                     pd.factorize(group["component"])[0], similarity)
        return group.loc[possible, ["cluster", "rep", "low", "high", "i", "j", "side"]].drop_duplicates()

    return run


def _block_links(similarity: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in group["values"]]
        links = linking_pairs(group["rep"].tolist(), sets, group["side"].to_numpy(), similarity)
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def _first_tasks(members: DataFrame) -> DataFrame:
    """Deal each cluster's members into blocks, one task each; the cluster's first member is in all of them.

    Most members link within their block or to the first one, so few are left to be compared across blocks.
    """
    totals = members.groupBy("cluster").agg(F.min("rep").alias("first"), F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    placed = members.join(totals, "cluster")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("rep"), "blocks"))
    block = F.explode(F.when(F.col("rep") == F.col("first"), every).otherwise(own)).alias("i")
    zero = F.lit(0).cast("long")
    return placed.select("cluster", "rep", block).select(
        "cluster", "rep", zero.alias("low"), zero.alias("high"), "i", F.col("i").alias("j"), zero.alias("side"))


def _block_tasks(members: DataFrame, scratch: Scratch, similarity: float) -> DataFrame:
    """Deal clusters into tasks of at most two blocks; ``side`` tells the blocks apart.

    Members that are ``joined`` already share a component, so their blocks meet only those of other members,
    which come first in the numbering of blocks.  A small cluster is cut by nothing else.  A large one is
    cut by set size and then by hash.  Blocks meet if their sizes allow a link.
    """
    wide = -log(similarity)
    totals = members.groupBy("cluster").agg(F.count("*").alias("total"), F.count_if(~F.col("joined")).alias("apart")).filter("apart > 0")
    placed = members.join(totals, "cluster").withColumn(
        "band", F.when(F.col("total") <= BLOCK_TEXTS, 0).otherwise(F.floor(F.log("n_shingles") / wide)).cast("long"))
    placed = scratch.keep(placed)
    blocks = scratch.keep(placed.groupBy("cluster", "band").agg(
        F.ceil(F.count_if(~F.col("joined")) / BLOCK_TEXTS).alias("open"), F.ceil(F.count_if("joined") / BLOCK_TEXTS).alias("closed")))
    own = placed.join(blocks, ["cluster", "band"]).withColumn("block", F.expr(
        "CASE WHEN joined THEN open + pmod(xxhash64(rep), closed) ELSE pmod(xxhash64(rep), open) END"))
    for name, step in (("above", -1), ("below", 1)):
        near = blocks.select("cluster", (F.col("band") + step).alias("band"), F.struct("open", "closed").alias(name))
        own = own.join(near, ["cluster", "band"], "left")

    def others(opened: str, closed: str):
        return F.expr(f"CASE WHEN {opened} + if(joined, 0, {closed}) > 0 "
                      f"THEN sequence(0L, {opened} + if(joined, 0, {closed}) - 1) ELSE array() END")

    same = F.transform(others("open", "closed"), lambda x: F.struct(
        F.col("band").alias("low"), F.col("band").alias("high"), F.least("block", x).alias("i"),
        F.greatest("block", x).alias("j"), F.col("block").alias("side")))
    above = F.transform(others("above.open", "above.closed"), lambda x: F.struct(
        F.col("band").alias("low"), (F.col("band") + 1).alias("high"), F.col("block").alias("i"),
        x.alias("j"), F.lit(-1).cast("long").alias("side")))
    below = F.transform(others("below.open", "below.closed"), lambda x: F.struct(
        (F.col("band") - 1).alias("low"), F.col("band").alias("high"), x.alias("i"),
        F.col("block").alias("j"), F.lit(-2).cast("long").alias("side")))
    return own.select("cluster", "rep", F.explode(F.concat(same, above, below)).alias("t")).select("cluster", "rep", "t.*")


def _joined(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` with their ``component`` and ``joined``: whether they belong to the largest component of their cluster."""
    found = members.join(components.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    sizes = found.groupBy("cluster", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("size", "component")).alias("main"))
    return found.join(largest, "cluster").select(
        "cluster", "rep", "n_shingles", "component", (F.col("component") == F.col("main.component")).alias("joined"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    Two texts link when their shingle sets' Jaccard similarity is at least
    ``similarity``; ``component_id`` is the smallest doc_id reachable by links.
    Words are split at ASCII white space, with A-Z lower-cased.  A text
    without words and a NULL text have no shingles and link with nothing, and so
    does a row without doc_id, whose component_id is NULL.  Other columns of
    ``docs`` are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        id_type = docs.schema["doc_id"].dataType.simpleString()
        sets = scratch.keep(texts.mapInArrow(
            _sets(shingle_words, similarity),
            f"doc_id {id_type}, n_shingles long, one long, two long, sketch binary, keys array<long>"))
        stars = (sets.select(F.explode("keys").alias("key"), "one").repartition("key")
                 .sortWithinPartitions("key", "one").mapInArrow(_stars, "key long, a long, b long"))
        sharing = scratch.keep(stars.select("key", F.explode(F.array("a", "b")).alias("one")).distinct())
        sketches = sets.filter("sketch IS NOT NULL").select("one", "n_shingles", "sketch").dropDuplicates(["one"])
        bins = 1 + sharing.count() // BIN_ROWS
        near = (_sketch_tasks(sharing, bins).join(sketches, "one").groupBy("part", "i", "j")
                .applyInPandas(_near_sketches(similarity), "a long, b long"))
        clusters = connected_components(scratch, near)
        same = ["n_shingles", "one", "two"]
        groups = scratch.keep(sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                              .agg(F.min("doc_id").alias("rep")))
        members = scratch.keep(groups.join(clusters.select(F.col("node").alias("one"), F.col("component").alias("cluster")), "one")
                               .select("cluster", "rep", "n_shingles"))
        values = scratch.keep(
            texts.join(members.select(F.col("rep").alias("doc_id")), "doc_id")
            .mapInArrow(_values(shingle_words), f"rep {id_type}, values array<long>, size long, long_sketch binary"))

        def linked(tasks: DataFrame) -> DataFrame:
            return scratch.keep(tasks.join(values.select("rep", "values"), "rep").groupBy("cluster", "low", "high", "i", "j")
                                .applyInPandas(_block_links(similarity), f"a {id_type}, b {id_type}"))

        links = linked(_first_tasks(members))
        left = scratch.keep(_joined(members, connected_components(scratch, links)))
        # Sketches meet first; shingles follow only where they leave a link possible.
        marks = values.select("rep", "size", "long_sketch").join(left.select("rep", "component").distinct(), "rep")
        tasks = _block_tasks(left, scratch, similarity)
        tasks = scratch.keep(tasks.join(marks, "rep").groupBy("cluster", "low", "high", "i", "j")
                             .applyInPandas(_still_possible(similarity), tasks.schema))
        links = links.unionByName(linked(tasks))
        joined = connected_components(scratch, links)
        final = scratch.keep(groups.join(joined.withColumnRenamed("node", "rep"), "rep", "left")
                             .select(*same, F.coalesce("component", "rep").alias("component_id")))
        rows = sets.drop("keys", "sketch").join(final, same, "left")
        return checkpointed(rows.select("doc_id", "n_shingles", F.expr(
            "CASE WHEN doc_id IS NOT NULL THEN coalesce(component_id, doc_id) END").alias("component_id")))


def _values(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces(whole, [1])):
            values = [shingles(t, size) for t in batch.column(1).to_pylist()]
            sketches = [parity_sketch(v, max(FILTER_BITS, 1 << len(v).bit_length())).tobytes() for v in values]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64())),
                 pa.array([len(v) for v in values], pa.int64()), pa.array(sketches, pa.binary())],
                ["rep", "values", "size", "long_sketch"])

    return run
