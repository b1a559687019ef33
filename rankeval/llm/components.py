"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankeval.functions.lineage import Scratch

# Edges that one task holds at once when it simplifies its part of a graph.
CHUNK_EDGES = 1 << 20


def smallest_reachable(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of the nodes 0 to ``count`` - 1, the smallest one it is connected to by edges ``a, b``."""
    label = np.arange(count)
    while True:
        one, two = label[a], label[b]
        if (one == two).all():
            return label
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (label[label] != label).any():
            label = label[label]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each chunk by edges to the smallest node of each connected part."""
    def simplified(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk).combine_chunks()
        ends = pa.concat_arrays([c for name in ("a", "b") for c in table[name].chunks])
        codes = ends.dictionary_encode()
        order = pc.sort_indices(codes.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        nodes = place[codes.indices.to_numpy()]
        low = smallest_reachable(*np.split(nodes, 2), len(order))
        far = np.flatnonzero(low != np.arange(len(order)))
        values = codes.dictionary.take(pa.array(order))
        return pa.RecordBatch.from_arrays([values.take(pa.array(low[far])), values.take(pa.array(far))], ["a", "b"])

    chunk, held = [], 0
    for batch in batches:
        chunk.append(batch)
        held += batch.num_rows
        if held >= CHUNK_EDGES:
            yield simplified(chunk)
            chunk, held = [], 0
    if held:
        yield simplified(chunk)


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of one type).

    ``component`` is the smallest node reachable.  Each round every task first turns
    its edges into stars around the smallest node.  Then every node joins its first
    neighbour and the graph shrinks to the nodes that were joined, until no edge
    is left.  "First" is the node's own order, which collapses stars at once, and in
    every third round a hashed order, which halves chains that spread over many tasks.  Loops and
    NULL ends are ignored.
    """
    def simpler(links: DataFrame) -> DataFrame:
        return scratch.keep(links.filter("a <> b").distinct().mapInArrow(_stars, links.schema))

    left, right = edges.columns
    rest = simpler(edges.select(F.col(left).alias("a"), F.col(right).alias("b")))
    labels = None
    turn = 0
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.lit(0) if turn % 3 < 2 else F.xxhash64("n", F.lit(turn))
        first = F.min(F.struct(order.alias("o"), F.col("n"))).alias("first")
        joined = scratch.keep(
            both.select("a", F.explode(F.array("a", "b")).alias("n")).groupBy("a").agg(first)
            .select(F.col("a").alias("node"), F.col("first.n").alias("parent")))
        ends = rest
        for end in ("a", "b"):
            ends = (ends.join(joined.withColumnRenamed("node", end), end)
                    .drop(end).withColumnRenamed("parent", end))
        smaller = simpler(ends.select("a", "b"))
        if labels is None:
            labels = joined
        else:
            moved = labels.join(joined.select(F.col("node").alias("parent"), F.col("parent").alias("next")),
                                "parent", "left")
            labels = scratch.keep(moved.select("node", F.coalesce("next", "parent").alias("parent")))
        rest, turn = smaller, turn + 1
    if labels is None:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = labels.groupBy("parent").agg(F.min("node").alias("component"))
    return scratch.keep(labels.join(least, "parent").select("node", "component"))
