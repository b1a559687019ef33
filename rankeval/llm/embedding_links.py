"""Near-duplicate embeddings by NN-descent.

Every vector starts with neighbours from its surroundings in a few random orders.  Then
neighbours of a common neighbour are compared and better ones kept (NN-descent), and further random
orders are added, until an audit against brute force finds enough of the links.  A list whose every entry is a link is saturated: the
vector may have more.  Such lists are enlarged to the whole connected group, which is compared in
blocks, so links are counted and not emitted pair by pair.

Vectors with equal components are handled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankeval.functions.lineage import Scratch, checkpointed
from rankeval.llm.components import connected_components

# Neighbours kept while lists are refined, and random orders that fill them first; each round doubles the orders.
NEIGHBOURS = 10
ORDERS = 4
# Random projections whose signs make a vector's place in an order.
SIGNS = 12
# Vectors compared with each other at once.
BLOCK = 512
# Vectors of the audit, the share of their links to find, and the rounds allowed to get there.
AUDITED = 4000
RECALL = 0.995
ROUNDS = 9


def unit_vector(values) -> list[float] | None:
    """The vector scaled to length 1; None if it is NULL, empty, zero or not finite throughout."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    top = np.abs(vector).max()
    if not np.isfinite(top) or top == 0:
        return None
    vector /= top
    return (vector / np.sqrt(vector @ vector)).tolist()


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [unit_vector(v) for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "unit"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _order_keys(orders: range):
    """For each order the signs of random projections, then one more projection: near vectors sort near."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                units = _matrix(part.column(1))
                for order in orders:
                    shares = units @ np.random.default_rng((order, size)).normal(size=(SIGNS + 1, size)).T
                    keys = (order << 32 | size) << SIGNS | (shares[:, :SIGNS] > 0) @ (1 << np.arange(SIGNS))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys, pa.int64()), pa.array(shares[:, SIGNS])],
                                                     ["vec_id", "unit", "key", "place"])

    return run


def orders_needed(similarity: float) -> int:
    """Orders after which two vectors that just link have shared a key with probability ``RECALL``."""
    shared = (1 - acos(min(max(similarity, -1), 1)) / pi) ** SIGNS
    return ceil(log(1 - RECALL) / log(1 - shared)) if 0 < shared < 1 else 1


def best_pairs(ids: np.ndarray, units: np.ndarray, similarity: float, count: int) -> pd.DataFrame:
    """Each vector's ``count`` nearest others, and its first link so that groups stay connected."""
    near = units @ units.T
    np.fill_diagonal(near, -2)
    count = min(count, len(ids) - 1)
    if count < 1:
        return pd.DataFrame({"a": ids[:0], "b": ids[:0], "cosine": np.zeros(0)})
    best = np.argpartition(-near, count - 1, axis=1)[:, :count]
    first = np.argmax(near >= similarity, axis=1)
    rows = np.concatenate([np.repeat(np.arange(len(ids)), count), np.arange(len(ids))])
    columns = np.concatenate([best.ravel(), first])
    real = rows != columns
    rows, columns = rows[real], columns[real]
    return pd.DataFrame({"a": ids[rows], "b": ids[columns], "cosine": near[rows, columns]})


def _windows(similarity: float):
    """Compare neighbours in sorted order: blocks that overlap by half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(part: pa.Table) -> pa.RecordBatch:
            pairs = best_pairs(part["vec_id"].to_numpy(), _matrix(part["unit"].combine_chunks()), similarity, NEIGHBOURS)
            return pa.RecordBatch.from_pandas(pairs, preserve_index=False)

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            lengths = rest["key"].to_numpy() >> SIGNS
            while len(rest) > BLOCK or len(rest) and lengths[0] != lengths[-1]:
                size = min(BLOCK, int(np.searchsorted(lengths, lengths[0], "right")))
                yield found(rest.slice(0, size))
                step = size if size < BLOCK else BLOCK // 2
                rest, lengths = rest.slice(step), lengths[step:]
        if rest is not None and len(rest):
            yield found(rest)

    return run


def _compare_around(similarity: float):
    """Compare the vectors that share a neighbour, for all neighbours of one bin."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["middle", "vec_id"], kind="stable")
        ids, middles = group["vec_id"].to_numpy(), group["middle"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], middles[1:] != middles[:-1]]))
        units = group["unit"].to_numpy()
        out = []
        for begin, end in zip(starts, [*starts[1:], len(ids)]):
            for at in range(begin, end, BLOCK // 2):
                stop = min(end, at + BLOCK)
                out.append(best_pairs(ids[at:stop], np.stack(units[at:stop]), similarity, 3))
                if stop == end:
                    break
        return pd.concat(out).drop_duplicates(["a", "b"])

    return run


def _lists(pairs: DataFrame, similarity: float) -> DataFrame:
    """Each vector's nearest neighbours, and every link beyond them."""
    both = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return both.withColumn("rank", rank).filter((F.col("rank") <= NEIGHBOURS) | (F.col("cosine") >= similarity))


def _count_links(similarity: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["side"] <= 0], group[group["side"] >= 0]
        a, b = np.stack(left["unit"]), np.stack(right["unit"]) if len(right) else np.zeros((0, 1))
        if not len(right):
            return pd.DataFrame({"vec_id": [], "links": [], "others": []})
        linked = a @ b.T >= similarity
        own = int((left["side"] == 0).all())
        first = pd.DataFrame({"vec_id": left["vec_id"], "links": linked @ right["copies"].to_numpy() - own, "others": linked.sum(1) - own})
        if own:
            return first
        return pd.concat([first, pd.DataFrame({"vec_id": right["vec_id"], "links": left["copies"].to_numpy() @ linked, "others": linked.sum(0)})])

    return run


def _link_counts(scratch: Scratch, members: DataFrame, similarity: float) -> DataFrame:
    """Links of every vector inside its group, from blocks of the group compared pair by pair.

    ``links`` counts copies, the vector's own included; ``others`` counts different vectors once.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = scratch.keep(members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    tasks = placed.select("*", other).select(
        "component", "vec_id", "unit", "copies", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.signum(F.col("block") - F.col("other")).cast("int").alias("side"))
    return (tasks.groupBy("component", "i", "j").applyInPandas(_count_links(similarity), "vec_id long, links long, others long")
            .groupBy("vec_id").agg(F.sum("links").alias("links"), F.sum("others").alias("others")))


def _true_links(vectors: DataFrame, audited: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """How many different vectors each audited one links with, by brute force; those without links are left out."""
    by_length = {n: (g["vec_id"].to_numpy(), np.stack(g["unit"])) for n, g in audited.groupby(audited["unit"].map(len))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(ids), np.int64) for size, (ids, _) in by_length.items()}
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for size, (ids, units) in by_length.items():
                at = np.flatnonzero(lengths == size)
                for begin in range(0, len(at), BLOCK):
                    part = batch.take(pa.array(at[begin : begin + BLOCK]))
                    linked = units @ _matrix(part.column(1)).T >= similarity
                    totals[size] += (linked & (ids[:, None] != part.column(0).to_numpy())).sum(1)
        for size, (ids, _) in by_length.items():
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(totals[size])], ["vec_id", "links"])

    found = vectors.select("vec_id", "unit").mapInArrow(run, "vec_id long, links long")
    return found.groupBy("vec_id").agg(F.sum("links").alias("true_links")).filter("true_links > 0").toPandas()


def found_share(truth: pd.DataFrame, found: pd.DataFrame) -> float:
    """Share of its true links that a vector with links has on average; copies of a vector do not count."""
    have = truth["vec_id"].map(found.set_index("vec_id")["others"]).fillna(0)
    return float((have / truth["true_links"]).mean()) if len(truth) else 1.0


def embedding_links(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding).

    Two vectors of one length link when their cosine in double precision is at least ``similarity``.
    ``component_id`` is the smallest vec_id reachable by links; its vector is ``kept``.  A vector that is NULL,
    empty or zero, or holds NULL or a non-finite value, links with nothing.  Raises RuntimeError if the
    audit still misses links after the last round.
    """
    with Scratch(vectors.sparkSession) as scratch:
        rows = scratch.keep(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
                            .mapInArrow(_units, "vec_id long, unit array<double>"))
        usable = rows.filter("unit IS NOT NULL AND vec_id IS NOT NULL")
        single = scratch.keep(usable.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                              .select("vec_id", "unit", "copies"))
        audited = single.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).toPandas()
        truth = _true_links(single, audited, similarity) if len(audited) else pd.DataFrame({"vec_id": [], "true_links": []})
        # Fewer audited links than this cannot show the recall, so the orders have to ensure it.
        enough = len(truth) * (1 - RECALL) >= 1 or len(audited) < AUDITED
        bins = 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lists, orders = None, 0
        for turn in range(ROUNDS):
            fresh = range(orders, max(ORDERS, 2 * orders))
            orders = fresh.stop
            keyed = single.select("vec_id", "unit").mapInArrow(_order_keys(fresh), "vec_id long, unit array<double>, key long, place double")
            pairs = (keyed.repartitionByRange("key", "place").sortWithinPartitions("key", "place")
                     .mapInArrow(_windows(similarity), "a long, b long, cosine double"))
            if turn:
                kept = lists.filter(F.col("rank") <= NEIGHBOURS)
                around = kept.select(F.col("b").alias("middle"), F.col("a").alias("vec_id")).unionByName(
                    kept.select(F.col("a").alias("middle"), F.col("b").alias("vec_id"))).distinct()
                better = (around.join(single.select("vec_id", "unit"), "vec_id").withColumn("bin", F.pmod(F.xxhash64("middle"), F.lit(bins)))
                          .groupBy("bin").applyInPandas(_compare_around(similarity), "a long, b long, cosine double"))
                pairs = pairs.unionByName(lists.drop("rank")).unionByName(better)
            lists = scratch.keep(_lists(pairs, similarity))
            if not turn or not enough and orders < orders_needed(similarity):
                continue
            links = lists.filter(F.col("cosine") >= similarity).select("a", "b")
            groups = connected_components(scratch, links)
            members = scratch.keep(single.join(groups.withColumnRenamed("node", "vec_id"), "vec_id"))
            counts = scratch.keep(_link_counts(scratch, members, similarity))
            if not len(truth):
                break
            recall = found_share(truth, counts.join(F.broadcast(
                vectors.sparkSession.createDataFrame(truth[["vec_id"]], "vec_id long")), "vec_id").toPandas())
            if recall >= RECALL:
                break
        else:
            raise RuntimeError(f"found {recall:.4f} of the audited links after {orders} orders, {RECALL} are required")
        result = scratch.keep(single.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                              .select("unit", F.greatest(F.coalesce("links", F.lit(0)), F.col("copies") - 1).alias("n_links"),
                                      F.coalesce("component", "vec_id").alias("component_id")))
        joined = rows.join(result, "unit", "left")
        component = F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("component_id")), "vec_id")
        return checkpointed(joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
                            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
