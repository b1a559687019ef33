"""Ordering operators: re-ranking, renumbering, top-k, canonical order.

A result list is all rows of one (system_name, query_id).  Lists cut to a depth
are ranked by one window per list; full rankings are numbered over range
partitions, so a list of any length spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankeval.functions.lineage import checkpointed

LIST_KEY = ["system_name", "query_id"]
RANKED_COLUMNS = ["system_name", "query_id", "doc_id", "rank", "score"]
RUN_FIELDS = ["system_name", "query_id", "doc_id", "rank", "score"]


def drop_invalid_rows(runs: DataFrame) -> DataFrame:
    """Rows where system, topic, document, rank and score are all present."""
    cond = None
    for c in RUN_FIELDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return runs.filter(cond)


def score_order() -> Window:
    """Score descending, then doc_id ascending in binary order, per list."""
    return Window.partitionBy(*LIST_KEY).orderBy(F.col("score").desc(), F.col("doc_id").asc())


def number_rows(df: DataFrame, keys: list[str], order: list, name: str = "rank",
                only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its group, for groups of any size.

    Rows are range-partitioned and sorted on (keys, order), so one group may
    span several partitions.  A row number fixed before the shuffle comes last in the order, so
    even identical rows spread.  Within a partition rows get consecutive ids in
    sorted order; a row's position is its id minus the group's first id in
    that partition, plus the rows of the same group in earlier partitions.
    The rows are written before they are partitioned, since finding the ranges reads them as well. The numbered
    rows are written once so that the ids and the offsets computed from them come from the same
    evaluation.  ``only`` picks the rows whose positions are wanted; all rows still count in them.
    """
    columns = df.columns
    if not keys:
        df, keys = df.withColumn("_all", F.lit(0)), ["_all"]
    sort_cols = [F.col(k) for k in keys] + order + [F.col("_row")]
    rows = checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))
    numbered = checkpointed(
        rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).drop("_row")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    segments = numbered.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A written table has a known size, so Spark joins it without a shuffle of the rows where it is small.
    segments = checkpointed(segments.select(
        *keys, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    ))
    place = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    wanted = numbered if only is None else only(numbered)
    return wanted.join(segments, [*keys, "_part"]).select(*columns, place.alias(name))


def rerank_by_score(runs: DataFrame, max_rank: int | None = None,
                    only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Number each list 1..n by descending score, discarding submitted ranks.

    With ``max_rank`` only the first ``max_rank`` positions are kept; the
    filter on ``row_number`` lets Spark cut each list to that depth in every
    map task before the shuffle (a window group limit), so even a very long
    list moves at most ``max_rank`` rows per map task.  Without ``max_rank``
    lists are numbered in full (see :func:`number_rows`, also for ``only``).
    """
    base = runs.select("system_name", "query_id", "doc_id", "score")
    if max_rank is not None:
        return _window_top_k(base, max_rank)
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    return number_rows(base, LIST_KEY, order, "rank", only).select(*RANKED_COLUMNS)


def _window_top_k(base: DataFrame, k: int) -> DataFrame:
    ranked = base.select(
        "system_name", "query_id", "doc_id",
        F.row_number().over(score_order()).cast("bigint").alias("rank"),
        "score",
    )
    return ranked.filter(F.col("rank") <= k)


def renumber_ranks(runs: DataFrame) -> DataFrame:
    """Keep the submitted order (rank, doc_id, score desc) but number 1..n."""
    out = number_rows(runs.select(*RUN_FIELDS).withColumnRenamed("rank", "submitted"), LIST_KEY,
                      [F.col("submitted").asc(), F.col("doc_id").asc(), F.col("score").desc()], "rank")
    return out.select(*RANKED_COLUMNS)


def sort_runs(ranked: DataFrame) -> DataFrame:
    """Attach ``seq``, the 1-based position in canonical order.

    The order is system_name, query_id, score descending, doc_id.  The rows
    are range-partitioned on that order, so the sort spreads over many tasks,
    and positions are numbered across partitions (see ``number_rows``); no
    step gathers the table into one task.
    """
    # Rows equal in all four keys are repeats; ordering them by rank pairs seq
    # with rank the same way on every run.
    order = [F.col("system_name").asc(), F.col("query_id").asc(), F.col("score").desc(), F.col("doc_id").asc(),
             F.col("rank").asc()]
    return number_rows(ranked.select(*RANKED_COLUMNS), [], order, "seq").select("seq", *RANKED_COLUMNS)


def leaderboard(system_scores: DataFrame, limit: int | None = None) -> DataFrame:
    """Systems by descending value, then name; ``place`` is 1-based.

    The input holds one row per system, so the ordering window runs over a
    table whose size is the number of systems.
    """
    w = Window.orderBy(F.col("value").desc(), F.col("system_name").asc())
    board = system_scores.select(
        F.row_number().over(w).cast("bigint").alias("place"), "system_name", "value"
    )
    if limit is not None:
        board = board.filter(F.col("place") <= limit)
    return board


def topic_preview(judged: DataFrame, topic: str = "401", n: int = 10) -> DataFrame:
    """First ``n`` judged rows of ``topic`` by system name, then rank."""
    return (
        judged.filter(F.col("query_id") == topic)
        .orderBy(F.col("system_name").asc(), F.col("rank").asc(), F.col("doc_id").asc())
        .limit(n)
    )


def sample_rows(df: DataFrame, keys: list[str], n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` rows, independent of partitioning.

    Rows are ordered by a seeded hash of their key and the first ``n`` kept,
    which Spark runs as a per-partition top-n followed by a merge.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.orderBy(h, *keys).limit(n)
