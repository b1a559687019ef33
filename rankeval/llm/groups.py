"""Joins of rows with the group they belong to, where one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is large when it holds more than one in so many rows, so there are never more large groups than this.
LARGE_ONE_IN = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` inner-joined to ``groups`` (one row per ``key``, with its number of rows in ``size``).

    Rows of large groups meet their group through a broadcast and stay where they
    are; at most ``LARGE_ONE_IN`` groups can be large.  The others are shuffled by key, so
    no task gets more than its share of rows.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.filter(F.col(size) * LARGE_ONE_IN > total))
    others = rows.join(large.select(key), key, "left_anti").join(groups.filter(F.col(size) * LARGE_ONE_IN <= total), key)
    return rows.join(large, key).unionByName(others)
