"""Counting and top-k helpers shared by the log and word reports.

A global top-k is ``groupBy(key).count()`` followed by ``orderBy`` next to
``limit``, which Spark executes as ``TakeOrderedAndProject``: every task keeps
a bounded heap of ``n`` rows and only those reach the final merge. Counting
is partial (map-side) first, so a key holding a third of all rows is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_order(key: str, ascending: bool) -> Column:
    return F.asc(key) if ascending else F.desc(key)


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key combination, as ``keys..., count bigint``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_counts(counts: DataFrame, key: str, n: int, key_ascending: bool = True, count_col: str = "count") -> DataFrame:
    """The ``n`` rows with the highest count; ties by key (ascending by default)."""
    return counts.orderBy(F.desc(count_col), _key_order(key, key_ascending)).limit(n)


def top_k(df: DataFrame, key: str, n: int, key_ascending: bool = True) -> DataFrame:
    """Most frequent values of ``key``: ``key, count`` ordered by count, then key."""
    return rank_counts(count_by(df, key), key, n, key_ascending)


def bottom_k(df: DataFrame, key: str, n: int) -> DataFrame:
    """Least frequent values of ``key`` among those present; ties by ascending key."""
    return count_by(df, key).orderBy(F.asc("count"), F.asc(key)).limit(n)


def top_k_per_group(
    counts: DataFrame, group: str, key: str, n: int, key_ascending: bool = True, count_col: str = "count"
) -> DataFrame:
    """The ``n`` highest-count rows of each group, ties by key.

    A ``row_number`` filter lets Spark insert ``WindowGroupLimit`` before the
    shuffle, so at most ``n`` rows per group leave each task even when one
    group holds most of the data.
    """
    w = Window.partitionBy(group).orderBy(F.desc(count_col), _key_order(key, key_ascending))
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
