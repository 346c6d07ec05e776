"""Gapless row numbers inside groups of any size, and over whole tables in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglex.workspace import fresh_path

SLICES = 4096


def number_within(df: DataFrame, group: str, key: Column, name: str, slices: int = SLICES) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps over the rows of each ``group``.

    A plain window over the group would sort all of it in one task. Rows are
    cut into ``slices`` by the hash of ``key`` instead: one small aggregate
    gives every slice the rows before it, and a window numbers the rows
    inside it. The broadcast table holds at most groups times ``slices`` rows,
    so ``group`` must have few values (shards, length buckets). ``key``
    should be unique; rows that share it stay in one slice and are numbered
    in any order.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(group, "_slice")
        .count()
        .select(
            F.col(group).alias("_group"),
            F.col("_slice").alias("_at"),
            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
        )
    )
    inside = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(key)) - 1
    return (
        sliced.withColumn("_inside", inside)
        .join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_slice", "_inside", "_group", "_at", "_before")
    )


def numbered_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name``, a number of its own for every row, for tables whose ids can be missing or repeat.

    The rows are stored, so that a lost task can't number them anew.
    """
    path = fresh_path(df.sparkSession, "numbered-rows")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_in_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps over all rows in the given order.

    Spark's range-partitioned sort puts the rows in order. They are stored with
    row ids that rise with it, so one count per partition turns ids into
    numbers. That table has one row per partition and is broadcast.
    """
    path = fresh_path(df.sparkSession, "in-order")
    df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_id", 33))
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.col("_part").alias("_of"))
        .count()
        .select("_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    inside = F.col("_id") - F.shiftleft("_part", 33)
    return (
        rows.join(F.broadcast(starts), F.col("_part") == F.col("_of"))
        .withColumn(name, F.col("_before") + inside)
        .drop("_id", "_part", "_of", "_before")
    )
