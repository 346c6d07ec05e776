"""Arrival order of log lines: how many lines arrive later than lines before them.

A line is late when its request time is earlier than the latest request
time of any earlier line of the same file (file order is ``line_no``). Its
lag is that latest earlier time minus its own. The profile per file tells
how far back a stream watermark must reach to keep the late lines.

The running maximum runs in two levels, so a file holding a large share of
all lines is never one task. Lines fall into blocks of ``block_lines``
consecutive line numbers. A per-block maximum (one row per block) gives
each block the latest time of all earlier blocks through a window over the
small block table. A running maximum inside each block, whose size is
bounded, finishes the job. The lines are shuffled once, on (file, block),
which serves both the in-block window and the join with the block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.functions.numeric import ratio

BLOCK_LINES = 1 << 16


def late_line_profile(
    timed: DataFrame,
    file_col: str = "log_file",
    line_col: str = "line_no",
    time_col: str = "time",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Per file: lines with a readable time, late lines, their share and lag.

    ``timed`` holds one row per line with its file, line number and request
    time. Lines without a file, line number or time have no place in a
    file's time order and are left out. Lines sharing a line number are
    ordered by time. Output, sorted by file: ``log_file, timed_lines,
    late_lines, late_share, max_lag_seconds, mean_lag_seconds``; the lag
    columns are null for a file without late lines.
    """
    lines = (
        timed.where(F.col(file_col).isNotNull() & F.col(line_col).isNotNull() & F.col(time_col).isNotNull())
        .select(
            F.col(file_col).alias("log_file"),
            F.col(line_col).alias("line_no"),
            F.col(time_col).alias("time"),
            F.floor(F.col(line_col) / F.lit(block_lines)).alias("block"),
        )
    )
    earlier_blocks = Window.partitionBy("log_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_prior = (
        lines.groupBy("log_file", "block")
        .agg(F.max("time").alias("block_max"))
        .select("log_file", "block", F.max("block_max").over(earlier_blocks).alias("block_prior"))
    )
    earlier_in_block = (
        Window.partitionBy("log_file", "block").orderBy("line_no", "time").rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged = (
        lines.join(block_prior, ["log_file", "block"])
        .select(
            "log_file",
            "time",
            F.greatest(F.col("block_prior"), F.max("time").over(earlier_in_block)).alias("prior"),
        )
        .select(
            "log_file",
            F.when(F.col("time") < F.col("prior"), F.timestamp_diff("SECOND", "time", "prior")).alias("lag"),
        )
    )
    return (
        lagged.groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("timed_lines"),
            F.count("lag").alias("late_lines"),
            F.max("lag").alias("max_lag_seconds"),
            F.avg("lag").alias("mean_lag_seconds"),
        )
        .select(
            "log_file",
            "timed_lines",
            "late_lines",
            ratio("late_lines", "timed_lines").alias("late_share"),
            "max_lag_seconds",
            "mean_lag_seconds",
        )
        .orderBy("log_file")
    )
