"""Batch readers and writers for text, gzip logs, CSV exports, Parquet and counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.functions.numeric import to_long
from loglex.functions.text import strip_control_space, strip_unicode_space
from loglex.workspace import fresh_path


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_text(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Lines of text files or folders as ``value string``, split across tasks by Spark."""
    return spark.read.text(_paths(paths))


def read_gzip_logs(spark: SparkSession, folder: str, glob: str = "*.gz") -> DataFrame:
    """All matching gzip log files of a folder: ``log_file, line_no, value``.

    ``log_file`` is the file's name, or the value of a ``log_file=...``
    subfolder that holds it. ``line_no`` counts the file's lines from 1,
    empty ones included; a line ends at LF, CR or CRLF. A gzip file can't be
    split, so one task reads all of it and row ids rise in file order. The
    lines are stored with these ids, so each file is unpacked once; the first
    id of each file, a table of one row per file, turns them into line
    numbers. Many moderate files spread best.
    """
    lines = spark.read.option("pathGlobFilter", glob).text(folder)
    if "log_file" not in lines.columns:
        lines = lines.withColumn("log_file", F.element_at(F.split(F.input_file_name(), "/"), -1))
    numbered, starts = fresh_path(spark, "unpacked-lines"), fresh_path(spark, "first-lines")
    lines.select(F.col("log_file").cast("string"), "value", F.monotonically_increasing_id().alias("_row")).write.parquet(numbered)
    lines = spark.read.parquet(numbered)
    lines.groupBy("log_file").agg(F.min("_row").alias("_first")).write.parquet(starts)
    # read back, so that Spark knows its size and the lines stay where they are
    firsts = spark.read.parquet(starts)
    return lines.join(firsts, "log_file").select("log_file", (F.col("_row") - F.col("_first") + 1).alias("line_no"), "value")


def write_gzip_logs(lines: DataFrame, folder: str) -> None:
    """Write ``log_file, line_no, value`` as one gzip text file per log, in line order.

    Each file lies in a subfolder ``log_file=<name>`` of the new ``folder``;
    a null line becomes an empty one.
    """
    ordered = lines.repartition("log_file").sortWithinPartitions("log_file", "line_no")
    text = ordered.select("log_file", F.coalesce("value", F.lit("")).alias("value"))
    text.write.partitionBy("log_file").option("compression", "gzip").text(folder)


def write_log_csv(logs: DataFrame, path: str) -> None:
    """Export rows as CSV with a header to a new folder; quotes inside fields are doubled."""
    logs.write.option("header", True).option("escape", '"').csv(path)


def read_log_csv(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """A request export in CSV with a header; every column stays a string."""
    return spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(_paths(path))


def read_parquet(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """A Parquet table (filters and column selection push down to the scan)."""
    return spark.read.parquet(*_paths(path))


def read_ingested(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """The ingested log table(s): host, date_time, method, endpoint, protocol, response_code."""
    return read_parquet(spark, path)


def stop_word_table(lines: DataFrame, profile: str = "raw", col: str = "value") -> DataFrame:
    """Normalise one-word-per-line stop-word text into distinct ``word`` rows.

    ``raw`` trims characters up to U+0020 and lower-cases; ``clean`` strips
    Unicode white space and keeps case, so an entry must equal a token
    exactly. Blank entries are dropped.
    """
    if profile == "raw":
        word = F.lower(strip_control_space(col))
    elif profile == "clean":
        word = strip_unicode_space(col)
    else:
        raise ValueError(f"unknown stop-word profile {profile!r}")
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()


def read_stop_words(spark: SparkSession, paths: str | Iterable[str], profile: str = "raw") -> DataFrame:
    """Read a stop-word file (one per line) into distinct ``word`` rows."""
    return stop_word_table(read_text(spark, paths), profile)


def parse_word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Parse stored ``word<TAB>count`` lines into ``word string, count bigint``.

    The word is the text before the first TAB (the whole line without one);
    the count is the second field when it is an optional minus and digits
    within 64 bits, else null. Empty lines give no row. Other columns of
    ``lines`` are kept.
    """
    v = F.col(col)
    others = [c for c in lines.columns if c != col]
    return lines.where(v != "").select(
        *others,
        F.substring_index(v, "\t", 1).alias("word"),
        to_long(F.get(F.split(v, "\t"), 1)).alias("count"),
    )


def read_word_counts(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read stored ``word<TAB>count`` text output into ``word, count`` rows."""
    return parse_word_counts(read_text(spark, paths))


def format_word_counts(counts: DataFrame) -> DataFrame:
    """``word, count`` rows as ``word<TAB>count`` text lines, no quoting or escaping."""
    return counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines to a new folder ``path``.

    The write fails if ``path`` already exists: output of an earlier run is
    never deleted. Give each run its own path (for example
    :func:`loglex.workspace.fresh_path`) and read the newest one.
    """
    format_word_counts(counts).write.mode("errorifexists").text(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned Parquet table without rewriting it."""
    df.write.mode("append").parquet(path)
