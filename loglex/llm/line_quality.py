"""Quality rules on whole texts, and lines that too many documents of a host share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.workspace import fresh_path

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def text_measures(df: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """Word and repetition counts of every text beside the columns ``keep``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words inside runs of five that occur
    twice or more in the text. Null counts as empty: all 0.
    """
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(NOT_SPACE))
    run = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]),
    )
    # runs that repeat lie side by side once sorted; texts without any skip the sort
    placed = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda i: F.get("_sorted", i)["h"]
    repeated = F.filter(
        "_sorted",
        lambda x, i: F.coalesce((i > 0) & (same(F.greatest(i - 1, F.lit(0))) == x["h"]), F.lit(False))
        | F.coalesce(same(i + 1) == x["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.array_sort(F.transform("_repeated", lambda x: x["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(i - acc["last"], F.lit(WINDOW))).alias("n")),
        lambda acc: acc["n"],
    )
    return (
        df.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .withColumn("_words", _words(F.col("_text")))
        .withColumn("_lines", lines)
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_runs", F.when(F.size("_words") > WINDOW, run))
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
        .withColumn("_repeated", repeated)
        .select(
            *keep,
            F.size("_words").cast("bigint").alias("n_words"),
            F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
            F.char_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        )
    )


def _line_hashes(df: DataFrame, key: str, host: str, text: str) -> DataFrame:
    """One row per line with a word: the hash of its normal form and its number of words."""
    normal = F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " "))
    line = lambda value: F.struct(F.xxhash64(F.trim(value)).alias("hash"), F.size(_words(value)).alias("words"))
    lines = F.filter(F.transform(F.split(normal, "\n"), line), lambda x: x["words"] > 0)
    return df.select(
        F.col(key), F.col(host).alias("_host"), F.xxhash64(text).alias("_copy"), F.explode(lines).alias("_line")
    ).select(key, "_host", "_copy", "_line.hash", "_line.words")


def frequent_lines(
    df: DataFrame, key: str, host: str, text: str, max_share: float = 0.01, min_documents: int = 10
) -> DataFrame:
    """Lines (``_host``, ``hash``) found in over ``max_share`` of a host's documents, and over ``min_documents``.

    Lines are compared in lower case with single spaces. Exact copies of a
    document count once, among those with the line and among all of the host,
    so copying a document neither makes its lines boilerplate nor hides those
    of others. A null host is a host of its own.
    """
    texts = df.select(F.col(host).alias("_of"), F.xxhash64(text).alias("_copy")).distinct()
    documents = texts.groupBy("_of").agg(F.count(F.lit(1)).alias("_documents"))
    lines = _line_hashes(df, key, host, text).groupBy("_host", "hash").agg(F.countDistinct("_copy").alias("n"))
    return (
        lines.where(F.col("n") > min_documents)
        .join(documents, F.col("_host").eqNullSafe(F.col("_of")))
        .where(F.col("n") > max_share * F.col("_documents"))
        .select("_host", "hash")
    )


def judge_lines(
    df: DataFrame,
    key: str,
    host: str,
    text: str,
    max_share: float = 0.01,
    min_documents: int = 10,
    min_words: int = 10,
    min_left: float = 0.2,
) -> DataFrame:
    """Documents with frequent lines: ``removed_words``, ``left_words`` and whether they are ``depleted``.

    A document is depleted when removing its frequent lines leaves fewer than
    ``min_words`` words or less than ``min_left`` of them. Documents without
    a frequent line get no row. A document is known by ``key``, ``host`` and
    ``text_hash``, the XXH64 hash of its text: rows that repeat it share one
    verdict, and different texts under one key or without any get their own.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "frequent-lines")
    frequent_lines(df, key, host, text, max_share, min_documents).write.parquet(path)
    # read back, so that Spark knows the size and broadcasts the list only if it is small
    frequent = spark.read.parquet(path).select(F.col("_host").alias("_of"), F.col("hash").alias("_hash"))
    hits = _line_hashes(df, key, host, text).join(
        frequent, F.col("_host").eqNullSafe(F.col("_of")) & (F.col("hash") == F.col("_hash"))
    )
    removed = hits.groupBy(F.col(key).alias("_key"), "_host", "_copy").agg(F.sum("words").alias("_removed"))
    total = df.groupBy(key, host, F.xxhash64(text).alias("text_hash")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.size(_words(F.col(text)))).alias("_words")
    )
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in ((key, "_key"), (host, "_host"), ("text_hash", "_copy"))]
    left = F.col("_words") - F.col("removed_words")
    return (
        total.join(removed, same)
        # every repeated row brought the same lines
        .withColumn("removed_words", (F.col("_removed") / F.col("_rows")).cast("bigint"))
        .select(
            key,
            host,
            "text_hash",
            "removed_words",
            left.alias("left_words"),
            ((left < min_words) | (left < min_left * F.col("_words"))).alias("depleted"),
        )
    )
