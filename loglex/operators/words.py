"""Word-frequency jobs over a text collection: tokenising, stop words, counts and top-N.

Two tokenizer profiles exist (see :mod:`loglex.functions.text`): ``clean``
folds case, deletes ASCII punctuation and splits on Unicode white space;
``raw`` folds case and splits on ASCII white space, keeping punctuation.
Stop lists come in two matching forms (:func:`loglex.sources.files.stop_word_table`).

Counting is a ``groupBy(word)`` with map-side partial aggregation, so the
head of a Zipf vocabulary (``the`` may be a third of all tokens) collapses to
one row per task before the shuffle. Stop words are removed by an anti join
against the stop table; Spark broadcasts it only when its measured size is
below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.functions.text import split_tokens
from loglex.operators.ranking import count_by, rank_counts, top_k_per_group

LINE_KEYS = ("file_name", "line_no")
COMMON_WORD = 5_000


def tokenize(
    lines: DataFrame, profile: str, col: str = "value", keys: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """One row per token occurrence: ``keys..., token_no int, token``.

    ``token_no`` is the 1-based position among the line's non-empty tokens;
    lines without tokens give no rows.
    """
    tokens = F.filter(split_tokens(col, profile), lambda t: t != "")
    return lines.select(*keys, F.posexplode(tokens).alias("token_no", "token")).withColumn(
        "token_no", (F.col("token_no") + 1).cast("int")
    )


def words(lines: DataFrame, profile: str, col: str = "value", min_length: int = 1) -> DataFrame:
    """The token stream as ``word`` rows, without positions (the counting input).

    Tokens shorter than ``min_length`` code points are dropped right after
    the split, before anything is shuffled.
    """
    w = lines.select(F.explode(split_tokens(col, profile)).alias("word")).where(F.col("word") != "")
    if min_length > 1:
        w = w.where(F.char_length("word") >= min_length)
    return w


def long_tokens(tokens: DataFrame, min_length: int = 7, col: str = "token") -> DataFrame:
    """Tokens of at least ``min_length`` code points; punctuation counts."""
    return tokens.where(F.char_length(col) >= min_length)


def remove_stop_words(tokens: DataFrame, stop: DataFrame, col: str = "token") -> DataFrame:
    """Drop every token equal to a stop word (an anti join, not a set difference)."""
    return tokens.join(stop.withColumnRenamed("word", col), col, "left_anti").select(*tokens.columns)


def word_counts(
    lines: DataFrame, stop: DataFrame | None, profile: str, col: str = "value", min_length: int = 1
) -> DataFrame:
    """Full frequency table ``word, count`` of the lines under a tokenizer profile."""
    w = words(lines, profile, col, min_length)
    if stop is not None:
        w = remove_stop_words(w, stop, "word")
    return count_by(w, "word")


def merge_word_counts(*counts: DataFrame) -> DataFrame:
    """Sum partial ``word, count`` tables by word; rows with a null count are ignored.

    A word whose sum leaves 64 bits gets a null count; the other words are unaffected.
    """
    union = counts[0].select("word", "count")
    for c in counts[1:]:
        union = union.unionByName(c.select("word", "count"))
    return union.where(F.col("count").isNotNull()).groupBy("word").agg(F.try_sum("count").alias("count"))


def top_words(lines: DataFrame, stop: DataFrame, n: int = 10, col: str = "value") -> DataFrame:
    """The ``n`` most frequent clean words; ties by ascending word."""
    return rank_counts(word_counts(lines, stop, "clean", col), "word", n)


def top_long_words(
    lines: DataFrame, stop: DataFrame, n: int = 100, min_length: int = 7, col: str = "value"
) -> DataFrame:
    """The ``n`` most frequent raw words of at least ``min_length``; at equal count the later word wins."""
    return rank_counts(word_counts(lines, stop, "raw", col, min_length), "word", n, key_ascending=False)


def top_words_overall(lines: DataFrame, stop: DataFrame, n: int = 100, col: str = "value") -> DataFrame:
    """:func:`top_long_words` without a length filter."""
    return top_long_words(lines, stop, n, 1, col)


def top_long_words_alphabetical(
    lines: DataFrame, stop: DataFrame, n: int = 100, min_length: int = 7, col: str = "value"
) -> DataFrame:
    """The ``n`` most frequent raw long words; at equal count the earlier word wins."""
    return rank_counts(word_counts(lines, stop, "raw", col, min_length), "word", n, key_ascending=True)


def top_words_per_group(
    lines: DataFrame, stop: DataFrame, by: str, n: int = 100, min_length: int = 7, col: str = "value"
) -> DataFrame:
    """Per value of ``by`` (a file, a shard), its ``n`` most frequent raw long words.

    Counts are per ``(by, word)``; ranking within a group keeps at most ``n``
    rows per group and task before the shuffle to the groups.
    """
    w = lines.select(by, F.explode(split_tokens(col, "raw")).alias("word")).where(F.col("word") != "")
    if min_length > 1:
        w = w.where(F.char_length("word") >= min_length)
    counts = count_by(remove_stop_words(w, stop, "word"), by, "word")
    return top_k_per_group(counts, by, "word", n, key_ascending=False)


def top_words_from_counts(counts: DataFrame, n: int = 100) -> DataFrame:
    """Rank a (stored and read back) count table: merge by word, then the top-N order of :func:`top_long_words`."""
    return rank_counts(merge_word_counts(counts), "word", n, key_ascending=False)


def top_phrases(lines: DataFrame, stop: DataFrame, n: int = 100, col: str = "value") -> DataFrame:
    """The ``n`` most frequent pairs of neighbouring clean words, ``first_word, second_word, count``.

    Words are neighbours before stop words go, and neither may be one. Ties
    are ordered by the words.
    """
    tokens = F.filter(split_tokens(col, "clean"), lambda t: t != "")
    pair = lambda word, i: F.struct(word.alias("first_word"), F.get("_words", i + 1).alias("second_word"))
    pairs = lines.select(tokens.alias("_words")).select(F.explode(F.transform("_words", pair)).alias("p"))
    rows = pairs.select("p.*").where(F.col("second_word").isNotNull())
    for word in ("first_word", "second_word"):
        rows = remove_stop_words(rows, stop, word)
    counts = rows.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), "first_word", "second_word").limit(n)


def repeated_keys(docs: DataFrame, key: str | list[str] = "doc_id") -> DataFrame:
    """Values of ``key``, one column or several, null included, that more than one row has."""
    return docs.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select(key)


def _row_word_counts(docs: DataFrame, key: str, col: str) -> DataFrame:
    """``key, word, count`` of the clean words of each row by itself, without a shuffle.

    Sorting a row's words puts equal ones side by side; a count is the way from one start to the next.
    """
    words = F.sort_array(F.filter(split_tokens(col, "clean"), lambda t: t != ""))
    start = lambda word, i: F.when(~word.eqNullSafe(F.get("_words", i - 1)), i)
    run = lambda i, k: F.struct(
        F.get("_words", i).alias("word"),
        (F.coalesce(F.get("_starts", k + 1), F.size("_words")) - i).cast("bigint").alias("count"),
    )
    starts = docs.select(key, words.alias("_words")).withColumn(
        "_starts", F.filter(F.transform("_words", start), lambda i: i.isNotNull())
    )
    return starts.select(key, F.explode(F.transform("_starts", run)).alias("_run")).select(key, "_run.*")


def document_word_counts(
    docs: DataFrame, stop: DataFrame, repeated: DataFrame, key: str = "doc_id", col: str = "text"
) -> DataFrame:
    """``key, word, count``: how often each document holds each clean word, stop words left out.

    ``repeated`` is a stored :func:`repeated_keys` table. Rows that share a key
    are one document, and only their counts are shuffled to be added up.
    """
    again = F.col(key).eqNullSafe(F.col("_again"))
    several = repeated.select(F.col(key).alias("_again"))
    once = _row_word_counts(docs.join(several, again, "left_anti"), key, col)
    parts = remove_stop_words(_row_word_counts(docs.join(several, again, "left_semi"), key, col), stop, "word")
    return remove_stop_words(once, stop, "word").unionByName(
        parts.groupBy(key, "word").agg(F.sum("count").alias("count"))
    )


def document_frequencies(counts: DataFrame) -> DataFrame:
    """``word, documents``: how many documents of a :func:`document_word_counts` table hold each word."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))


def drop_outranked(scored: DataFrame, n: int, key: str) -> DataFrame:
    """``scored`` without rows whose ``score`` is below that of ``n`` others with their ``key`` in one Arrow batch.

    None of these can be among the ``n`` best. Where the rows of a key stand
    together, few others are left, and a task holds one batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            group = batch.column(key).dictionary_encode(null_encoding="encode").indices.to_numpy()
            score = batch.column("score").to_numpy()
            stop = np.cumsum(np.bincount(group))
            start = np.append(0, stop[:-1])
            nth_best = score[np.lexsort((-score, group))][np.minimum(start + n, stop) - 1]
            yield batch.filter(pa.array(score >= nth_best[group]))

    return scored.mapInArrow(run, scored.schema)


def distinctive_words(counts: DataFrame, frequencies: DataFrame, n: int = 10, key: str = "doc_id") -> DataFrame:
    """The ``n`` words that set each document apart: ``key, word, count, documents, score``.

    ``counts`` is a stored :func:`document_word_counts` table, ``frequencies``
    its stored :func:`document_frequencies`. The score is count times the
    logarithm of all documents with a word over those with this one (TF-IDF);
    ties go to the smaller word.

    Most rows hold a common word, one that at least one document in
    ``COMMON_WORD`` has. There are at most ``COMMON_WORD`` times as many of these
    as a document has words on average, so their frequencies are broadcast and
    the rows stay where they are. Only rows with a rarer word are shuffled by
    it. Of each document and task, the ``n`` best words go on from there.
    Ranking sorts all rows of a task, so most rows with a common word, which
    stand document by document, are dropped before.
    """
    documents = max(counts.select(key).distinct().count(), 1)
    common = F.col("documents") * COMMON_WORD >= documents
    often = F.broadcast(frequencies.where(common))
    rare = counts.join(often, "word", "left_anti").join(frequencies.where(~common), "word")
    score = F.col("count") * F.ln(F.lit(float(documents)) / F.col("documents"))
    best_common = drop_outranked(counts.join(often, "word").withColumn("score", score), n, key)
    scored = best_common.unionByName(rare.withColumn("score", score))
    best = Window.partitionBy(key).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= n)
    return ranked.select(key, "word", "count", "documents", "score")


def _line_positions(lines: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """``word, keys..., positions`` of the clean words of each line by itself, without a shuffle.

    Sorting a line's words with their numbers puts equal ones side by side; they last from one start to the next.
    """
    number = lambda t, i: F.struct(t.alias("word"), (i + 1).cast("int").alias("token_no"))
    tokens = F.transform(F.filter(split_tokens(col, "clean"), lambda t: t != ""), number)
    start = lambda t, i: F.when(~t["word"].eqNullSafe(F.get("_tokens", i - 1)["word"]), i)
    run = lambda i, k: F.struct(
        F.get("_tokens", i)["word"].alias("word"),
        F.slice("_tokens", i + 1, F.coalesce(F.get("_starts", k + 1), F.size("_tokens")) - i)["token_no"].alias("positions"),
    )
    starts = lines.select(*keys, F.sort_array(tokens).alias("_tokens")).withColumn(
        "_starts", F.filter(F.transform("_tokens", start), lambda i: i.isNotNull())
    )
    runs = starts.select(*keys, F.explode(F.transform("_starts", run)).alias("_run"))
    return runs.select("_run.word", *keys, "_run.positions")


def word_index(
    lines: DataFrame, stop: DataFrame, repeated: DataFrame, col: str = "value", keys: Sequence[str] = LINE_KEYS
) -> DataFrame:
    """Where every clean word stands: ``word``, the line's ``keys`` and ``positions``, its token numbers in that line.

    Tokens are numbered before stop words go, so neighbours stay recognisable.
    ``repeated`` is a stored :func:`repeated_keys` table. Rows that share their
    keys are one line, and only their tokens are shuffled to be gathered.
    """
    several = repeated.select(*[F.col(k).alias(f"_again_{k}") for k in keys])
    again = [F.col(k).eqNullSafe(F.col(f"_again_{k}")) for k in keys]
    once = _line_positions(lines.join(several, again, "left_anti"), col, keys)
    tokens = remove_stop_words(tokenize(lines.join(several, again, "left_semi"), "clean", col, keys), stop)
    positions = F.sort_array(F.collect_list("token_no")).alias("positions")
    return remove_stop_words(once, stop, "word").unionByName(
        tokens.groupBy(F.col("token").alias("word"), *keys).agg(positions)
    )


def write_word_index(index: DataFrame, path: str) -> None:
    """Write a word index to the new folder ``path``, sorted by word across its files.

    Each file then covers its own stretch of the alphabet, and a filter on
    ``word`` skips all files and row groups outside it by their statistics.
    """
    index.orderBy("word", *[c for c in index.columns if c not in ("word", "positions")]).write.parquet(path)
