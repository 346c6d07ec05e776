"""Importance resampling: draw the documents whose words are most like those of a target collection."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed
from loglex.llm.numbering import number_in_order
from loglex.workspace import fresh_path

BUCKETS = 10_000
BLOCK = 1 << 18

#: ASCII letters fold to lower case, digits stay, every other ASCII byte separates words.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def word_runs(text: bytes, longest: int) -> tuple[int, list[bytes]]:
    """The number of words of a UTF-8 text and all its runs of 1 to ``longest`` words, repeats included."""
    words = text.translate(FOLD).split()
    runs = words
    for n in range(2, longest + 1):
        runs = runs + [b" ".join(r) for r in zip(*(words[i:] for i in range(n)), strict=False)]
    return len(words), runs


class RunTable:
    """An open-addressed table in which every distinct run of words of one block has a slot.

    Runs are placed by their XXH64 hash and move on to the next slot while
    another run holds theirs. Runs with equal hashes share a slot only if
    their bytes agree. ``slots`` names the slot of each occurrence;
    ``buckets`` and ``counts`` tell the bucket and the occurrences of each slot.
    """

    def __init__(self, runs: list[bytes], buckets: int) -> None:
        size = 1 << (2 * len(runs) + 1).bit_length()
        keys = np.fromiter(map(xxhash.xxh64_intdigest, runs), dtype=np.uint64, count=len(runs))
        place = (keys & np.uint64(size - 1)).astype(np.int64)
        holder = np.full(size, -1, dtype=np.int64)
        waiting = np.arange(len(runs))
        while len(waiting):
            here = place[waiting]
            free = holder[here] < 0
            holder[here[free]] = waiting[free]
            held = holder[here]
            same = keys[held] == keys[waiting]
            at = np.flatnonzero(same)
            same[at] = [runs[a] == runs[b] for a, b in zip(held[at].tolist(), waiting[at].tolist(), strict=True)]
            waiting = waiting[~same]
            place[waiting] = (place[waiting] + 1) & (size - 1)
        self.slots = place
        self.counts = np.bincount(place, minlength=size)
        used = np.flatnonzero(holder >= 0)
        self.buckets = np.zeros(size, dtype=np.int64)
        self.buckets[used] = [zlib.crc32(runs[i]) % buckets for i in holder[used].tolist()]


def _blocks(texts: list[bytes], longest: int) -> Iterator[tuple[list[int], list[int], list[int], list[bytes]]]:
    """Runs of several texts, at most about twice ``BLOCK`` at once.

    Each block names its texts, the words of those that start in it, how many of its runs each text has, and the runs.
    """
    owners, words, sizes, held = [], [], [], []
    for i, text in enumerate(texts):
        n, runs = word_runs(text, longest)
        for first in range(0, max(len(runs), 1), BLOCK):
            part = runs[first : first + BLOCK]
            owners.append(i)
            words.append(0 if first else n)
            sizes.append(len(part))
            held += part
            if len(held) >= BLOCK:
                yield owners, words, sizes, held
                owners, words, sizes, held = [], [], [], []
    if owners:
        yield owners, words, sizes, held


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def bucket_counts(df: DataFrame, text: str, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each hash bucket.

    Every task sums up its texts first, so one row per task and bucket is
    shuffled, and one number per bucket reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, _, runs in _blocks(_as_bytes(batch.column(0)), longest):
                table = RunTable(runs, buckets)
                np.add.at(total, table.buckets, table.counts)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in df.select(text).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a run in each bucket speaks for the target: a log ratio in thousandths, with one run added to each bucket."""
    buckets, s, t = len(source), float(source.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets))))
            for a, b in zip(source.tolist(), target.tolist(), strict=True)
        ],
        dtype=np.int64,
    )


def with_importance(df: DataFrame, text: str, gains: np.ndarray, longest: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_features`` (runs of words) and ``weight``, the sum of their gains, to ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(gains)

    def weigh(texts: pa.Array) -> tuple[np.ndarray, ...]:
        n_words, n_runs, weight = (np.zeros(len(texts), dtype=np.int64) for _ in range(3))
        for owners, words, sizes, runs in _blocks(_as_bytes(texts), longest):
            table = RunTable(runs, len(shared.value))
            sums = np.concatenate([[0], np.cumsum(shared.value[table.buckets][table.slots])])
            ends = np.cumsum(sizes)
            np.add.at(n_words, owners, words)
            np.add.at(n_runs, owners, sizes)
            np.add.at(weight, owners, sums[ends] - sums[ends - sizes])
        return n_words, n_runs, weight

    return with_computed(df, text, "n_words bigint, n_features bigint, weight bigint", lambda: weigh, keep)


def gumbel_noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a hash of seed and key, so that every run draws the same."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln((h + 0.5) / F.lit(4294967296.0)))).cast("bigint")


def resample(
    df: DataFrame,
    target: DataFrame,
    key: str,
    text: str,
    percent: int = 10,
    longest: int = 1,
    buckets: int = BUCKETS,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` percent of the documents, likelier the more their words resemble those of ``target``.

    Runs of up to ``longest`` words are counted in hash buckets over all of
    ``df`` and all of ``target``. A document's weight is the log-likelihood
    ratio of its runs, and Gumbel noise on top turns taking the highest scores
    into sampling without replacement. Documents under ``min_words`` words are
    never drawn. Returns ``key``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (from 1; null if not drawn) for every row of ``df``. A null or
    empty text has no features and weight 0. Ties go to the smaller key;
    repeated rows are drawn one by one, with equal noise.
    """
    spark = df.sparkSession
    gains = bucket_gains(bucket_counts(df, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    path = fresh_path(spark, "importance")
    with_importance(df, text, gains, longest, [key]).withColumn(
        "score", F.col("weight") + gumbel_noise(key, seed)
    ).write.parquet(path)
    scored = spark.read.parquet(path)
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = number_in_order(scored.where(enough), [F.desc("score"), F.asc(key)], "rank")
    columns = [key, "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank")).unionByName(
        scored.where(~enough).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )
