"""Passages that occur more than once in a collection, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed
from loglex.llm.suffixes import repeated_starts
from loglex.workspace import fresh_path, temporary_tables

LENGTH = 200
ANCHOR = 96
CHUNK = 500_000
SORTED_AT_ONCE = 500_000
CROWD = 5_000

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote and no longer needs."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


class RollingHash:
    """Hashes of any stretch of a byte array in constant time."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Read the byte array that :meth:`of` refers to."""
        if len(self.up) <= len(data):
            powers = lambda base: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(data), base)]))
            self.up, self.down = powers(BASE), powers(INVERSE)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        """Hashes of the stretches from ``start`` to ``stop``."""
        h = (self.sums[stop] - self.sums[start]) * self.down[: len(self.sums)][start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def _stretches(texts: list[bytes], length: int, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """Cut the strings of ``length`` bytes in each text into stretches that share an anchor.

    The anchor of a string is its run of ``ANCHOR`` bytes with the smallest
    hash, so equal strings have equal anchors at the same place. Returns, per
    stretch: text number, first and last start in it, anchor hash, and the
    hash of all bytes of its strings.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum(sizes)
    if len(data) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    rolling.load(data)
    grams = rolling.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, len(data) + 1))
    place = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64((1 << 30) - 1)
    anchor = (_least_in_window(grams & ~low | place, length - ANCHOR + 1) & low).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = owner[: len(anchor)] == owner[length - 1 :]
    starts = np.flatnonzero(whole)
    if not len(starts):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    own, text = anchor[starts], owner[starts]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])]))
    first, last = starts[new], starts[np.concatenate([new[1:], [len(starts)]]) - 1]
    begin = (ends - sizes)[text[new]]
    return text[new], first - begin, last - begin, grams[own[new]], rolling.of(first, last + length)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``CHUNK`` bytes each."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= CHUNK:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def crowded_keys(rows: DataFrame, key: str) -> list[int]:
    """Values of ``key`` that hold over a thousandth of all rows each, so a thousand at most.

    Every task summarises its rows in a sketch of fixed size. A value near the limit may be missed.
    """
    frequent, n = rows.agg(F.expr(f"approx_top_k(`{key}`, 1000, 20000)"), F.count(F.lit(1))).first()
    return [item for item, count in frequent if count > max(n / 1000, 1)]


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key``.

    Rows with a crowded key stay where they are and get its fact by broadcast,
    so they never meet in one task. All others are shuffled by ``key``.
    """
    crowded = F.col(key).isin(crowded_keys(rows, key))
    often = rows.where(crowded).join(F.broadcast(facts.where(crowded)), key)
    return often.unionByName(rows.where(~crowded).join(facts.where(~crowded), key))


def repeated_spans(df: DataFrame, key: str, text: str, length: int = LENGTH) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start anywhere else as well.

    Returns ``key``, ``start`` and ``stop``, in UTF-8 bytes of the whole text;
    ranges may overlap, and texts without a repeat have no row. ``key`` is a
    unique integer. Null and short texts have no such string.

    Only strings with the same anchor can be equal, so the text falls into
    stretches that share an anchor, and stretches are dealt by it:

    1. An anchor that occurs once can't repeat. A stretch that occurs twice
       as a whole is repeated as a whole. Hashes settle both.
    2. What is left are different stretches around equal anchors, mostly where
       copies begin to differ. One copy of each is fetched from its text, and
       every task sorts the suffixes of its stretches with a difference cover
       and compares neighbours.
    3. Anchors with over ``CROWD`` different stretches would fill a task. Their
       strings are dealt one by one and counted instead.
    """
    spark = df.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            texts = _as_bytes(batch.column(1))
            for a, b in _chunks(texts):
                number, first, last, anchor, whole = _stretches(texts[a:b], length, rolling)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(number + a)),
                        pa.array(first, pa.int32()),
                        pa.array(last, pa.int32()),
                        pa.array(anchor.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    ["id", "first", "last", "anchor", "whole"],
                )

    def stored(frame: DataFrame, name: str) -> tuple[DataFrame, str]:
        path = fresh_path(spark, name)
        frame.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path), path

    every, scratch = stored(
        df.select(key, text).mapInArrow(cut, "id bigint, first int, last int, anchor bigint, whole bigint"),
        "all-stretches",
    )
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    stretches, _ = stored(join_facts(every, shared, "anchor"), "stretches")
    delete_path(spark, scratch)
    kinds, _ = stored(
        stretches.groupBy("anchor", "whole")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "last")).alias("at")),
        "stretch-kinds",
    )
    copied = kinds.where("n > 1").select("anchor", "whole")
    settled = stretches.join(copied, ["anchor", "whole"]).select(
        F.col("id").alias(key), F.col("first").alias("start"), (F.col("last") + length).alias("stop")
    )

    open_anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    asked = (
        join_facts(kinds, open_anchors.where("kinds > 1 and least = 1"), "anchor")
        .groupBy(F.col("at.id").alias("_id"))
        .agg(
            F.collect_list(
                F.struct("anchor", "at.first", "at.last", (F.col("n") == 1).alias("single"), "kinds")
            ).alias("asked")
        )
    )
    fetched, _ = stored(
        df.select(F.col(key).alias("id"), F.encode(F.col(text), "UTF-8").alias("_bytes"))
        .join(asked, F.col("id") == F.col("_id"))
        .select("id", "_bytes", F.explode("asked").alias("a"))
        .select(
            "id",
            "a.anchor",
            "a.first",
            "a.single",
            "a.kinds",
            F.substring("_bytes", F.col("a.first") + 1, F.col("a.last") - F.col("a.first") + length).alias("piece"),
        ),
        "open-stretches",
    )

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SORTED_AT_ONCE and row[0] != held[-1][0]:
                    yield _repeats_among(held, length)
                    held, size = [], 0
                held.append(row)
                size += len(row[4]) + 1
        if held:
            yield _repeats_among(held, length)

    span = "id bigint, start int, stop int"
    grouped = fetched.where(F.col("kinds") <= CROWD).repartition("anchor").sortWithinPartitions("anchor")
    sorted_out = grouped.select("anchor", "id", "first", "single", "piece").mapInArrow(sort_suffixes, span)

    strings = (
        fetched.where(F.col("kinds") > CROWD)
        .select("id", "first", "single", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("i"))
        .withColumn("string", F.substring("piece", F.col("i") + 1, F.lit(length)))
        .select(
            (F.col("first") + F.col("i")).alias("start"),
            "id",
            "single",
            F.xxhash64("string").alias("h"),
            F.xxhash64(F.lit(1), "string").alias("g"),
        )
    )
    often = strings.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h", "g")
    counted = strings.where("single").join(often, ["h", "g"]).select("id", "start", (F.col("start") + length).alias("stop"))
    return settled.union(sorted_out).union(counted)


def _repeats_among(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Repeated ranges of the single stretches in ``rows`` (anchor, id, first, single, piece)."""
    text = np.frombuffer(b"".join(r[4] for r in rows), dtype=np.uint8).astype(np.int64) + 1
    sizes = np.array([len(r[4]) for r in rows])
    begins = np.cumsum(sizes) - sizes
    count = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), count)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found = repeated_starts(text, begins[owner] + inside, length) & np.array([r[3] for r in rows])[owner]
    owner, inside = owner[found], inside[found]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1] + 1)])[: len(owner)]
    heads = np.flatnonzero(new)
    tails = np.concatenate([heads[1:], [len(owner)]])[: len(heads)] - 1
    start = np.array([r[2] for r in rows])[owner[heads]]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.array([r[1] for r in rows], dtype=np.int64)[owner[heads]]),
            pa.array(start + inside[heads], pa.int32()),
            pa.array(start + inside[tails] + length, pa.int32()),
        ],
        ["id", "start", "stop"],
    )


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted ranges with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the ranges ``spans``."""
    edges = [0, *(e for span in spans for e in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def with_repeats(df: DataFrame, key: str, text: str, length: int = LENGTH) -> DataFrame:
    """Add ``repeats``, the list of ranges from :func:`repeated_spans`, to every row of ``df``; null for none."""
    path = fresh_path(df.sparkSession, "repeats")
    with temporary_tables(df.sparkSession):
        spans = repeated_spans(df, key, text, length).groupBy(F.col(key).alias("_key"))
        spans.agg(F.collect_list(F.struct("start", "stop")).alias("repeats")).write.parquet(path)
    found = df.sparkSession.read.parquet(path)
    return df.drop("repeats").join(found, F.col(key) == F.col("_key"), "left").drop("_key")


def remove_repeats(df: DataFrame, key: str, text: str, length: int = LENGTH) -> DataFrame:
    """``df`` with every repeated string of ``length`` bytes cut from ``text``, all copies alike.

    A character that a cut splits goes as a whole. Rows keep their other
    columns, and a text that was repeated throughout becomes empty.
    """

    def cut(rows: pa.Array) -> tuple[list[str | None]]:
        out = []
        for row in rows.to_pylist():
            if row["text"] is None or not row["repeats"]:
                out.append(row["text"])
            else:
                out.append(cut_spans(row["text"].encode(), merge_spans(row["repeats"])).decode("utf-8", "ignore"))
        return (out,)

    found = with_repeats(df, key, text, length)
    pair = found.withColumn("_pair", F.struct(F.col(text).alias("text"), "repeats"))
    others = [c for c in df.columns if c != text]
    return with_computed(pair, "_pair", f"`{text}` string", lambda: cut, others).select(*df.columns)
