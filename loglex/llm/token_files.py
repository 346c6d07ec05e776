"""Token-id files: documents in key order, encoded and kept as wavelet matrices."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed
from loglex.llm.tokens import WordEncoder, read_vocabulary
from loglex.llm.wavelet import WaveletMatrix

END_ID = 1
SHARD_TOKENS = 1_000_000

SHARD_SCHEMA = "shard bigint, first_key bigint, keys array<bigint>, lengths array<bigint>, n_tokens bigint, planes binary"


def _shard(number: int, keys: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    lengths = [len(x) // 2 for x in ids]
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), dtype="<u2"))
    row = {
        "shard": pa.array([number], pa.int64()),
        "first_key": pa.array([keys[0]], pa.int64()),
        "keys": pa.array([keys], pa.list_(pa.int64())),
        "lengths": pa.array([lengths], pa.list_(pa.int64())),
        "n_tokens": pa.array([matrix.size], pa.int64()),
        "planes": pa.array([matrix.to_bytes()], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(row)


def write_token_files(
    df: DataFrame, key: str, text: str, path: str, vocabulary: str | None = None, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every whole text, end it with id ``END_ID``, and write shards to the new folder ``path``.

    A shard is one row of a zstd-compressed Parquet file: the keys and lengths
    of its documents in ascending key order and the wavelet matrix of their
    ids. It closes once it holds ``shard_tokens`` ids, so a task needs memory
    for one shard and one document. Shards follow each other in the order of
    ``shard``, a number that no two share. A null text is empty; ``key`` is an
    integer, and documents without one come first.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary or read_vocabulary())

    def encode():
        encoder = WordEncoder(shared.value)

        def run(texts: pa.StringArray) -> tuple[pa.Array]:
            ids, starts = encoder.encode(texts)
            ended = np.insert(ids, starts[1:], END_ID)
            ends = (2 * (starts + np.arange(len(starts)))).astype(np.int32)
            return (pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(ended)]),)

        return run

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    # cuts come from the key column alone, so no text is encoded twice to find them
    part = F.size(F.filter(F.lit(cuts), lambda c: c < F.col(key))) if cuts else F.lit(0)
    encoded = with_computed(df, text, "_ids binary", encode, [key])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        keys, ids, held = [], [], 0
        for batch in batches:
            for k, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys.append(k)
                ids.append(x)
                held += len(x) // 2
                if held >= shard_tokens:
                    yield _shard(number, keys, ids)
                    number += 1
                    keys, ids, held = [], [], 0
        if keys:
            yield _shard(number, keys, ids)

    ordered = encoded.repartitionById(parts, part.cast("int")).sortWithinPartitions(key)
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per shard in ``path``, with ``start``: the ids in all shards before it.

    Only ``shard`` and ``n_tokens``, two numbers per shard, are ordered globally.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(
        F.col("shard").alias("_shard"), F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    )
    return shards.join(F.broadcast(starts), F.col("shard") == F.col("_shard")).drop("_shard")


def document_tokens(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Per document of the files in ``path``: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, lengths, size, planes, start = (c[row].as_py() for c in batch.columns)
                ids = WaveletMatrix.from_bytes(planes, size).decode().astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (keys, start + ends - np.array(lengths), lengths, sums)],
                    [key, "start", "n_tokens", "ids_crc32"],
                )

    rows = read_token_files(spark, path).select("keys", "lengths", "n_tokens", "planes", "start")
    return rows.mapInArrow(read, f"`{key}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
