"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed
from loglex.llm.components import connected_components
from loglex.workspace import fresh_path

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 for null and for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Each run of ``shingle`` words votes with its XXH64 hash, repeats included,
    and a bit is set when over half of the votes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(r, SEED) for r in runs], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 65536):
        block = hashes[first : first + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(df: DataFrame, text: str, shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit integer that holds the SimHash bits, to ``df``."""

    def compute(texts: pa.StringArray) -> tuple[np.ndarray]:
        return (np.array([fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64),)

    return with_computed(df, text, "fingerprint bigint", lambda: compute, keep)


class BKTree:
    """Codes under Hamming distance: a child hangs below its parent by its distance to it."""

    def __init__(self) -> None:
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, code: int) -> int:
        """Insert a code that the tree does not hold and return its number."""
        new = len(self.codes)
        self.codes.append(code)
        self.children.append({})
        if new:
            at = 0
            while (down := self.children[at].get(d := (code ^ self.codes[at]).bit_count())) is not None:
                at = down
            self.children[at][d] = new
        return new

    def within(self, code: int, radius: int) -> list[int]:
        """Numbers of all codes within ``radius``; by the triangle inequality, only near edges can lead there."""
        found, open_nodes = [], [0] if self.codes else []
        while open_nodes:
            at = open_nodes.pop()
            d = (code ^ self.codes[at]).bit_count()
            if d <= radius:
                found.append(at)
            below = self.children[at]
            if len(below) <= 2 * radius + 1:
                open_nodes += [n for e, n in below.items() if -radius <= e - d <= radius]
            else:
                open_nodes += [below[e] for e in range(d - radius, d + radius + 1) if e in below]
        return found


def tree_links(codes: list[int], nodes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join every two codes within ``radius``, directly or through others of the list."""
    tree, root = BKTree(), list(range(len(codes)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for code in codes:
        near = tree.within(code, radius)
        new = tree.add(code)
        for other in near:
            a, b = top(new), top(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((nodes[new], nodes[other]))
    return links


def _shard_keys(code: Column, radius: int) -> Column:
    """Keys of which two codes within ``radius`` bits share at least one.

    The 64 bits are cut into ``radius + 2`` blocks. ``radius`` flipped bits
    leave two blocks whole at least, so each pair of blocks is a key.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(radius + 2)]
    keys = []
    for number, (a, b) in enumerate(combinations(range(radius + 2), 2)):
        mask = masks[a] | masks[b]
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).alias("pair"), code.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near_links(codes: DataFrame, code: str, node: str, radius: int = 3) -> DataFrame:
    """Links (``left``, ``right``) that connect all nodes whose distinct codes lie within ``radius`` bits.

    Codes are dealt to shards by the bits that near codes share, and every
    shard with two codes or more gets a BK-tree of its own. Within a shard,
    links that would close a ring are left out, so their number stays below
    that of the codes; connected components are the same.
    """
    dealt = codes.select(
        F.col(node).alias("node"), F.col(code).alias("code"), F.explode(_shard_keys(F.col(code), radius)).alias("key")
    ).select("node", "code", F.xxhash64("key.pair", "key.bits").alias("shard"))
    shared = dealt.groupBy("shard").count().where("count > 1").select("shard")
    grouped = dealt.join(shared, "shard").repartition("shard").sortWithinPartitions("shard", "code")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, ([], [])
        for batch in batches:
            links = []
            for key, n, c in zip(*(batch.column(k).to_pylist() for k in ("shard", "node", "code")), strict=True):
                if key != shard:
                    links += tree_links(*held, radius)
                    shard, held = key, ([], [])
                held[0].append(c & 0xFFFFFFFFFFFFFFFF)
                held[1].append(n)
            yield _pairs(links)
        yield _pairs(tree_links(*held, radius))

    return grouped.mapInArrow(link, "left bigint, right bigint")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([p[i] for p in links], type=pa.int64()) for i in (0, 1)], ["left", "right"]
    )


def near_duplicates(df: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for every row of ``df``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest key that links reach. Each fingerprint
    is one node of the graph, so large groups of copies cost no more than
    single documents, and keys may repeat or be null; a group without any key
    has a null ``component_id``.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "fingerprints")
    fingerprints(df, text, shingle, [key]).write.parquet(path)
    marked = spark.read.parquet(path)
    codes = marked.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    path = fresh_path(spark, "codes")
    codes.write.parquet(path)
    codes = spark.read.parquet(path)
    linked = connected_components(near_links(codes, "fingerprint", "fingerprint", radius), "left", "right")
    path = fresh_path(spark, "linked-codes")
    codes.join(linked, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "_least").write.parquet(path)
    linked = spark.read.parquet(path)
    ids = linked.groupBy("component").agg(F.min("_least").alias("component_id"))
    alone = codes.join(linked, "fingerprint", "left_anti").select("fingerprint", F.col("_least").alias("component_id"))
    path = fresh_path(spark, "groups")
    linked.join(ids, "component").select("fingerprint", "component_id").union(alone).withColumnRenamed(
        "fingerprint", "_code"
    ).write.parquet(path)
    return marked.join(spark.read.parquet(path), F.col("fingerprint") == F.col("_code")).drop("_code")
