"""Exact nearest-neighbour search by inner product: a Voronoi join with distance bounds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loglex.workspace import fresh_path

PIVOTS = 16
BLOCK_ROWS = 50_000
SLACK = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of ``width`` components as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(np.float64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows, exact at any size."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2**53:
        return a.astype(np.int64).astype(object) @ b.astype(np.int64).T.astype(object)
    return a @ b.T


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, the first places among equal ones."""
    if len(scores) <= n:
        return np.arange(len(scores))
    last = np.partition(scores, -n)[-n]
    above = np.flatnonzero(scores > last)
    return np.concatenate([above, np.flatnonzero(scores == last)[: n - len(above)]])


def _scaled_rows(rows: DataFrame, key: str, vector: str, is_query: Column, scale: int) -> DataFrame:
    """Distinct pairs of key and integer vector, with ``asked`` for queries."""
    usable = F.col(key).isNotNull() & F.forall(
        F.col(vector), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("bigint"))
    good = rows.where(usable).select(F.col(key).cast("bigint").alias("id"), scaled.alias("v"), is_query.alias("q"))
    return good.groupBy("id", "v").agg(F.coalesce(F.bool_or("q"), F.lit(False)).alias("asked"))


@dataclass(frozen=True)
class Bounds:
    """What the cells' summaries say about scores; a few numbers per cell.

    ``radius`` holds the largest distance of a query from its pivot and
    ``reach`` that of any row. ``floor`` is a score that ``k + 1`` keys are
    sure to reach for each query of a cell.
    """

    pivots: np.ndarray
    radius: np.ndarray
    reach: np.ndarray
    floor: np.ndarray

    @classmethod
    def of(cls, pivots: np.ndarray, radius: np.ndarray, reach: np.ndarray, nearest: list[Row], k: int) -> Bounds:
        """Bounds from ``nearest``, the rows closest to the pivot of each data cell.

        For a query of cell ``i`` and a row at distance ``d`` from pivot ``j``,
        the score is at least ``pi . pj - ri * |pj| - (|pi| + ri) * d``.
        """
        size = np.linalg.norm(pivots, axis=1)
        best = {}
        for row in nearest:
            middle = pivots @ pivots[row["cell"]]
            spread = radius * size[row["cell"]] + (size + radius) * row["far"]
            low = middle - spread - SLACK * (np.abs(middle) + spread + 1)
            best[row["id"]] = np.maximum(best.get(row["id"], -np.inf), low)
        if len(best) > k:
            return cls(pivots, radius, reach, np.sort(np.stack(list(best.values())), axis=0)[-k - 1])
        return cls(pivots, radius, reach, np.full(len(pivots), -np.inf))

    def _may_reach(self, middle: np.ndarray, spread: np.ndarray) -> np.ndarray:
        return middle + spread + SLACK * (np.abs(middle) + spread + 1) >= self.floor

    def open_cells(self) -> np.ndarray:
        """Data cell by query cell: whether any row of the one may be among the best of the other."""
        size = np.linalg.norm(self.pivots, axis=1)
        spread = np.outer(size, self.radius) + np.outer(self.reach, size + self.radius)
        return self._may_reach(self.pivots @ self.pivots.T, spread)

    def wanted(self, x: np.ndarray) -> np.ndarray:
        """Row by query cell: whether the row may be among the best of the cell's queries."""
        return self._may_reach(x @ self.pivots.T, np.linalg.norm(x, axis=1)[:, None] * self.radius)


def nearest_vectors(
    rows: DataFrame,
    key: str,
    vector: str,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    pivots: int = PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` marks.

    Components are scaled and floored to integers first. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller key, and
    a query never finds its own key. Rows without a key and vectors that are
    null or hold a null, NaN or infinite component take no part; shorter
    vectors are filled with zeros. A row stored twice counts once. A key with
    several vectors stands for several rows, and as a query for the best ``k``
    over all of them. Scores beyond 64 bits are given as the nearest number
    that fits.

    1. ``pivots`` vectors, a bounded sample, split queries and data into
       cells: a vector belongs to its nearest pivot.
    2. Each cell is summed up by its radius, the radius of its queries and the
       ``k + 1`` rows closest to its pivot. From these alone follows a score
       that every query of a cell is sure to reach, and which data cells can
       hold a row that reaches it.
    3. A row of such a cell is copied to the queries only if its own bound,
       from its product with their pivot, reaches that score.
    4. Queries and copies meet in blocks of about ``block_rows`` rows on
       either side, and the blocks' best are merged.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "vectors")
    _scaled_rows(rows, key, vector, is_query, scale).write.parquet(path)
    stored = spark.read.parquet(path)
    width = stored.agg(F.max(F.size("v"))).first()[0] or 0
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v")))
    vectors = stored.withColumn("v", filled)
    sample = vectors.orderBy(F.xxhash64("v"), "id").limit(pivots).select("v").collect()
    centres = np.unique(np.array([r["v"] for r in sample], dtype=np.float64).reshape(len(sample), width), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), width)
            far = np.stack([np.linalg.norm(x - c, axis=1) for c in centres], axis=1)
            columns = [*batch.columns, pa.array(far.argmin(axis=1), pa.int32()), pa.array(far.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "far"])

    path = fresh_path(spark, "cells")
    vectors.mapInArrow(assign, "id bigint, v array<bigint>, asked boolean, cell int, far double").write.parquet(path)
    cells = spark.read.parquet(path)

    # summaries: a few numbers per cell
    count, asked_count = np.zeros(len(centres), int), np.zeros(len(centres), int)
    reach, radius = np.zeros(len(centres)), np.zeros(len(centres))
    summary = cells.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("asked").alias("asked"),
        F.max("far").alias("reach"),
        F.coalesce(F.max(F.when(F.col("asked"), F.col("far"))), F.lit(0.0)).alias("radius"),
    )
    for row in summary.collect():
        c = row["cell"]
        count[c], asked_count[c], reach[c], radius[c] = row["n"], row["asked"], row["reach"], row["radius"]
    closest = Window.partitionBy("cell").orderBy("far", "id")
    nearest = cells.select("id", "cell", "far").withColumn("place", F.row_number().over(closest))
    bounds = Bounds.of(centres, radius, reach, nearest.where(F.col("place") <= k + 1).collect(), k)
    open_cells = bounds.open_cells()

    blocks = max(1, -(-int(count.sum()) // block_rows))
    parts = -(-asked_count // block_rows)
    cell_of = np.repeat(np.arange(len(centres)), parts)
    first_part = np.cumsum(parts) - parts

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = bounds.wanted(_matrix(batch.column("v"), width)) & open_cells[batch.column("cell").to_numpy()]
            row, part = np.nonzero(wanted[:, cell_of])
            taken = batch.select(["id", "v", "block"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(part, pa.int32())], ["id", "v", "block", "part"])

    def dealt(n: int | Column) -> Column:
        return F.pmod(F.xxhash64("id", "v"), n).cast("int")

    copies = cells.select("id", "v", "cell", dealt(F.lit(blocks)).alias("block")).mapInArrow(
        copy, "id bigint, v array<bigint>, block int, part int"
    )
    of_cell = [F.array(*[F.lit(int(n)) for n in numbers])[F.col("cell")] for numbers in (first_part, parts)]
    asked = cells.where("asked").select(
        "id",
        "v",
        (of_cell[0] + dealt(of_cell[1])).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            x, ids = _matrix(right["v"], width), right["id"].to_numpy()
            q, names = _matrix(left["v"], width), left["id"].to_numpy()
            own = np.searchsorted(ids, names, "right") - np.searchsorted(ids, names, "left")
            for first in range(0, len(q), 256):
                for i, scores in enumerate(_products(q[first : first + 256], x), first):
                    near = _highest(scores, k + own[i])
                    near = near[ids[near] != names[i]]
                    out["query_id"] += [names[i]] * len(near)
                    out["vec_id"] += ids[near].tolist()
                    out["score"] += [min(max(int(s), -(2**63)), 2**63 - 1) for s in scores[near]]
        return pa.table({n: pa.array(v, pa.int64()) for n, v in out.items()})

    solved = (
        asked.groupBy("part", "block")
        .cogroup(copies.groupBy("part", "block"))
        .applyInArrow(solve, "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        solved.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
