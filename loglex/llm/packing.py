"""Packing sequences into token-budget batches with little padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.llm.numbering import number_within


def best_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding over ``histogram``.

    ``histogram`` maps a length to its number of sequences. A sequence is
    padded to the upper length of its bucket. Dynamic programming over the
    sorted lengths: the best cost of the first ``j`` lengths in ``k`` buckets
    is the least, over every cut ``i``, of the best cost of the first ``i``
    in ``k - 1`` buckets and one bucket from there to length ``j``.
    """
    lengths = np.array(sorted(histogram), dtype=np.float64)
    if not len(lengths):
        return []
    counts = np.concatenate([[0], np.cumsum([histogram[int(x)] for x in lengths])]).astype(np.float64)
    n = len(lengths)
    span = counts[None, 1:] - counts[:-1, None]
    one = np.where(span > 0, lengths[None, :] * span, np.inf)
    cost, cuts = one[0], []
    for _ in range(min(buckets, n) - 1):
        through = np.concatenate([[np.inf], cost[:-1]])[:, None] + one
        cut = through.argmin(axis=0)
        best = through[cut, np.arange(n)]
        cuts.append(np.where(best < cost, cut, 0))
        cost = np.minimum(best, cost)
    ends, j = [], n - 1
    for cut in reversed(cuts):
        ends.append(int(lengths[j]))
        if cut[j] == 0:
            return sorted(ends)
        j = int(cut[j]) - 1
    return sorted({*ends, int(lengths[j])})


def pack(
    df: DataFrame,
    key: str,
    length: str,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65536,
    use: str | None = None,
) -> DataFrame:
    """Cut sequences to ``max_length``, bucket the pieces by length and fill batches.

    Returns ``key``, ``piece`` (from 0), ``start`` and ``piece_length`` (its
    tokens inside the sequence), ``bucket_length`` (what it is padded to),
    ``batch`` and ``batch_row``. A batch holds as many rows of one bucket as
    fit ``batch_tokens`` when padded, one at least. Every token lies in
    exactly one piece. A sequence of length 0 or null has nothing to pack and
    gets no row. Repeated keys are packed as often as they come,
    side by side unless the column ``use`` tells them apart and so spreads
    them over the batches.

    The driver sees only the histogram of piece lengths, ``max_length`` rows
    at most.
    """
    place = [key] if use is None else [key, use]
    cuts = F.explode(F.sequence(F.lit(0), F.ceil(F.col(length) / F.lit(max_length)).cast("int") - 1))
    pieces = (
        df.where(F.col(length) > 0)
        .select(*place, F.col(length).cast("bigint").alias("_length"), cuts.alias("piece"))
        .withColumn("start", F.col("piece").cast("bigint") * max_length)
        .withColumn("piece_length", F.least(F.col("_length") - F.col("start"), F.lit(max_length)).cast("int"))
        .drop("_length")
    )
    histogram = {r["piece_length"]: r["count"] for r in pieces.groupBy("piece_length").count().collect()}
    ends = best_boundaries(histogram, buckets) or [max_length]
    bucket = F.array_min(F.filter(F.lit(ends), lambda end: end >= F.col("piece_length")))
    numbered = number_within(
        pieces.withColumn("bucket_length", bucket), "bucket_length", F.struct(*place, "piece"), "_slot"
    )
    rows = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    return (
        numbered.withColumn("batch", F.floor(F.col("_slot") / rows))
        .withColumn("batch_row", (F.col("_slot") % rows).cast("int"))
        .drop("_slot", *place[1:])
    )
