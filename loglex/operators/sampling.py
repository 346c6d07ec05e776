"""Row sampling: a seeded Bernoulli sample and a repeatable keyed sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 123) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement).

    Which rows are drawn depends on the input partitioning; use
    :func:`keyed_sample` when the choice must be repeatable.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_hash(keys: Sequence[str], seed: int = 123):
    """Unsigned 32-bit value of the first 8 hex digits of ``md5("seed:k1:k2...")``."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_sample(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.01, seed: int = 123, buckets: int = 10000
) -> DataFrame:
    """Keep rows whose key hash falls in the first ``fraction`` of ``buckets`` buckets.

    The choice depends only on the key values (not on content, order or
    partitioning), so reruns and other engines draw the same rows.
    """
    cut = int(round(fraction * buckets))
    return df.where(F.pmod(sample_hash(keys, seed), F.lit(buckets)) < cut)
