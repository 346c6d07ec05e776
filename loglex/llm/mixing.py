"""Mixing sources by temperature: flatten their token shares, then repeat blocks to match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglex.workspace import fresh_path

BLOCKS = 1024
SEED = 17


def word_tokens(text: Column) -> Column:
    """Number of white-space separated words; 0 for null.

    Each word shrinks to one character and the rest is counted, which takes a
    fraction of the time and memory of a list of all words.
    """
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    marks = F.regexp_replace(inner, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.char_length(marks), F.lit(0)).cast("bigint")


def _flattened(totals: DataFrame, exponent: float) -> DataFrame:
    """Weights in proportion to ``share ** exponent``, as ``_raw`` before normalising."""
    return totals.withColumn("_raw", F.pow(F.col("share"), F.lit(exponent)))


def fit_exponent(
    totals: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None, steps: int = 20
) -> float:
    """Bisect the exponent in [0, 1] that flattens the shares as far as asked.

    Exponent 1 keeps the natural shares and 0 makes all sources equal.
    ``max_repeats`` gives the flattest mix in which no source is used more
    than that many times as often as the least repeated one.
    ``target_entropy`` (in nats) gives the mix nearest to the natural one
    whose entropy reaches the target. Each step is one aggregate over the
    table of sources, which stays distributed.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        raw = _flattened(totals, middle)
        if max_repeats is not None:
            ratio = F.col("_raw") / F.col("share")
            spread = raw.agg((F.max(ratio) / F.min(ratio)).alias("spread")).first()["spread"]
            too_flat = spread is not None and spread > max_repeats
        else:
            z, weighted = F.sum("_raw"), F.sum(F.col("_raw") * F.ln("_raw"))
            entropy = raw.agg((F.ln(z) - weighted / z).alias("entropy")).first()["entropy"]
            too_flat = entropy is not None and entropy >= target_entropy
        low, high = (middle, high) if too_flat else (low, middle)
    return high if max_repeats is not None else low


def _turn(source: str, number: Column, block: Column, seed: int) -> Column:
    """Place in [0, 1) of a block in the permutation of one pass over its source."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(source), number.cast("bigint"), block), 11)
    return bits / F.lit(float(2**53))


def mix_sources(
    docs: DataFrame,
    source: str,
    key: str,
    tokens: Column,
    max_repeats: float | None = 2.0,
    target_entropy: float | None = None,
    budget_tokens: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Repeat or thin the documents of each source until its token share matches its weight.

    Weights come from :func:`fit_exponent`. A source whose weight is worth
    2.3 passes over its tokens is used twice whole and a third time in part:
    its documents lie in ``BLOCKS`` blocks, each pass takes the blocks in a
    new permutation, and the last pass stops where the budget ends. Without
    ``budget_tokens`` the budget is the smallest that uses every document at
    least once, so nothing is dropped.

    Returns the columns of ``docs``, one row per use, with ``mix_weight`` (the
    weight of the source), ``mix_pass`` (from 1) and ``mix_position`` from
    0 to 1: rows read in its order hold the mixture all along. A null source
    is a source of its own. A source without any token has weight 0 and is
    used once. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("mix_weight", "mix_pass", "mix_position")
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64(F.col(key)), F.lit(BLOCKS)).cast("int")
    path = fresh_path(spark, "mix-blocks")
    docs.select(F.col(source).alias("_source"), block.alias("_block"), tokens.alias("_tokens")).groupBy(
        "_source", "_block"
    ).agg(F.sum("_tokens").alias("_tokens")).write.parquet(path)
    blocks = spark.read.parquet(path)

    path = fresh_path(spark, "mix-sources")
    per_source = blocks.groupBy("_source").agg(F.sum("_tokens").alias("_total"))
    total = per_source.agg(F.sum("_total").alias("t")).first()["t"] or 0
    per_source.withColumn("share", F.col("_total") / F.lit(float(max(total, 1)))).write.parquet(path)
    sources = spark.read.parquet(path)
    filled = sources.where("_total > 0")
    exponent = fit_exponent(filled, max_repeats, target_entropy)
    raw = _flattened(filled, exponent)
    sums = raw.agg(F.sum("_raw").alias("z"), F.min(F.col("_raw") / F.col("_total")).alias("least")).first()
    scale = (budget_tokens / sums["z"] if budget_tokens is not None else 1 / sums["least"]) if total else 0.0

    uses = F.round(F.pow("share", F.lit(exponent)) * F.lit(scale) / F.col("_total"), 9)
    plan = sources.select(
        "_source",
        F.when(F.col("_total") > 0, F.pow("share", F.lit(exponent)) / F.lit(sums["z"] or 1.0))
        .otherwise(0.0)
        .alias("mix_weight"),
        F.when(F.col("_total") > 0, uses).otherwise(1.0).alias("_uses"),
        "_total",
    ).withColumn("_whole", F.floor("_uses"))
    last = (
        blocks.withColumnRenamed("_source", "_of")
        .join(plan, F.col("_of").eqNullSafe(F.col("_source")))
        .withColumn("_turn", _turn("_source", F.col("_whole") + 1, F.col("_block"), seed))
        .withColumn("_sum", F.sum("_tokens").over(Window.partitionBy("_source").orderBy("_turn", "_block")))
        .where(F.col("_sum") <= (F.col("_uses") - F.col("_whole")) * F.col("_total"))
        .where("_uses > _whole")
        .groupBy(F.col("_source").alias("_of"))
        .agg(F.max("_turn").alias("_last_turn"))
    )
    path = fresh_path(spark, "mix-plan")
    plan.join(last, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of", "_total").write.parquet(path)

    used = docs.withColumn("_block", block).join(spark.read.parquet(path), F.col(source).eqNullSafe(F.col("_source")))
    partial = _turn("_source", F.col("_whole") + 1, F.col("_block"), seed) <= F.col("_last_turn")
    times = (F.col("_whole") + F.coalesce(partial, F.lit(False)).cast("int")).cast("int")
    return (
        used.withColumn("_times", times)
        .where("_times > 0")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .withColumn(
            "mix_position",
            (F.col("mix_pass") - 1 + _turn("_source", F.col("mix_pass"), F.col("_block"), seed))
            / (F.col("_whole") + F.coalesce("_last_turn", F.lit(0.0))),
        )
        .drop("_block", "_source", "_uses", "_whole", "_last_turn", "_times")
    )
