"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.workspace import fresh_path


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it can reach, for every linked node.

    Each round points every node at its smallest neighbour, once from the side
    of the larger neighbours and once from the smaller ones, until only stars
    around the smallest nodes remain. Rounds grow with the logarithm of the
    longest path. A round is written to the work folder, which cuts the
    lineage, so a lost executor costs one round at most. Nothing but one
    count per round reaches the driver.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = fresh_path(spark, "links")
        df.write.parquet(path)
        return spark.read.parquet(path)

    a, b = F.col(left).alias("a"), F.col(right).alias("b")
    edges = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # every larger neighbour, now of the smallest one
        large = edges.select(F.col("a").alias("v"), F.col("b").alias("a")).join(least, "a").select("v", "m")
        small = edges.select(F.col("a").alias("v")).distinct().join(least, F.col("v") == F.col("a")).select("v", "m")
        hooked = large.union(small).where("v != m").distinct()
        lowest = hooked.groupBy("v").agg(F.min("m").alias("low"))
        moved = (
            hooked.join(lowest, "v")
            .select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("m").alias("v"), "low"))).alias("e"))
            .select(F.col("e.v").alias("a"), F.col("e.low").alias("b"))
            .where("a != b")
            .distinct()
        )
        new = stored(moved)
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            break
        edges = new
    tails = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    heads = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return tails.union(heads)
