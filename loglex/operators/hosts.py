"""What single hosts do on a site: their behaviour in numbers, their densest hour of 404s, and who is active when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEHAVIOUR = ("log_requests", "non_ok_share", "endpoint_share", "log_mean_size")
DAY = 86_400


def host_behaviour(logs: DataFrame) -> DataFrame:
    """Per host: how much it requests, how often that fails, how varied and how large it is.

    Requests are counted per host and endpoint first, so a host with a third
    of all requests is spread over its endpoints before it becomes one row.
    """
    pages = (
        logs.where(F.col("host") != "")
        .groupBy("host", "endpoint")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status") != 200).alias("bad"),
            F.sum(F.col("content_size").cast("double")).alias("bytes"),
        )
    )
    n = F.sum("n")
    return pages.groupBy("host").agg(
        F.ln(n).alias("log_requests"),
        (F.sum("bad") / n).alias("non_ok_share"),
        (F.count("endpoint") / n).alias("endpoint_share"),
        F.log1p(F.sum("bytes") / n).alias("log_mean_size"),
    )


def daily_host_sketches(logs: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the hosts per calendar date: a few kilobytes that can be merged over any dates."""
    timed = logs.where(F.col("time").isNotNull() & (F.col("host") != ""))
    return timed.groupBy(F.to_date("time").alias("date")).agg(F.hll_sketch_agg("host", F.lit(13)).alias("hosts"))


def active_hosts(sketches: DataFrame, ranges: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct hosts of the last 1, 7 and 30 days for every date, from ``daily_host_sketches`` alone.

    Each date's sketch is handed to the dates whose ranges hold it. Ranges
    count calendar days; days without requests have no row.
    """
    handed = sketches.select(
        "hosts", F.posexplode(F.sequence("date", F.date_add("date", max(ranges) - 1))).alias("age", "date")
    )
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("hosts")))).alias(f"hosts_{n}") for n in ranges
    ]
    return handed.groupBy("date").agg(F.min("age").alias("_age"), *counts).where("_age = 0").drop("_age")


def _seconds(time: str) -> Column:
    """Seconds of a wall-clock time since 1970."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def not_found_pages(logs: DataFrame) -> DataFrame:
    """404 responses per host, second and endpoint, the input of :func:`densest_hours`."""
    missing = logs.where((F.col("status") == 404) & F.col("time").isNotNull() & (F.col("host") != ""))
    return missing.groupBy("host", _seconds("time").alias("second"), "endpoint").agg(F.count(F.lit(1)).alias("n"))


def densest_hours(pages: DataFrame, minutes: int = 60) -> DataFrame:
    """Each host's densest stretch of ``minutes``: ``burst_start``, ``requests``, ``endpoints``, and all its ``not_found``.

    A stretch starts at a request; the earliest of equally dense ones wins.
    Windows run per host and day, so a hot host is spread over its days.
    Requests early in a day are also copied to the day before, where
    stretches that began before midnight reach for them. ``pages`` is read
    twice and should be a stored table.
    """
    width = minutes * 60
    day = F.floor(F.col("second") / DAY)
    early = F.col("second") % DAY < width - 1
    seconds = pages.groupBy("host", "second").agg(F.sum("n").alias("n"))
    copies = seconds.withColumn("day", F.explode(F.when(early, F.array(day, day - 1)).otherwise(F.array(day))))
    ahead = Window.partitionBy("host", "day").orderBy("second").rangeBetween(0, width - 1)
    # the greatest (requests, -second) is the earliest of the densest stretches
    densest = (
        copies.withColumn("requests", F.sum("n").over(ahead))
        .where(F.col("day") == day)
        .groupBy("host")
        .agg(F.max(F.struct("requests", (-F.col("second")).alias("early"))).alias("best"), F.sum("n").alias("not_found"))
        .select("host", F.col("best.requests").alias("requests"), (-F.col("best.early")).alias("start"), "not_found")
    )
    inside = (F.col("second") >= F.col("start")) & (F.col("second") < F.col("start") + width)
    endpoints = (
        pages.join(densest.select("host", "start"), "host")
        .where(inside)
        .groupBy("host")
        .agg(F.count_distinct("endpoint").alias("endpoints"))
    )
    start = F.timestamp_add("SECOND", F.col("start"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return densest.join(endpoints, "host").select("host", start.alias("burst_start"), "requests", "endpoints", "not_found")
