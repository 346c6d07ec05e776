"""Visits to a site: sessions of each host, and hosts that come back in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _visitors(logs: DataFrame) -> DataFrame:
    """Requests with a known time and host."""
    return logs.where(F.col("time").isNotNull() & (F.col("host") != ""))


def _number_runs(rows: DataFrame, keys: list[str], start: str, end: str, order: list[str], minutes: int) -> DataFrame:
    """Add ``run``, which rises whenever ``start`` lies over ``minutes`` after the ``end`` of the row before."""
    window = Window.partitionBy(*keys).orderBy(*order)
    late = F.col(start) > F.timestamp_add("MINUTE", F.lit(minutes), F.lag(end).over(window))
    return rows.withColumn("_new", F.coalesce(late, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("_new").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def numbered_requests(logs: DataFrame, minutes: int = 30) -> DataFrame:
    """Requests with the piece of a session they belong to: ``host``, ``hour`` and ``run``.

    Pieces form per host and hour, so a host with a third of all requests is
    spread over its hours. ``place`` orders requests by time, then file and
    line; ``previous`` is the endpoint before in the same piece. Store the
    result if several steps read it.
    """
    order = ["time", "log_file", "line_no"]
    rows = _visitors(logs).select("host", *order, "endpoint", F.date_trunc("hour", "time").alias("hour"))
    before = F.lag("endpoint").over(Window.partitionBy("host", "hour", "run").orderBy(*order))
    return (
        _number_runs(rows, ["host", "hour"], "time", "time", order, minutes)
        .withColumn("previous", before)
        .select("host", "hour", "run", F.struct(*order).alias("place"), "endpoint", "previous")
    )


def session_pieces(requests: DataFrame, minutes: int = 30) -> DataFrame:
    """The pieces in ``numbered_requests`` with ``session``, a number that pieces of one session of a host share.

    ``previous`` is the endpoint that the piece before in the session ended with.
    """
    pieces = (
        requests.groupBy("host", "hour", F.col("run").alias("piece"))
        .agg(
            F.min("place.time").alias("first"),
            F.max("place.time").alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.min_by("endpoint", "place").alias("entry"),
            F.max_by("endpoint", "place").alias("exit"),
        )
    )
    before = F.lag("exit").over(Window.partitionBy("host", "session").orderBy("first"))
    return (
        _number_runs(pieces, ["host"], "first", "last", ["first"], minutes)
        .withColumnRenamed("run", "session")
        .withColumn("previous", before)
    )


def visitor_sessions(logs: DataFrame, minutes: int = 30) -> DataFrame:
    """Each host's requests as sessions, split where it was silent for over ``minutes``.

    Requests are ordered by time, then file and line. Returns ``host``,
    ``session_start``, ``session_end``, ``requests``, ``entry_endpoint`` and
    ``exit_endpoint``.
    """
    return (
        session_pieces(numbered_requests(logs, minutes), minutes)
        .groupBy("host", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n").alias("requests"),
            F.min_by("entry", "first").alias("entry_endpoint"),
            F.max_by("exit", "first").alias("exit_endpoint"),
        )
        .drop("session")
    )


def host_retention(logs: DataFrame) -> DataFrame:
    """For hosts first seen in each month, how many are active again so many months later.

    Returns ``first_month`` (its first day), ``months_later``, ``hosts`` and
    ``share``, their part of all hosts first seen in that month. Requests
    are reduced to one row per host and month before hosts are compared.
    """
    months = _visitors(logs).select("host", F.to_date(F.date_trunc("month", "time")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("host"))
    later = F.months_between("month", "first_month").cast("int")
    counts = (
        months.withColumn("first_month", first)
        .groupBy("first_month", later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("hosts"))
    )
    cohort = F.max(F.when(F.col("months_later") == 0, F.col("hosts"))).over(Window.partitionBy("first_month"))
    return counts.withColumn("share", F.col("hosts") / cohort)
