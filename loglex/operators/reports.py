"""Traffic, size, status, 404 and weekday reports over the clean access log.

The input of every report is the clean log (see
:func:`loglex.operators.parse.clean_logs`): ``host, method, endpoint,
protocol, status int, content_size bigint, time timestamp_ntz`` plus any
identifier columns. Reports that use the time leave rows with a null time
out. "Daily" means day of month by default, so the same day of different
months merges, which suits a log covering one month; ``grain="date"`` uses the
calendar date instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglex.functions.logfields import calendar_parts, iso_weekday, referrer
from loglex.functions.numeric import ratio
from loglex.operators.ranking import bottom_k, count_by, top_k

ROW_KEYS = ("log_file", "line_no")


def _timed(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("time").isNotNull())


def _day(logs: DataFrame, grain: str = "day") -> DataFrame:
    if grain == "day":
        return _timed(logs).withColumn("day", F.dayofmonth("time"))
    if grain == "date":
        return _timed(logs).withColumn("date", F.to_date("time"))
    raise ValueError(f"unknown grain {grain!r}; expected 'day' or 'date'")


# ---- filters -----------------------------------------------------------------

def non_ok_requests(logs: DataFrame) -> DataFrame:
    """Requests with any status but 200 (redirects and partial content included)."""
    return logs.where(F.col("status") != 200)


def not_found_requests(logs: DataFrame) -> DataFrame:
    """Requests answered with 404."""
    return logs.where(F.col("status") == 404)


# ---- size and status ---------------------------------------------------------

def describe_content_size(logs: DataFrame) -> DataFrame:
    """Five rows ``summary, content_size``: count, mean, stddev, min, max as text."""
    return logs.select("content_size").describe("content_size")


def content_size_stats(logs: DataFrame) -> DataFrame:
    """One row: ``min_, max_, mean_, std_`` (sample) and ``count_content_size``."""
    c = F.col("content_size")
    return logs.agg(
        F.min(c).alias("min_"),
        F.max(c).alias("max_"),
        F.avg(c).alias("mean_"),
        F.stddev_samp(c).alias("std_"),
        F.count(c).alias("count_content_size"),
    )


def status_counts(logs: DataFrame) -> DataFrame:
    """Requests per status, ascending by status."""
    return count_by(logs, "status").orderBy("status")


def distinct_status_count(logs: DataFrame) -> DataFrame:
    """One row ``count``: number of different statuses."""
    return logs.agg(F.count_distinct("status").alias("count"))


def statuses_by_frequency(logs: DataFrame) -> DataFrame:
    """Statuses from most to least frequent, ties by ascending status."""
    return count_by(logs, "status").orderBy(F.desc("count"), F.asc("status"))


def status_log_frequency(logs: DataFrame) -> DataFrame:
    """Per status its count and natural logarithm ``log_count``, ascending by status."""
    return count_by(logs, "status").withColumn("log_count", F.ln("count")).orderBy("status")


# ---- hosts and endpoints -----------------------------------------------------

def top_hosts(logs: DataFrame, n: int = 10) -> DataFrame:
    """Busiest hosts (``''`` is a host); works on the clean and the ingested schema."""
    return top_k(logs, "host", n)


def top_endpoints(logs: DataFrame, n: int = 20) -> DataFrame:
    """Most requested endpoints; query strings are part of the key."""
    return top_k(logs, "endpoint", n)


def top_non_ok_endpoints(logs: DataFrame, n: int = 10) -> DataFrame:
    """Endpoints with the most responses other than 200."""
    return top_k(non_ok_requests(logs), "endpoint", n)


def unique_host_count(logs: DataFrame) -> DataFrame:
    """One row ``count``: exact number of distinct hosts."""
    return logs.agg(F.count_distinct("host").alias("count"))


def approx_unique_hosts(logs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row ``approx_hosts``: HyperLogLog++ estimate of distinct hosts.

    Each task keeps a fixed-size sketch, so memory does not grow with the
    number of hosts; ``rsd`` is the target relative standard error.
    """
    return logs.agg(F.approx_count_distinct("host", rsd).alias("approx_hosts"))


def approx_daily_unique_hosts(logs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per day of month, estimated distinct hosts ``approx_hosts``; sorted by day."""
    return _day(logs).groupBy("day").agg(F.approx_count_distinct("host", rsd).alias("approx_hosts")).orderBy("day")


def top_bytes_endpoints(logs: DataFrame, n: int = 20) -> DataFrame:
    """Endpoints that served the most bytes: ``endpoint, bytes, requests``; ties by ascending endpoint.

    A missing size counts as 0, as everywhere in the clean log. Sums are
    decimals, which damaged sizes near 2^63 can't overflow. They are partial per task before the shuffle, and only a bounded heap of ``n``
    rows per task reaches the final merge.
    """
    return (
        logs.groupBy("endpoint")
        .agg(F.sum(F.col("content_size").cast("decimal(38,0)")).alias("bytes"), F.count(F.lit(1)).alias("requests"))
        .orderBy(F.desc("bytes"), F.asc("endpoint"))
        .limit(n)
    )


def top_referrers(lines: DataFrame, n: int = 20, line_col: str = "value") -> DataFrame:
    """Most frequent referrers of raw combined-format lines: ``referrer, count``; ties by ascending referrer.

    Takes raw lines, since the clean log has no referrer. Lines without a
    referrer field, and the placeholders ``-`` and ``''``, are left out.
    """
    refs = lines.select(referrer(line_col).alias("referrer")).where(~F.col("referrer").isin("", "-"))
    return top_k(refs, "referrer", n)


# ---- days --------------------------------------------------------------------

def host_days(logs: DataFrame, keys: Sequence[str] = ROW_KEYS) -> DataFrame:
    """Each timed request as ``keys..., host, day`` (day of month); duplicates kept."""
    return _day(logs).select(*keys, "host", "day")


def distinct_host_days(logs: DataFrame) -> DataFrame:
    """Distinct ``(host, day)`` pairs among timed requests."""
    return _day(logs).select("host", "day").distinct()


def daily_unique_hosts(logs: DataFrame) -> DataFrame:
    """Distinct hosts per day of month, as ``day, count``; sorted by day."""
    return _day(logs).groupBy("day").agg(F.count_distinct("host").alias("count")).orderBy("day")


def daily_requests(logs: DataFrame) -> DataFrame:
    """Requests per day of month, as ``day, total_reqs``; sorted by day."""
    return count_by(_day(logs), "day", name="total_reqs").orderBy("day")


def daily_requests_per_host(logs: DataFrame, grain: str = "day") -> DataFrame:
    """Per day: ``total_reqs``, distinct ``total_hosts`` and ``avg_reqs`` = their ratio.

    Joining a per-day count to a per-day distinct count on the day gives the
    same rows; one aggregation with both does it in one input pass.
    """
    key = "day" if grain == "day" else "date"
    return (
        _day(logs, grain)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("total_reqs"), F.count_distinct("host").alias("total_hosts"))
        .withColumn("avg_reqs", ratio("total_reqs", "total_hosts"))
        .orderBy(key)
    )


def approx_daily_requests_by_date(logs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per calendar date: exact ``total_reqs``, estimated ``approx_hosts`` and ``avg_reqs`` = their ratio.

    The exact distinct count of ``daily_requests_per_host`` groups by (date,
    host) before counting, which is a second aggregation level and a shuffle
    of every distinct pair; over a log spanning years that is most of the
    cost. A HyperLogLog sketch per date merges map-side like the request
    count, so both come out of one partial aggregate and one shuffle of one
    row per date and task. Sorted by date.
    """
    return (
        _day(logs, "date")
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("total_reqs"), F.approx_count_distinct("host", rsd).alias("approx_hosts"))
        .withColumn("avg_reqs", ratio("total_reqs", "approx_hosts"))
        .orderBy("date")
    )


def request_calendar_parts(logs: DataFrame, keys: Sequence[str] = ROW_KEYS) -> DataFrame:
    """Day of month, hour, year and ISO weekday of every timed request."""
    parts = calendar_parts("time")
    return _timed(logs).select(*keys, *[parts[p].alias(p) for p in ("day", "hour", "year", "day_of_week")])


def daily_status_classes(logs: DataFrame) -> DataFrame:
    """Per calendar date: requests, 2xx, 3xx, 4xx and 5xx counts and the error rate.

    ``error_rate`` is the share of 4xx and 5xx responses among the day's
    requests. Statuses outside 200..599 count only in ``requests``. Sorted by date.
    """
    status = F.col("status")

    def in_class(low: int) -> Column:
        return F.count_if(status.between(low, low + 99))

    return (
        _day(logs, "date")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            in_class(200).alias("ok"),
            in_class(300).alias("redirects"),
            in_class(400).alias("client_errors"),
            in_class(500).alias("server_errors"),
        )
        .withColumn("error_rate", ratio(F.col("client_errors") + F.col("server_errors"), "requests"))
        .orderBy("date")
    )


# ---- 404s --------------------------------------------------------------------

def not_found_total(logs: DataFrame) -> DataFrame:
    """One row ``count``: number of 404 responses (0 when none)."""
    return logs.agg(F.count_if(F.col("status") == 404).alias("count"))


def not_found_by_day(logs: DataFrame) -> DataFrame:
    """404s per day of month, ascending; days without 404s are absent."""
    return count_by(_day(not_found_requests(logs)), "day").orderBy("day")


def not_found_by_hour(logs: DataFrame) -> DataFrame:
    """404s per hour of day, summed over all days (a total, not an average)."""
    return count_by(_timed(not_found_requests(logs)).withColumn("hour", F.hour("time")), "hour").orderBy("hour")


def _not_found_years(logs: DataFrame) -> DataFrame:
    return _timed(not_found_requests(logs)).withColumn("year", F.year("time"))


def not_found_by_year(logs: DataFrame) -> DataFrame:
    """404s per year, latest year first."""
    return count_by(_not_found_years(logs), "year").orderBy(F.desc("year"))


def fewest_not_found_years(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` years with the fewest 404s among years that have any."""
    return bottom_k(_not_found_years(logs), "year", n)


def top_not_found_endpoints(logs: DataFrame, n: int = 20) -> DataFrame:
    """Endpoints with the most 404s."""
    return top_k(not_found_requests(logs), "endpoint", n)


def top_not_found_hosts(logs: DataFrame, n: int = 20) -> DataFrame:
    """Hosts with the most 404s."""
    return top_k(not_found_requests(logs), "host", n)


def top_not_found_days(logs: DataFrame, n: int = 3) -> DataFrame:
    """Days of month with the most 404s, ties by ascending day."""
    return top_k(_day(not_found_requests(logs)), "day", n)


# ---- weekdays ----------------------------------------------------------------

def weekday_endpoint_counts(logs: DataFrame) -> DataFrame:
    """Requests per ISO weekday and endpoint: ``day_of_week, endpoint, count``."""
    return count_by(_timed(logs).withColumn("day_of_week", iso_weekday("time")), "day_of_week", "endpoint")


def busiest_endpoint_by_weekday(logs: DataFrame) -> DataFrame:
    """Per weekday, every endpoint whose count equals that weekday's maximum.

    Written as ``rank() == 1``, so Spark adds a ``WindowGroupLimit`` on both
    sides of the shuffle to the weekday partitions: each task forwards only
    its locally top rows, and a weekday's full endpoint list is never moved.
    """
    return busiest_of_weekday_counts(weekday_endpoint_counts(logs))


def busiest_of_weekday_counts(counts: DataFrame) -> DataFrame:
    """Rows of ``day_of_week, endpoint, count`` that equal their weekday's maximum (all ties kept)."""
    w = Window.partitionBy("day_of_week").orderBy(F.desc("count"))
    return counts.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _weekday_maxima(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day_of_week").agg(F.max("count").alias("count"))


def busiest_endpoint_by_weekday_join(logs: DataFrame, match_weekday: bool = True) -> DataFrame:
    """Busiest endpoints per weekday via a semi join to the weekday maxima, sorted by weekday.

    The maxima have at most seven rows (one per ISO weekday), so they are
    broadcast. ``match_weekday=False`` matches on the count alone, which keeps
    any row equal to some weekday's maximum.
    """
    counts = weekday_endpoint_counts(logs)
    maxima = _weekday_maxima(counts)
    on = ["day_of_week", "count"] if match_weekday else ["count"]
    if not match_weekday:
        maxima = maxima.select("count").distinct()
    return (
        counts.join(F.broadcast(maxima), on, "left_semi")
        .select("day_of_week", "endpoint", "count")
        .orderBy("day_of_week", "endpoint")
    )


def busiest_endpoint_count_semijoin(logs: DataFrame) -> DataFrame:
    """Weekday endpoint counts equal to the maximum of any weekday, not only their own.

    A semi join on the count alone gives this wider result; it keeps every
    row that the per-weekday form keeps, plus rows of other weekdays that
    happen to reach the same count.
    """
    return busiest_endpoint_by_weekday_join(logs, match_weekday=False)


# ---- preview -----------------------------------------------------------------

def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ROW_KEYS) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a bounded top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def endpoint_size_percentiles(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per endpoint the responses with a size, and their sizes at 50, 95 and 99 percent: ``p50``, ``p95``, ``p99``.

    Percentiles are sizes that occurred, with ranks off by at most one part in
    ``accuracy``. They come from summaries that each task builds and Spark
    merges, so no endpoint's sizes are gathered or sorted in one place.
    """
    sizes = F.percentile_approx("content_size", [0.5, 0.95, 0.99], accuracy)
    return (
        logs.where(F.col("content_size") > 0)
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("responses"), sizes.alias("_sizes"))
        .select("endpoint", "responses", *[F.get("_sizes", F.lit(i)).alias(f"p{p}") for i, p in enumerate((50, 95, 99))])
    )
