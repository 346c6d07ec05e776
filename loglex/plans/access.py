"""Batch access-log jobs: parsing, audits, cleaning and every report of the analysis.

The raw input is the ``access_lines`` table (``log_file, line_no, value``):
one row per line of the gzip log files. Report jobs build the clean log
lazily from it, so Catalyst keeps only the field searches a report needs;
:func:`access_log_analysis` instead parses every line once into a stored
clean table (with the quarantined lines beside it), stores two aggregates of
that table and reads every report off them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglex.functions.logfields import LENIENT_FIELDS, clf_wall_clock, iso_weekday
from loglex.functions.numeric import ratio
from loglex.operators import arrival, parse, quality, reports, visits
from loglex.operators.ranking import rank_counts
from loglex.operators.sampling import keyed_sample
from loglex.plans.tables import load
from loglex.workspace import fresh_path


def access_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "access_lines")


def clean_log(spark: SparkSession, tables: str) -> DataFrame:
    """The clean log, built lazily from the raw lines."""
    return parse.clean_logs(access_lines(spark, tables))


# ---- parsing and time --------------------------------------------------------

def parse_access_lenient(spark: SparkSession, tables: str) -> DataFrame:
    return parse.parse_lenient(access_lines(spark, tables))


def parse_access_strict(spark: SparkSession, tables: str) -> DataFrame:
    return parse.parse_strict(access_lines(spark, tables))


def parse_access_narrow(spark: SparkSession, tables: str) -> DataFrame:
    return parse.parse_narrow(access_lines(spark, tables))


def _timed_lines(spark: SparkSession, tables: str, utc: bool) -> DataFrame:
    lines = access_lines(spark, tables)
    ts = parse.lenient_fields("value")["timestamp"]
    stamped = lines.select("log_file", "line_no", ts.alias("timestamp")).where(F.col("timestamp") != "")
    return parse.with_request_time(stamped, utc=utc, keep_text=True)


def request_time(spark: SparkSession, tables: str) -> DataFrame:
    return _timed_lines(spark, tables, utc=False)


def request_time_utc(spark: SparkSession, tables: str) -> DataFrame:
    return _timed_lines(spark, tables, utc=True).withColumnRenamed("time", "time_utc")


def late_line_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per log file, lines that arrive earlier in time than lines before them, and by how much.

    Times are compared in UTC, so lines written under different offsets
    order correctly. The parsed times are stored once, since the profile reads them twice.
    """
    path = fresh_path(spark, "line-times")
    _timed_lines(spark, tables, utc=True).select("log_file", "line_no", "time").write.parquet(path)
    return arrival.late_line_profile(spark.read.parquet(path))


# ---- audits ------------------------------------------------------------------

def null_line_count(spark: SparkSession, tables: str) -> DataFrame:
    return quality.null_line_count(access_lines(spark, tables))


def incomplete_parsed_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.incomplete_rows(parse_access_lenient(spark, tables))


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    return quality.rejected_lines(access_lines(spark, tables))


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    return quality.cleaning_null_profile(access_lines(spark, tables))


def table_shape(spark: SparkSession, tables: str) -> DataFrame:
    return quality.cleaning_table_shape(access_lines(spark, tables))


def blank_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    return quality.blank_field_profile(parse_access_lenient(spark, tables))


def keyed_request_sample(spark: SparkSession, tables: str) -> DataFrame:
    return keyed_sample(access_lines(spark, tables), ["log_file", "line_no"], fraction=0.01, seed=123)


# ---- the cleaning job ----------------------------------------------------------

@dataclass
class CleanRun:
    """What one cleaning run stored and measured."""

    clean: DataFrame
    rejected: DataFrame
    null_profile: DataFrame


def _stage_null_metrics(stage: str) -> list:
    """Null counts of the lenient fields at one cleaning stage, over the parsed rows of one pass."""
    kept = F.col("status").isNotNull()
    out = []
    for c in LENIENT_FIELDS:
        isnull = F.col(c).isNull()
        if stage == "parsed":
            m = F.count_if(isnull)
        elif stage == "size_filled" and c == "content_size":
            m = F.lit(0).cast("bigint")
        else:
            m = F.count_if(kept & isnull)
        out.append(m.alias(c))
    return out


def prepare_clean_log(lines: DataFrame, output: str) -> CleanRun:
    """Clean raw lines and quarantine rejected ones in one pass, into the new table at ``output``.

    Every line is parsed once. Lines with a status become clean rows (size
    filled with 0, request time converted); non-null lines without one keep
    their text and salvaged fields as rejected rows; null lines go nowhere.
    Both kinds are written together as one table with a ``part`` column
    (``clean`` / ``rejected``), so the raw log is scanned once; each is read
    back with a filter on ``part`` that reaches the Parquet reader. The
    table is not partitioned by ``part``, because a partitioned write sorts
    every task's rows before writing them. Null counts of the three stages
    (parsed, status dropped, size filled) are collected with ``observe``
    during the same write. ``output`` must be a new path: the write fails
    rather than delete an existing table.
    """
    spark = lines.sparkSession
    stages = [Observation(f"nulls_{s}") for s in quality.CLEANING_STAGES]
    parsed = parse.parse_lenient(lines, keep_line=True)
    for stage, obs in zip(quality.CLEANING_STAGES, stages):
        parsed = parsed.observe(obs, *_stage_null_metrics(stage))
    kept = F.col("status").isNotNull()
    others = [c for c in lines.columns if c != "value"]
    rows = parsed.where(F.col("value").isNotNull()).select(
        *others,
        "host", "method", "endpoint", "protocol", "status",
        F.when(kept, F.coalesce("content_size", F.lit(0).cast("bigint"))).otherwise(F.col("content_size")).alias("content_size"),
        F.when(kept, clf_wall_clock("timestamp")).alias("time"),
        F.when(~kept, F.col("timestamp")).alias("timestamp"),
        F.when(~kept, F.col("value")).alias("value"),
        F.when(kept, F.lit("clean")).otherwise(F.lit("rejected")).alias("part"),
    )
    rows.write.mode("errorifexists").parquet(output)
    stored = spark.read.parquet(output)
    clean = stored.where(F.col("part") == "clean").select(*others, *parse.CLEAN_FIELDS)
    rejected = stored.where(F.col("part") == "rejected").select(*others, *LENIENT_FIELDS, "value")
    profile_rows = [
        (stage, c, int(obs.get[c]))
        for stage, obs in zip(quality.CLEANING_STAGES, stages)
        for c in LENIENT_FIELDS
    ]
    profile = spark.createDataFrame(profile_rows, "stage string, column string, nulls bigint")
    return CleanRun(clean, rejected, profile)


def clean_access_log(spark: SparkSession, tables: str) -> DataFrame:
    """Run the cleaning job into a fresh folder and return the stored clean table."""
    return prepare_clean_log(access_lines(spark, tables), fresh_path(spark, "clean_log")).clean


# ---- reports -----------------------------------------------------------------

def busiest_endpoint_by_weekday(spark, tables):
    return reports.busiest_endpoint_by_weekday(clean_log(spark, tables))


def busiest_endpoint_by_weekday_join(spark, tables):
    return reports.busiest_endpoint_by_weekday_join(clean_log(spark, tables))


def busiest_endpoint_count_semijoin(spark, tables):
    return reports.busiest_endpoint_count_semijoin(clean_log(spark, tables))


def weekday_endpoint_counts(spark, tables):
    return reports.weekday_endpoint_counts(clean_log(spark, tables))


def describe_content_size(spark, tables):
    return reports.describe_content_size(clean_log(spark, tables))


def content_size_stats(spark, tables):
    return reports.content_size_stats(clean_log(spark, tables))


def status_counts(spark, tables):
    return reports.status_counts(clean_log(spark, tables))


def distinct_status_count(spark, tables):
    return reports.distinct_status_count(clean_log(spark, tables))


def statuses_by_frequency(spark, tables):
    return reports.statuses_by_frequency(clean_log(spark, tables))


def status_log_frequency(spark, tables):
    return reports.status_log_frequency(clean_log(spark, tables))


def top_hosts(spark, tables):
    return reports.top_hosts(clean_log(spark, tables), 10)


def top_endpoints(spark, tables):
    return reports.top_endpoints(clean_log(spark, tables), 20)


def non_ok_requests(spark, tables):
    return reports.non_ok_requests(clean_log(spark, tables))


def top_non_ok_endpoints(spark, tables):
    return reports.top_non_ok_endpoints(clean_log(spark, tables), 10)


def unique_host_count(spark, tables):
    return reports.unique_host_count(clean_log(spark, tables))


def approx_unique_hosts(spark, tables):
    return reports.approx_unique_hosts(clean_log(spark, tables))


def approx_daily_unique_hosts(spark, tables):
    return reports.approx_daily_unique_hosts(clean_log(spark, tables))


def host_days(spark, tables):
    return reports.host_days(clean_log(spark, tables))


def distinct_host_days(spark, tables):
    return reports.distinct_host_days(clean_log(spark, tables))


def daily_unique_hosts(spark, tables):
    return reports.daily_unique_hosts(clean_log(spark, tables))


def daily_requests(spark, tables):
    return reports.daily_requests(clean_log(spark, tables))


def daily_requests_per_host(spark, tables):
    return reports.daily_requests_per_host(clean_log(spark, tables))


def daily_requests_by_date(spark, tables):
    return reports.daily_requests_per_host(clean_log(spark, tables), grain="date")


def approx_daily_requests_by_date(spark, tables):
    return reports.approx_daily_requests_by_date(clean_log(spark, tables))


def not_found_requests(spark, tables):
    return reports.not_found_requests(clean_log(spark, tables))


def not_found_total(spark, tables):
    return reports.not_found_total(clean_log(spark, tables))


def not_found_by_day(spark, tables):
    return reports.not_found_by_day(clean_log(spark, tables))


def not_found_by_hour(spark, tables):
    return reports.not_found_by_hour(clean_log(spark, tables))


def not_found_by_year(spark, tables):
    return reports.not_found_by_year(clean_log(spark, tables))


def top_not_found_endpoints(spark, tables):
    return reports.top_not_found_endpoints(clean_log(spark, tables), 20)


def top_not_found_hosts(spark, tables):
    return reports.top_not_found_hosts(clean_log(spark, tables), 20)


def top_not_found_days(spark, tables):
    return reports.top_not_found_days(clean_log(spark, tables), 3)


def fewest_not_found_years(spark, tables):
    return reports.fewest_not_found_years(clean_log(spark, tables), 10)


def top_bytes_endpoints(spark, tables):
    return reports.top_bytes_endpoints(clean_log(spark, tables), 20)


def top_referrers(spark, tables):
    return reports.top_referrers(access_lines(spark, tables), 20)


def daily_status_classes(spark, tables):
    return reports.daily_status_classes(clean_log(spark, tables))


def visitor_sessions(spark, tables):
    return visits.visitor_sessions(clean_log(spark, tables))


def host_retention(spark, tables):
    return visits.host_retention(clean_log(spark, tables))


def request_calendar_parts(spark, tables):
    return reports.request_calendar_parts(clean_log(spark, tables))


def log_preview(spark, tables):
    return reports.preview(clean_log(spark, tables), 10)


# ---- the whole analysis ------------------------------------------------------

def _long(df: DataFrame, report: str, key_cols: list[str], value_col: str) -> DataFrame:
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]) if key_cols else F.lit("")
    return df.select(F.lit(report).alias("report"), key.alias("key"), F.col(value_col).cast("double").alias("value"))


def _ranked(counts: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    """Top ``n`` keys by one count column of a shared aggregate, among keys where it is positive."""
    c = counts.where(F.col(count_col) > 0).select(key, F.col(count_col).alias("count"))
    return rank_counts(c, key, n)


def endpoint_rollup(logs: DataFrame) -> DataFrame:
    """Requests, failures, 404s and bytes per endpoint and ISO weekday (null without a time)."""
    status = F.col("status")
    return logs.groupBy(iso_weekday(F.col("time")).alias("day_of_week"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status != 200).alias("non_ok"),
        F.count_if(status == 404).alias("not_found"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).alias("bytes"),
    )


def host_rollup(logs: DataFrame) -> DataFrame:
    """Requests and 404s per host and date (null without a time).

    Distinct hosts of a date are its rows here, so no report needs to compare
    the hosts of all requests again.
    """
    return logs.groupBy(F.to_date("time").alias("date"), "host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 404).alias("not_found")
    )


def outcome_rollup(logs: DataFrame) -> DataFrame:
    """Requests per status; those of timed 404s also per ``hour`` and ``year``, which are null elsewhere."""
    missing = F.col("time").isNotNull() & (F.col("status") == 404)
    return logs.groupBy(
        "status", F.when(missing, F.hour("time")).alias("hour"), F.when(missing, F.year("time")).alias("year")
    ).agg(F.count(F.lit(1)).alias("count"))


def analysis_reports(logs: DataFrame, store=None) -> DataFrame:
    """Every report of the batch analysis in one long table ``report, key, value``.

    All reports but the size statistics are read off :func:`endpoint_rollup`,
    :func:`host_rollup` and :func:`outcome_rollup`. ``store(name, df) ->
    DataFrame`` should write each rollup and return the stored copy: then the
    clean log is scanned four times in all and the reports read the small
    stored tables. Without ``store`` the plan stays lazy, and Catalyst prunes
    each report's copy of the rollups separately, so each report scans the log
    again. Either way the rows equal those of the separate report functions in
    :mod:`loglex.operators.reports`.
    """
    endpoints, hosts, outcomes = endpoint_rollup(logs), host_rollup(logs), outcome_rollup(logs)
    if store is not None:
        endpoints, hosts, outcomes = store("endpoints", endpoints), store("hosts", hosts), store("outcomes", outcomes)

    def total(*names: str) -> list[Column]:
        return [F.sum(n).alias(n) for n in names]

    by_endpoint = endpoints.groupBy("endpoint").agg(*total("requests", "non_ok", "not_found", "bytes"))
    weekday_counts = endpoints.where(F.col("day_of_week").isNotNull()).select(
        "day_of_week", "endpoint", F.col("requests").alias("count")
    )
    by_host = hosts.groupBy("host").agg(*total("requests", "not_found"))
    timed = hosts.where(F.col("date").isNotNull())
    by_date = timed.groupBy("date").agg(F.sum("requests").alias("total_reqs"), F.count("host").alias("total_hosts"))
    by_day = timed.groupBy(F.dayofmonth("date").alias("day")).agg(
        F.sum("requests").alias("total_reqs"), F.count_distinct("host").alias("total_hosts"), *total("not_found")
    )
    by_status = outcomes.groupBy("status").agg(*total("count"))
    nf_hour_year = outcomes.where(F.col("hour").isNotNull())
    nf_year = nf_hour_year.groupBy("year").agg(*total("count"))
    size_stats = reports.content_size_stats(logs)

    parts = [
        _long(size_stats.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("stat"), F.col(c).cast("double").alias("v"))
            for c in ("min_", "max_", "mean_", "std_", "count_content_size")
        ]))), "content_size_stats", ["stat"], "v"),
        _long(by_status.orderBy("status"), "status_counts", ["status"], "count"),
        _long(by_status.agg(F.count(F.lit(1)).alias("count")), "distinct_status_count", [], "count"),
        _long(_ranked(by_host, "host", "requests", 10), "top_hosts", ["host"], "count"),
        _long(_ranked(by_endpoint, "endpoint", "requests", 20), "top_endpoints", ["endpoint"], "count"),
        _long(_ranked(by_endpoint, "endpoint", "non_ok", 10), "top_non_ok_endpoints", ["endpoint"], "count"),
        _long(
            by_endpoint.orderBy(F.desc("bytes"), F.asc("endpoint")).limit(20),
            "top_bytes_endpoints", ["endpoint"], "bytes",
        ),
        _long(by_host.agg(F.count("host").alias("count")), "unique_host_count", [], "count"),
        _long(by_status.select("status", F.ln("count").alias("log")), "status_log_frequency", ["status"], "log"),
        _long(by_day, "daily_requests", ["day"], "total_reqs"),
        _long(by_date, "daily_requests_by_date", ["date"], "total_reqs"),
        _long(by_date, "daily_unique_hosts_by_date", ["date"], "total_hosts"),
        _long(weekday_counts, "weekday_endpoint_counts", ["day_of_week", "endpoint"], "count"),
        _long(by_day.select("day", F.col("total_hosts").alias("count")), "daily_unique_hosts", ["day"], "count"),
        _long(
            by_day.select("day", ratio("total_reqs", "total_hosts").alias("avg_reqs")),
            "daily_avg_reqs_per_host", ["day"], "avg_reqs",
        ),
        _long(
            by_status.agg(F.coalesce(F.sum(F.when(F.col("status") == 404, F.col("count"))), F.lit(0)).alias("count")),
            "not_found_total", [], "count",
        ),
        _long(_ranked(by_endpoint, "endpoint", "not_found", 20), "top_not_found_endpoints", ["endpoint"], "count"),
        _long(_ranked(by_host, "host", "not_found", 20), "top_not_found_hosts", ["host"], "count"),
        _long(
            by_day.where(F.col("not_found") > 0).select("day", F.col("not_found").alias("count")),
            "not_found_by_day", ["day"], "count",
        ),
        _long(_ranked(by_day, "day", "not_found", 3), "top_not_found_days", ["day"], "count"),
        _long(
            nf_hour_year.groupBy("hour").agg(F.sum("count").alias("count")), "not_found_by_hour", ["hour"], "count"
        ),
        _long(nf_year, "not_found_by_year", ["year"], "count"),
        _long(nf_year.orderBy(F.asc("count"), F.asc("year")).limit(10), "fewest_not_found_years", ["year"], "count"),
        _long(
            reports.busiest_of_weekday_counts(weekday_counts),
            "busiest_endpoint_by_weekday", ["day_of_week", "endpoint"], "count",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def access_log_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the access log once into a stored table, store its rollups, then read every report off them."""
    run = prepare_clean_log(access_lines(spark, tables), fresh_path(spark, "clean_log"))
    audits = run.null_profile.select(
        F.lit("null_profile").alias("report"),
        F.concat_ws("|", "stage", "column").alias("key"),
        F.col("nulls").cast("double").alias("value"),
    )

    def store(name: str, df: DataFrame) -> DataFrame:
        path = fresh_path(spark, f"analysis_{name}")
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    return analysis_reports(run.clean, store).unionByName(audits)
