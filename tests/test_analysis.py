"""The whole analysis reads its reports off shared aggregates; each must equal the standalone report."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglex.operators import parse
from loglex.operators import reports as r
from loglex.plans import access

STATS = ("min_", "max_", "mean_", "std_", "count_content_size")


def standalone(logs):
    """Every report computed on its own, in the long form of the analysis."""
    long = access._long
    stats = r.content_size_stats(logs).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("stat"), F.col(c).cast("double").alias("v")) for c in STATS]))
    )
    parts = [
        long(stats, "content_size_stats", ["stat"], "v"),
        long(r.status_counts(logs), "status_counts", ["status"], "count"),
        long(r.distinct_status_count(logs), "distinct_status_count", [], "count"),
        long(r.top_hosts(logs), "top_hosts", ["host"], "count"),
        long(r.top_endpoints(logs), "top_endpoints", ["endpoint"], "count"),
        long(r.top_non_ok_endpoints(logs), "top_non_ok_endpoints", ["endpoint"], "count"),
        long(r.top_bytes_endpoints(logs), "top_bytes_endpoints", ["endpoint"], "bytes"),
        long(r.unique_host_count(logs), "unique_host_count", [], "count"),
        long(r.daily_unique_hosts(logs), "daily_unique_hosts", ["day"], "count"),
        long(r.daily_requests_per_host(logs), "daily_avg_reqs_per_host", ["day"], "avg_reqs"),
        long(r.status_log_frequency(logs), "status_log_frequency", ["status"], r.status_log_frequency(logs).columns[-1]),
        long(r.daily_requests(logs), "daily_requests", ["day"], r.daily_requests(logs).columns[-1]),
        long(r.daily_requests_per_host(logs, "date"), "daily_requests_by_date", ["date"], "total_reqs"),
        long(r.daily_requests_per_host(logs, "date"), "daily_unique_hosts_by_date", ["date"], "total_hosts"),
        long(r.weekday_endpoint_counts(logs), "weekday_endpoint_counts", ["day_of_week", "endpoint"], "count"),
        long(r.not_found_total(logs), "not_found_total", [], "count"),
        long(r.top_not_found_endpoints(logs), "top_not_found_endpoints", ["endpoint"], "count"),
        long(r.top_not_found_hosts(logs), "top_not_found_hosts", ["host"], "count"),
        long(r.not_found_by_day(logs), "not_found_by_day", ["day"], "count"),
        long(r.top_not_found_days(logs), "top_not_found_days", ["day"], "count"),
        long(r.not_found_by_hour(logs), "not_found_by_hour", ["hour"], "count"),
        long(r.not_found_by_year(logs), "not_found_by_year", ["year"], "count"),
        long(r.fewest_not_found_years(logs), "fewest_not_found_years", ["year"], "count"),
        long(r.busiest_endpoint_by_weekday(logs), "busiest_endpoint_by_weekday", ["day_of_week", "endpoint"], "count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows(df):
    return Counter((x.report, x.key, round(x.value, 9)) for x in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_aggregates_equal_separate_reports(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    logs = parse.clean_logs(spark.read.parquet(os.path.join(tables, "access_lines.parquet"))).persist()
    try:
        got, want = rows(access.analysis_reports(logs)), rows(standalone(logs))
        assert set(k[0] for k in got) == set(k[0] for k in want)
        assert got == want
    finally:
        logs.unpersist()


def test_made_up_log_with_ties_and_no_404(spark):
    # Made-up clean rows: equal counts for two hosts, no 404 at all, one row without time.
    rows_in = [
        ("h1", "GET", "/a", "HTTP/1.0", 200, 10, "2023-01-02 10:00:00"),
        ("h2", "GET", "/b", "HTTP/1.0", 302, 0, "2023-01-02 11:00:00"),
        ("h2", "GET", "/a", "HTTP/1.0", 200, 5, None),
        ("h1", "GET", "/b", "", 500, 7, "2023-01-03 11:00:00"),
    ]
    logs = spark.createDataFrame(
        rows_in, "host string, method string, endpoint string, protocol string, status int, content_size bigint, t string"
    ).withColumn("time", F.to_timestamp_ntz("t")).drop("t")
    assert rows(access.analysis_reports(logs)) == rows(standalone(logs))


def test_stored_rollups_give_the_same_reports(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    logs = parse.clean_logs(spark.read.parquet(os.path.join(tables, "access_lines.parquet")))

    def store(name, df):
        path = os.path.join(scratch, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    assert rows(access.analysis_reports(logs, store)) == rows(access.analysis_reports(logs))
