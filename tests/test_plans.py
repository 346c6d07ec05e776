"""Row order of sorted results, and physical plans: JVM-only evaluation and bounded top-k."""

import contextlib
import io

import pytest

from loglex.plans.oracle import oracle_queries
from test_oracle import job

ASC, DESC = 1, -1

# Job -> the sort it promises, as (column, direction) pairs.
ORDERED = {
    "status_counts": [("status", ASC)],
    "statuses_by_frequency": [("count", DESC), ("status", ASC)],
    "status_log_frequency": [("status", ASC)],
    "top_hosts": [("count", DESC), ("host", ASC)],
    "top_endpoints": [("count", DESC), ("endpoint", ASC)],
    "top_non_ok_endpoints": [("count", DESC), ("endpoint", ASC)],
    "top_not_found_endpoints": [("count", DESC), ("endpoint", ASC)],
    "top_not_found_hosts": [("count", DESC), ("host", ASC)],
    "top_not_found_days": [("count", DESC), ("day", ASC)],
    "top_bytes_endpoints": [("bytes", DESC), ("endpoint", ASC)],
    "top_referrers": [("count", DESC), ("referrer", ASC)],
    "fewest_not_found_years": [("count", ASC), ("year", ASC)],
    "not_found_by_year": [("year", DESC)],
    "not_found_by_day": [("day", ASC)],
    "not_found_by_hour": [("hour", ASC)],
    "daily_unique_hosts": [("day", ASC)],
    "daily_requests": [("day", ASC)],
    "daily_requests_per_host": [("day", ASC)],
    "daily_requests_by_date": [("date", ASC)],
    "daily_status_classes": [("date", ASC)],
    "busiest_endpoint_by_weekday_join": [("day_of_week", ASC), ("endpoint", ASC)],
    "busiest_endpoint_count_semijoin": [("day_of_week", ASC), ("endpoint", ASC)],
    "log_preview": [("log_file", ASC), ("line_no", ASC)],
    "response_code_distribution": [("count", DESC), ("response_code", ASC)],
    "method_distribution": [("count", DESC), ("method", ASC)],
    "top_ingested_hosts": [("count", DESC), ("host", ASC)],
    "top_words": [("count", DESC), ("word", ASC)],
    "top_long_words": [("count", DESC), ("word", DESC)],
    "top_words_overall": [("count", DESC), ("word", DESC)],
    "top_long_words_alphabetical": [("count", DESC), ("word", ASC)],
    "top_words_from_stored_counts": [("count", DESC), ("word", DESC)],
    "partition_completion": [("partition", ASC)],
}

TOP_K = [
    "top_hosts", "top_endpoints", "top_non_ok_endpoints", "top_not_found_endpoints", "top_not_found_hosts",
    "top_not_found_days", "top_bytes_endpoints", "top_referrers", "fewest_not_found_years", "log_preview", "top_ingested_hosts",
    "top_words", "top_long_words", "top_words_overall", "top_long_words_alphabetical",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _key(row, order):
    return tuple(row[c] for c, _ in order)


def _in_order(rows, order):
    for a, b in zip(rows, rows[1:]):
        for c, d in order:
            if a[c] == b[c]:
                continue
            if (a[c] < b[c]) != (d == ASC):
                return False
            break
    return True


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_promised_order(spark, sf001, name):
    rows = job(name)(spark, sf001).collect()
    assert rows, "no rows to check the order of"
    assert _in_order(rows, ORDERED[name]), [_key(r, ORDERED[name]) for r in rows[:10]]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", TOP_K)
def test_global_top_k_is_a_bounded_heap(spark, sf0001, name):
    assert "TakeOrderedAndProject" in plan_text(job(name)(spark, sf0001))


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(job(name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in text]


def test_kmeans_finds_separated_blobs(spark):
    from pyspark.ml.linalg import Vectors

    from loglex.operators import clustering as cl

    # Made-up points: three tight blobs of sizes 30, 20 and 10; the smallest lies far from the other two,
    # so the first two-way split of bisecting k-means separates it and the larger remainder is split next.
    centres = [(0.0, 0.0, 0.0), (100.0, 0.0, 0.0), (1000.0, 1000.0, 500.0)]
    pts = []
    for (x, y, z), size in zip(centres, (30, 20, 10)):
        pts += [(Vectors.dense([x + (i % 3) * 0.1, y + (i % 5) * 0.1, z]),) for i in range(size)]
    df = spark.createDataFrame(pts, ["features"]).repartition(2)
    for fit in (lambda d: cl.fit_kmeans(d, 3, 123), lambda d: cl.fit_bisecting_kmeans(d, 3, 1)):
        summary = cl.cluster_summary(cl.assign_clusters(fit(df), df)).collect()
        assert sorted(r["size"] for r in summary) == [10, 20, 30]
        got = sorted((round(r.center_ip_num), round(r.center_response_code), round(r.center_content_size)) for r in summary)
        assert got == sorted((round(x), round(y), round(z)) for x, y, z in centres)
