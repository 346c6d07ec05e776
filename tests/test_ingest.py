"""Batch append to the ingested table and the post-ingest reports (made-up log lines)."""

from collections import Counter

from loglex.plans.ingest import INGEST_FIELDS, append_access_lines, ingest_report, method_distribution
from loglex.sources.files import append_parquet

# Made-up earlier rows of the ingested table, including one unparsed line.
EARLIER = [
    ("10.0.0.1", "01/Jan/2023:00:00:01 +0000", "GET", "/a", "HTTP/1.0", "200"),
    ("", "", "", "", "", ""),
]
# Made-up raw lines: strict match, request without protocol, damaged, null.
LINES = [
    ('10.0.0.2 - - [02/Jan/2023:10:00:00 -0500] "POST /b HTTP/1.1" 404 12',),
    ('gw - bob [02/Jan/2023:10:00:01 +0100] "get /c" 200 -',),
    ("broken line",),
    (None,),
]


def test_append_keeps_earlier_rows_and_parses_new_ones(spark, scratch):
    target = f"{scratch}/ingested"
    append_parquet(spark.createDataFrame(EARLIER, ", ".join(f"{c} string" for c in INGEST_FIELDS)), target)
    append_access_lines(spark.createDataFrame(LINES, "value string"), target)
    stored = spark.read.parquet(target)
    assert stored.columns == list(INGEST_FIELDS)
    assert Counter(tuple(r) for r in stored.collect()) == Counter(EARLIER + [
        ("10.0.0.2", "02/Jan/2023:10:00:00 -0500", "POST", "/b", "HTTP/1.1", "404"),
        ("gw", "02/Jan/2023:10:00:01 +0100", "get", "/c", "", "200"),
        ("", "", "", "", "", ""),
    ])


def test_reports_count_every_row(spark):
    rows = EARLIER + EARLIER + [("h", "t", "get", "/x", "", "500")]
    logs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in INGEST_FIELDS))
    methods = [tuple(r) for r in method_distribution(logs).collect()]
    assert methods == [("", 2), ("GET", 2), ("get", 1)]
    report = Counter((r.report, r.key, r["count"]) for r in ingest_report(logs).collect())
    assert report[("top_hosts", "10.0.0.1", 2)] == 1
    assert report[("response_codes", "500", 1)] == 1
    assert sum(c for (rep, _, c) in report if rep == "methods") == 5
