"""Loading log files into a table partitioned by date (made-up lines)."""

import pytest

from loglex.sources import partitioned
from loglex.sources.partitioned import load_deliveries, loaded_requests, loaded_rows, quarantined_lines

LINES = [
    ("a.gz", 1, '10.1.2.3 - - [05/Mar/2024:10:20:30 -0400] "GET /a HTTP/1.1" 200 1234'),
    ("a.gz", 2, '10.1.2.3 - - [05/Mar/2024:10:20:30 -0400] "GET /a HTTP/1.1" 200 1234'),
    ("a.gz", 3, None),
    ("b.gz", 1, '10.1.2.3 - - [06/Mar/2024:10:20:30 -0400] "GET /b HTTP/1.1" 404 -'),
    ("b.gz", 2, '10.1.2.3 - - [00/000/0000:00:00:00 +0000] "GET /b HTTP/1.1" 404 -'),
    ("b.gz", 3, "no request at all"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "log_file string, line_no bigint, value string")


def held(spark, table):
    requests = [(r.log_file, r.line_no, str(r.date), r.endpoint) for r in loaded_requests(spark, table).collect()]
    return sorted(requests), sorted((r.log_file, r.line_no) for r in quarantined_lines(spark, table).collect())


ALL = (
    [("a.gz", 1, "2024-03-05", "/a"), ("a.gz", 2, "2024-03-05", "/a"), ("b.gz", 1, "2024-03-06", "/b")],
    [("a.gz", 3), ("b.gz", 2), ("b.gz", 3)],
)


def test_deliveries_count_once_in_any_order(spark, scratch, lines):
    load_deliveries(lines.where("log_file = 'b.gz'"), f"{scratch}/table")
    load_deliveries(lines, f"{scratch}/table")
    load_deliveries(lines, f"{scratch}/table")
    load_deliveries(lines.limit(0), f"{scratch}/table")
    assert held(spark, f"{scratch}/table") == ALL
    texts = {r.value for r in quarantined_lines(spark, f"{scratch}/table").collect()}
    assert texts == {None, LINES[4][2], LINES[5][2]}


def test_a_load_that_failed_half_way_is_not_read_and_can_run_again(spark, scratch, lines, monkeypatch):
    load_deliveries(lines.where("log_file = 'a.gz'"), f"{scratch}/table")
    with monkeypatch.context() as m:
        # the rows are written, but the load ends before it is recorded
        m.setattr(partitioned, "read_by_date", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_deliveries(lines, f"{scratch}/table")
    assert loaded_rows(spark, f"{scratch}/table").count() == 3
    load_deliveries(lines, f"{scratch}/table")
    assert held(spark, f"{scratch}/table") == ALL


def test_a_day_is_read_without_the_others(spark, scratch, lines):
    load_deliveries(lines, f"{scratch}/table")
    day = loaded_requests(spark, f"{scratch}/table").where("date = date'2024-03-06'")
    assert [r.endpoint for r in day.collect()] == ["/b"]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan or "PartitionFilters: [isnotnull(part" in plan
