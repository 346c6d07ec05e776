"""Field extraction on hand-made access lines (all lines are made up for the tests)."""

import datetime as dt

import pytest

from loglex.operators import parse, quality

GOOD = '10.1.2.3 - - [05/Mar/2024:10:20:30 -0400] "GET /a.html HTTP/1.1" 200 1234'
LINES = [
    ("good", GOOD),
    ("combined", GOOD + ' "https://www.example.com/" "agent/1.0"'),
    ("cr", GOOD + "\r"),
    ("lead", " " + GOOD),
    ("tab", GOOD.replace(" ", "\t", 1)),
    ("user3", '10.1.2.3 - 123 [05/Mar/2024:10:20:30 -0400] "GET /a HTTP/1.0" 404 99'),
    ("big", '10.1.2.3 - - [05/Mar/2024:10:20:30 +0530] "GET /b HTTP/1.0" 200 3000000000'),
    ("dash", 'gw - - [05/Mar/2024:10:20:30 -0500] "POST /c" 302 -'),
    ("zero", 'host.example.com - - [00/000/0000:00:00:00 +0000] "GET / HTTP/1.1" 200 5'),
    ("trunc", '10.1.2.3 - - [05/Mar/2024:10:20'),
    ("hostonly", "www.example.com"),
    ("blank", ""),
    ("null", None),
    ("space", '10.1.2.3 - - [05/Mar/2024:10:20:30 -0400] "GET /x y HTTP/1.1" 200 7'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(k, v) for k, v in LINES], "key string, value string")


def _by_key(df):
    return {r["key"]: r.asDict() for r in df.collect()}


def test_lenient_fields(lines):
    got = _by_key(parse.parse_lenient(lines))
    assert got["good"] == {
        "key": "good", "host": "10.1.2.3", "timestamp": "05/Mar/2024:10:20:30 -0400", "method": "GET",
        "endpoint": "/a.html", "protocol": "HTTP/1.1", "status": 200, "content_size": 1234,
    }
    assert got["combined"]["content_size"] is None  # the line ends with the agent
    assert got["combined"]["status"] == 200
    assert got["cr"]["content_size"] == 1234  # a final line terminator is ignored
    assert got["lead"]["host"] == ""  # the host must start the line
    assert got["tab"]["host"] == "10.1.2.3"  # a tab is white space too
    assert got["user3"]["status"] == 123  # first three-digit token wins
    assert got["big"]["content_size"] == 3000000000
    assert got["dash"]["host"] == "" and got["dash"]["protocol"] == "" and got["dash"]["content_size"] is None
    assert got["dash"]["method"] == "POST" and got["dash"]["endpoint"] == "/c"
    # a space inside the URL leaves no quoted request the pattern accepts
    assert got["space"]["method"] == "" and got["space"]["endpoint"] == "" and got["space"]["status"] == 200
    assert got["trunc"]["timestamp"] == "" and got["trunc"]["status"] is None
    assert got["blank"]["host"] == "" and got["blank"]["status"] is None
    assert all(got["null"][f] is None for f in ("host", "timestamp", "method", "status", "content_size"))


def test_strict_fields(lines):
    got = _by_key(parse.parse_strict(lines))
    assert got["good"] == {
        "key": "good", "host": "10.1.2.3", "date_time": "05/Mar/2024:10:20:30 -0400", "method": "GET",
        "endpoint": "/a.html", "protocol": "HTTP/1.1", "response_code": "200",
    }
    assert got["combined"]["response_code"] == "200"
    assert got["cr"]["response_code"] == "200"
    for blanked in ("lead", "tab", "trunc", "hostonly", "blank"):
        assert set(v for k, v in got[blanked].items() if k != "key") == {""}, blanked
    assert got["dash"]["host"] == "gw" and got["dash"]["protocol"] == "" and got["dash"]["response_code"] == "302"
    assert got["user3"]["response_code"] == "404"
    assert got["zero"]["date_time"] == "00/000/0000:00:00:00 +0000"
    assert all(v is None for k, v in got["null"].items() if k != "key")
    narrow = parse.parse_narrow(lines)
    assert narrow.columns == ["key", "host", "method", "response_code"]


def test_request_time(spark):
    df = spark.createDataFrame(
        [("05/Mar/2024:10:20:30 -0400",), ("05/Mar/2024:10:20:30 +0530",), ("00/000/0000:00:00:00 +0000",),
         ("31/Feb/2024:10:20:30 -0400",), ("05/mar/2024:10:20:30 -0400",), ("05/Mar/2024:10:20:60 -0400",), ("",)],
        "timestamp string",
    )
    wall = [r["time"] for r in parse.with_request_time(df, keep_text=True).collect()]
    utc = [r["time"] for r in parse.with_request_time(df, utc=True, keep_text=True).collect()]
    assert wall[:2] == [dt.datetime(2024, 3, 5, 10, 20, 30)] * 2
    assert wall[2:] == [None] * 5
    assert utc[0] == dt.datetime(2024, 3, 5, 14, 20, 30)
    assert utc[1] == dt.datetime(2024, 3, 5, 4, 50, 30)
    assert utc[2:] == [None] * 5


def test_clean_logs_and_audits(lines):
    clean = parse.clean_logs(lines)
    keys = {r["key"] for r in clean.collect()}
    assert keys == {k for k, v in LINES if v is not None and k not in ("trunc", "hostonly", "blank")}
    assert clean.columns == ["key", "host", "method", "endpoint", "protocol", "status", "content_size", "time"]
    sizes = {r["key"]: r["content_size"] for r in clean.collect()}
    assert sizes["dash"] == 0 and sizes["combined"] == 0
    rejected = {r["key"] for r in quality.rejected_lines(lines).collect()}
    assert rejected == {"trunc", "hostonly", "blank"}
    prof = {(r["stage"], r["column"]): r["nulls"] for r in quality.cleaning_null_profile(lines).collect()}
    assert len(prof) == 21
    assert prof[("parsed", "status")] == 4 and prof[("status_dropped", "status")] == 0
    assert prof[("size_filled", "content_size")] == 0
    shape = {r["stage"]: (r["n_rows"], r["n_columns"]) for r in quality.cleaning_table_shape(lines).collect()}
    assert shape == {"raw": (len(LINES), 1), "parsed": (len(LINES), 7), "clean": (len(keys), 7)}
    blank = {r["column"]: r["missing"] for r in quality.blank_field_profile(parse.parse_lenient(lines)).collect()}
    assert blank["status"] == 4 and blank["host"] >= 4
    assert quality.null_line_count(lines).first()["null_lines"] == 1


def test_referrer_of_combined_lines(spark):
    from loglex.functions.logfields import referrer
    from loglex.operators.reports import top_referrers

    # Made-up lines: combined format, common format, placeholder referrer, empty referrer.
    rows = [
        ('h - - [01/Jan/2023:00:00:00 +0000] "GET / HTTP/1.0" 200 5 "http://a.example/x" "agent 1"',),
        ('h - - [01/Jan/2023:00:00:01 +0000] "GET / HTTP/1.0" 200 5 "http://a.example/x" "agent 2"',),
        ('h - - [01/Jan/2023:00:00:02 +0000] "GET /b HTTP/1.0" 404 - "http://b.example/" "agent"',),
        ('h - - [01/Jan/2023:00:00:03 +0000] "GET / HTTP/1.0" 200 5',),
        ('h - - [01/Jan/2023:00:00:04 +0000] "GET / HTTP/1.0" 200 5 "-" "agent"',),
        ('h - - [01/Jan/2023:00:00:05 +0000] "GET / HTTP/1.0" 200 5 "" "agent"',),
        (None,),
    ]
    lines = spark.createDataFrame(rows, "value string")
    got = [r.r for r in lines.select(referrer("value").alias("r")).collect()]
    assert got == ["http://a.example/x", "http://a.example/x", "http://b.example/", "", "-", "", None]
    assert [tuple(r) for r in top_referrers(lines).collect()] == [("http://a.example/x", 2), ("http://b.example/", 1)]
