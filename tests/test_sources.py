"""Readers: gzip logs, CSV exports, stop-word files and stored word counts (made-up rows)."""

import gzip
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from loglex.sources.files import (
    format_word_counts,
    parse_word_counts,
    read_gzip_logs,
    read_log_csv,
    read_word_counts,
    stop_word_table,
    write_gzip_logs,
    write_log_csv,
    write_word_counts,
)


def test_gzip_logs_keep_names_lines_and_order(spark, scratch):
    lines = [("a.log.gz", 1, "one"), ("a.log.gz", 2, None), ("a.log.gz", 3, "three"), ("b.log.gz", 1, "x"), ("b.log.gz", 2, "")]
    folder = os.path.join(scratch, "logs")
    write_gzip_logs(spark.createDataFrame(lines, "log_file string, line_no bigint, value string").repartition(3), folder)
    assert sorted(tuple(r) for r in read_gzip_logs(spark, folder).collect()) == [(f, n, v or "") for f, n, v in lines]


def test_plain_gzip_files_are_named_by_file(spark, scratch):
    for name, text in (("x.gz", "1\r\n2\n\n4\n"), ("y.gz", "only")):
        with gzip.open(os.path.join(scratch, name), "wb") as f:
            f.write(text.encode())
    got = sorted(tuple(r) for r in read_gzip_logs(spark, scratch).collect())
    assert got == [("x.gz", 1, "1"), ("x.gz", 2, "2"), ("x.gz", 3, ""), ("x.gz", 4, "4"), ("y.gz", 1, "only")]


def test_csv_export_round_trip(spark, scratch):
    rows = [("h", '/a,"b"\\', "200"), ("", "/x", "404"), ("i", '"', "500")]
    path = os.path.join(scratch, "csv")
    write_log_csv(spark.createDataFrame(rows, "host string, endpoint string, response_code string"), path)
    back = [(r.host or "", r.endpoint, r.response_code) for r in read_log_csv(spark, path).collect()]
    assert sorted(back) == sorted(rows)


def test_stop_word_profiles(spark):
    lines = spark.createDataFrame(
        [(" The ",), ("the\r",), ("DON'T",), ("",), ("   ",), ("and",), ("and",)], "value string"
    )
    raw = {r.word for r in stop_word_table(lines, "raw").collect()}
    clean = {r.word for r in stop_word_table(lines, "clean").collect()}
    assert raw == {"the", "don't", "and"}
    assert clean == {"The", "the", "DON'T", "and"}


def test_word_count_text_round_trip(spark):
    counts = spark.createDataFrame([("alpha", 3), ('say"', 1), ("x,y", 12)], "word string, count bigint")
    back = parse_word_counts(format_word_counts(counts))
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in counts.collect())


def test_damaged_count_lines(spark):
    # Made-up stored count lines, some damaged on purpose.
    lines = spark.createDataFrame(
        [("a\t1",), ("b",), ("c\t",), ("d\tx",), ("e\t-2",), ("f\t1\t9",), ("g\t99999999999",), ("",)],
        "value string",
    )
    got = {r.word: r["count"] for r in parse_word_counts(lines).collect()}
    assert got == {"a": 1, "b": None, "c": None, "d": None, "e": -2, "f": 1, "g": 99999999999}


def test_stored_counts_never_replace_existing_output(spark, scratch):
    counts = spark.createDataFrame([("alpha", 3)], "word string, count bigint")
    path = f"{scratch}/counts"
    write_word_counts(counts, path)
    with pytest.raises(AnalysisException):
        write_word_counts(counts, path)
    assert [tuple(r) for r in read_word_counts(spark, path).collect()] == [("alpha", 3)]
