"""Damaged lines, huge numbers and empty inputs; all rows are made up for the tests."""

import os
import time

import pytest

from loglex.operators import clustering as cl
from loglex.operators import parse, reports, words
from loglex.plans import access, clustering
from loglex.sources.topics import publish_lines_to_files

LOG = "host string, method string, endpoint string, status int, content_size bigint, time timestamp_ntz"


@pytest.mark.parametrize("line", ["a." * 2000, '"GET ' + "/x" * 10_000, 'h - - [01/Jan/2024:00:00:00 +0000] "GET ' + "y" * 20_000])
def test_long_damaged_lines_parse_quickly(spark, line):
    df = spark.createDataFrame([(line,)], "value string")
    parse.parse_lenient(df.limit(0)).collect()
    started = time.time()
    parse.parse_lenient(df).collect()
    parse.parse_strict(df).collect()
    assert time.time() - started < 10


def test_sizes_near_the_limit_leave_other_endpoints_right(spark):
    big = 2**63 - 1
    logs = spark.createDataFrame([("h", "GET", e, 200, s, None) for e, s in (("/a", big), ("/a", big), ("/b", 5))], LOG)
    assert [(r.endpoint, int(r.bytes)) for r in reports.top_bytes_endpoints(logs).collect()] == [("/a", 2 * big), ("/b", 5)]
    assert access.analysis_reports(logs).count() > 0


def test_overflowing_word_count_is_null(spark):
    counts = spark.createDataFrame([("a", 2**63 - 1), ("a", 1), ("b", 2), ("b", 3)], "word string, count bigint")
    assert {r.word: r["count"] for r in words.merge_word_counts(counts).collect()} == {"a": None, "b": 5}


def test_publishing_no_lines_still_ends_every_partition(spark, scratch):
    target = os.path.join(scratch, "topic")
    publish_lines_to_files(spark.createDataFrame([], "value string"), target, num_partitions=3)
    assert sorted((r.partition, bytes(r.value)) for r in spark.read.parquet(target).collect()) == [(p, b"EOF") for p in range(3)]


def features(spark, rows):
    return spark.createDataFrame(rows, "ip_num double, response_code double, content_size double")


def test_no_complete_row_gives_no_clusters(spark):
    data = clustering.scaled_vectors(features(spark, [(1.0, None, 2.0)]))
    assert data.collect() == []
    assert clustering.quality_of(data).collect() == clustering.clusterings_of(data).collect() == []


def test_one_distinct_point_forms_one_cluster_without_silhouette(spark):
    data = clustering.scaled_vectors(features(spark, [(1.0, 200.0, 5.0)] * 4))
    assert [(r.silhouette, r.wssse) for r in clustering.quality_of(data).collect()] == [(None, 0.0)] * 2
    assert [r["size"] for r in clustering.clusterings_of(data).collect()] == [4, 4]
    assert cl.FEATURES
