"""Streaming ingest over a file topic: micro-batches, restarts and end markers (made-up log lines)."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loglex.functions.logfields import STRICT_GROUPS
from loglex.operators import parse
from loglex.sources.topics import publish_lines_to_files
from loglex.streaming import ingest
from loglex.streaming.resends import without_resends

SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int"

# Made-up access lines: good, combined, damaged and blank.
LINES = [
    '10.1.2.3 - - [05/Mar/2024:10:20:30 -0400] "GET /a.html HTTP/1.1" 200 1234',
    'gw - bob [05/Mar/2024:10:20:31 +0000] "get /b" 404 -',
    'www.example.com - - [06/Mar/2024:01:02:03 +0530] "POST /c?x=1 HTTP/1.0" 302 0 "https://r.example/" "agent"',
    "10.1.2.3 - - [05/Mar/2024:10:20",
    "",
    "node123",
]


def write_messages(spark, folder, rows):
    df = spark.createDataFrame(
        [("weblog", p, o, None, None if v is None else v.encode(), None, 0) for p, o, v in rows], SCHEMA
    ).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.mode("append").parquet(folder)


def batch_expected(spark, rows):
    lines = spark.createDataFrame([(v,) for _, _, v in rows if v != "EOF"], "line string")
    return Counter(tuple(r) for r in parse.parse_strict(lines, "line").collect())


def stored(spark, path):
    return Counter(tuple(r) for r in spark.read.parquet(path).select(*STRICT_GROUPS).collect())


@pytest.fixture()
def topic(spark, scratch):
    folder = f"{scratch}/topic"
    first = [(p, i, LINES[(p + i) % len(LINES)]) for p in range(3) for i in range(4)]
    # End markers of two partitions arrive in the same file as data.
    first += [(0, 10, "EOF"), (1, 10, "EOF")]
    second = [(2, 20 + i, LINES[i]) for i in range(len(LINES))] + [(2, 30, "EOF")]
    write_messages(spark, folder, first)
    write_messages(spark, folder, second)
    return folder, first + second


def test_stream_equals_batch_parse_over_several_batches(spark, scratch, topic):
    folder, rows = topic
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    stream = ingest.read_message_stream(spark, folder, max_per_trigger=1)
    q = ingest.ingest_stream(stream, out, chk)
    ingest.drain(q)
    assert len(q.recentProgress) >= 2
    assert stored(spark, out) == batch_expected(spark, rows)


def test_restart_adds_only_new_messages(spark, scratch, topic):
    folder, rows = topic
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    ingest.drain(ingest.ingest_stream(ingest.read_message_stream(spark, folder), out, chk))
    ingest.drain(ingest.ingest_stream(ingest.read_message_stream(spark, folder), out, chk))
    assert stored(spark, out) == batch_expected(spark, rows)
    more = [(3, 0, LINES[0]), (3, 1, "EOF")]
    write_messages(spark, folder, more)
    ingest.drain(ingest.ingest_stream(ingest.read_message_stream(spark, folder), out, chk))
    assert stored(spark, out) == batch_expected(spark, rows + more)


def test_running_response_codes_survive_restart(spark, scratch, topic):
    folder, rows = topic
    out, chk = f"{scratch}/codes", f"{scratch}/codes_chk"
    ingest.drain(ingest.running_response_codes(ingest.read_message_stream(spark, folder, max_per_trigger=1), out, chk))
    more = [(4, 0, LINES[1]), (4, 1, LINES[1])]
    write_messages(spark, folder, more)
    ingest.drain(ingest.running_response_codes(ingest.read_message_stream(spark, folder), out, chk))
    got = {r["response_code"]: r["count"] for r in ingest.read_running_counts(spark, out).collect()}
    want = Counter(r[5] for r in batch_expected(spark, rows + more).elements())
    assert got == dict(want)


def test_partition_completion(spark, scratch, topic):
    folder, rows = topic
    got = {r["partition"]: tuple(r)[1:] for r in ingest.partition_completion(spark.read.parquet(folder), 4).collect()}
    assert got == {0: (4, 1, True), 1: (4, 1, True), 2: (10, 1, True), 3: (0, 0, False)}


def test_publish_then_ingest_round_trip(spark, scratch):
    lines = spark.createDataFrame([(v,) for v in LINES] + [(None,), ("  padded \r",)], "value string")
    target = f"{scratch}/published"
    publish_lines_to_files(lines, target, 4)
    publish_lines_to_files(lines, target, 4)
    msgs = spark.read.parquet(target)
    assert msgs.select("partition", "offset").distinct().count() == msgs.count()
    ends = ingest.partition_completion(msgs, 4).collect()
    assert all(r["ended"] and r["markers"] == 2 for r in ends)
    assert sum(r["records"] for r in ends) == 2 * (len(LINES) + 1)
    # Every line of the first run precedes the first run's marker in its partition.
    first_marker = msgs.where("value = CAST('EOF' AS BINARY)").groupBy("partition").agg(F.min("offset").alias("m"))
    lines_after = msgs.join(first_marker, "partition").where("offset > m AND value != CAST('EOF' AS BINARY)")
    assert lines_after.count() == len(LINES) + 1


def test_hourly_errors_over_several_batches_and_a_restart(spark, scratch, topic):
    folder, rows = topic
    out, chk = f"{scratch}/hours", f"{scratch}/hours_chk"
    ingest.drain(ingest.running_hourly_errors(ingest.read_message_stream(spark, folder, max_per_trigger=1), out, chk))
    late = [(4, 0, LINES[1]), (4, 1, "EOF"), (4, 2, LINES[0])]
    write_messages(spark, folder, late)
    for _ in range(2):
        ingest.drain(ingest.running_hourly_errors(ingest.read_message_stream(spark, folder), out, chk))
    want = Counter()
    for _, _, line in rows + late:
        if line in LINES[:3]:
            i = LINES.index(line)
            want[("2024-03-05 10:00:00", "2024-03-05 10:00:00", "2024-03-06 01:00:00")[i], i] += 1
    hours = {h for h, _ in want}
    got = {str(r.hour): tuple(r)[1:] for r in ingest.read_hourly_errors(spark, out).collect()}
    assert got == {h: (want[h, 0] + want[h, 1] + want[h, 2], want[h, 1] + want[h, 2], want[h, 1]) for h in hours}


def test_running_counts_are_updated_by_many_tasks(spark, scratch, topic):
    folder, rows = topic
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    counts = ingest.read_message_stream(spark, folder).groupBy("offset").count().withColumn("task", task("offset"))
    ingest.drain(ingest.keep_updates(counts, f"{scratch}/counts", f"{scratch}/counts_chk"))
    kept = spark.read.parquet(f"{scratch}/counts")
    assert {r["offset"]: r["count"] for r in kept.collect()} == Counter(o for _, o, _ in rows)
    assert kept.select("task").distinct().count() > 1
    assert len(kept.inputFiles()) == 1


def test_resends_are_dropped_across_batches(spark, scratch):
    folder, out, chk = f"{scratch}/resent", f"{scratch}/once", f"{scratch}/once_chk"
    batches = [
        [(0, 1, LINES[0]), (0, 2, LINES[0]), (0, 3, ""), (0, 4, ""), (1, 2, LINES[0])],
        # within reach of a resend, though not of the first one
        [(0, 1002, LINES[0]), (0, 1003, LINES[1]), (0, 1004, "EOF")],
        [(0, 2003, LINES[0]), (0, 2004, LINES[1]), (1, 1002, LINES[0])],
    ]
    for batch in batches:
        write_messages(spark, folder, batch)
        for _ in range(2):
            stream = ingest.read_message_stream(spark, folder, max_per_trigger=1)
            ingest.drain(ingest.append_stream(without_resends(stream), out, chk))
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1), (0, 3), (0, 4), (0, 1003), (0, 2003), (0, 2004), (1, 2)]
