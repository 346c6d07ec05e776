"""Log topic jobs: publishing, streaming ingest into Parquet, and reports on the stored table.

The topic is ``log_messages`` (the columns of Spark's Kafka source); earlier
ingest runs left the ``ingested_log`` table. Stream jobs write under fresh
paths of the shared work folder (:mod:`loglex.workspace`), wait for the
stream to consume everything available, and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.functions.logfields import STRICT_GROUPS, stored_wall_clock
from loglex.operators import parse, reports
from loglex.operators.ranking import count_by
from loglex.plans.tables import load, table_glob, table_path
from loglex.sources.files import append_parquet, read_ingested
from loglex.sources.partitioned import read_by_date, write_by_date
from loglex.sources.topics import publish_lines_to_files
from loglex.streaming import ingest, resends
from loglex.workspace import fresh_path

INGEST_FIELDS = tuple(STRICT_GROUPS)


# ---- reports on the stored table --------------------------------------------

def response_code_distribution(logs: DataFrame) -> DataFrame:
    """Rows per response code, most frequent first, ties by code."""
    return count_by(logs, "response_code").orderBy(F.desc("count"), F.asc("response_code"))


def method_distribution(logs: DataFrame) -> DataFrame:
    """Rows per method (compared exactly), most frequent first, ties by method."""
    return count_by(logs, "method").orderBy(F.desc("count"), F.asc("method"))


def ingest_report(logs: DataFrame, n: int = 10) -> DataFrame:
    """The three post-ingest reports as one table ``report, key, count``."""
    def tag(df: DataFrame, report: str, key: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), F.col(key).alias("key"), "count")

    return (
        tag(reports.top_hosts(logs, n), "top_hosts", "host")
        .unionByName(tag(count_by(logs, "response_code"), "response_codes", "response_code"))
        .unionByName(tag(count_by(logs, "method"), "methods", "method"))
    )


def read_stored_tables(spark: SparkSession, *paths: str) -> DataFrame:
    """Union of stored ingest tables; each is read on its own so a stream sink's file log is honoured."""
    out = read_ingested(spark, paths[0]).select(*INGEST_FIELDS)
    for p in paths[1:]:
        out = out.unionByName(read_ingested(spark, p).select(*INGEST_FIELDS))
    return out


# ---- table-folder jobs ---------------------------------------------------------

def ingested_log(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "ingested_log")


def response_code_distribution_job(spark: SparkSession, tables: str) -> DataFrame:
    return response_code_distribution(ingested_log(spark, tables))


def method_distribution_job(spark: SparkSession, tables: str) -> DataFrame:
    return method_distribution(ingested_log(spark, tables))


def top_ingested_hosts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_hosts(ingested_log(spark, tables), 10)


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.decode_messages(load(spark, tables, "log_messages"))


def partition_completion(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.partition_completion(load(spark, tables, "log_messages"), 8)


def _ingest(spark: SparkSession, source: str, fields) -> str:
    out, chk = fresh_path(spark, "ingested"), fresh_path(spark, "ingest_checkpoint")
    ingest.drain(ingest.ingest_stream(ingest.read_message_stream(spark, source), out, chk, fields))
    return out


def ingest_log_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic into a fresh Parquet table and return what was stored."""
    return spark.read.parquet(_ingest(spark, table_glob(tables, "log_messages"), INGEST_FIELDS))


def ingest_log_stream_narrow(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic into a fresh three-column Parquet table and return it."""
    return spark.read.parquet(_ingest(spark, table_glob(tables, "log_messages"), parse.NARROW_FIELDS))


def streaming_response_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Running response-code counts over the topic, kept in the stream's state."""
    out, chk = fresh_path(spark, "response_codes"), fresh_path(spark, "response_codes_checkpoint")
    stream = ingest.read_message_stream(spark, table_glob(tables, "log_messages"))
    ingest.drain(ingest.running_response_codes(stream, out, chk))
    return ingest.read_running_counts(spark, out)


def ingest_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the topic, then report over the earlier table and the new rows together."""
    new = _ingest(spark, table_glob(tables, "log_messages"), INGEST_FIELDS)
    return ingest_report(read_stored_tables(spark, table_path(tables, "ingested_log"), new))


def append_access_lines(lines: DataFrame, target: str, line_col: str = "value") -> None:
    """Parse raw access lines strictly in batch and append them to the ingested table at ``target``.

    Existing rows are never rewritten; the appended rows have the schema of
    the streamed table. Null lines are skipped.
    """
    rows = lines.where(F.col(line_col).isNotNull()).select(line_col)
    append_parquet(parse.parse_strict(rows, line_col), target)


def publish_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the raw lines and the end markers to a fresh file topic; return what it holds."""
    target = fresh_path(spark, "topic")
    publish_lines_to_files(load(spark, tables, "access_lines"), target, 8)
    return spark.read.parquet(target).select(F.col("value").cast("string").alias("value"), "partition")


def log_stream_ingest_and_report(spark: SparkSession, tables: str) -> DataFrame:
    """The whole streaming run.

    Publish the raw access lines (with one end marker per partition) to a
    file topic, stream the existing topic and the published one into a fresh
    Parquet table until both are drained, check that every partition ended,
    and report over the stored table together with the earlier ingest runs.
    Output: the report rows plus one ``partitions_ended`` row.
    """
    topic = fresh_path(spark, "topic")
    publish_lines_to_files(load(spark, tables, "access_lines"), topic, 8)
    existing = ingest.read_message_stream(spark, table_glob(tables, "log_messages"))
    published = ingest.read_message_stream(spark, topic)
    cols = ["partition", "offset", "value"]
    stream = existing.select(*cols).unionByName(published.select(*cols))
    out, chk = fresh_path(spark, "ingested"), fresh_path(spark, "ingest_checkpoint")
    ingest.drain(ingest.ingest_stream(stream, out, chk))
    ended = ingest.partition_completion(spark.read.parquet(topic), 8).agg(
        F.lit("partitions_ended").alias("report"), F.lit("").alias("key"), F.count_if("ended").alias("count")
    )
    report = ingest_report(read_stored_tables(spark, table_path(tables, "ingested_log"), out))
    return report.unionByName(ended)


def streaming_hourly_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, failures and 404s per hour of request time, kept in the stream's state."""
    out, chk = fresh_path(spark, "hourly_errors"), fresh_path(spark, "hourly_errors_checkpoint")
    stream = ingest.read_message_stream(spark, table_glob(tables, "log_messages"))
    ingest.drain(ingest.running_hourly_errors(stream, out, chk))
    return ingest.read_hourly_errors(spark, out)


def ingest_without_resends(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic into a fresh Parquet table that holds every request once, and return it."""
    out, chk = fresh_path(spark, "without_resends"), fresh_path(spark, "without_resends_checkpoint")
    stream = ingest.read_message_stream(spark, table_glob(tables, "log_messages"))
    ingest.drain(ingest.append_stream(resends.without_resends(stream), out, chk))
    return spark.read.parquet(out)


def rebuild_ingested_log(spark: SparkSession, tables: str) -> DataFrame:
    """Store the ingested log anew, partitioned by date, with rows that reruns appended again made one.

    Rows without a readable time go to a quarantine table as they are. Both
    tables lie under a fresh path; the result is the new one read back, with
    ``time`` and ``copies``, the number of equal rows.
    """
    path = fresh_path(spark, "rebuilt_log")
    rows = ingested_log(spark, tables).select(*INGEST_FIELDS).withColumn("time", stored_wall_clock("date_time"))
    rows.where(F.col("time").isNull()).drop("time").write.parquet(f"{path}/quarantine")
    once = (
        rows.where(F.col("time").isNotNull())
        .groupBy(*INGEST_FIELDS, "time")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("date", F.to_date("time"))
    )
    write_by_date(once, f"{path}/requests")
    return read_by_date(spark, f"{path}/requests", once.schema).drop("date")
