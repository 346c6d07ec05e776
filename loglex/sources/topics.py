"""Publishing log lines as topic messages.

A topic target is either a Kafka topic (Spark's Kafka sink; needs the
connector on the class path) or, offline, a Parquet folder with the columns
of Spark's Kafka source, which :func:`loglex.streaming.ingest.read_message_stream`
reads as a stream. Messages carry no key. After the lines, every partition
gets exactly one end marker ``EOF``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions.text import strip_unicode_space
from loglex.streaming.ingest import END_MARKER


def message_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Non-null lines stripped of white space at both ends, as ``value string``."""
    return lines.where(F.col(col).isNotNull()).select(strip_unicode_space(col).alias("value"))


def _spread(num_partitions: int):
    """A partition for each message: a hash of its position, so lines spread evenly."""
    return F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.spark_partition_id()), F.lit(num_partitions)).cast("int")


def _next_offsets(target_df: DataFrame | None):
    if target_df is None:
        return 0
    row = target_df.agg(F.max("offset")).first()
    return 0 if row[0] is None else int(row[0]) + 1


def publish_lines_to_files(
    lines: DataFrame, target: str, num_partitions: int = 8, topic: str = "weblog", col: str = "value"
) -> None:
    """Append lines, then one end marker per partition, to a Parquet topic folder.

    Offsets rise within each partition and stay above those of earlier
    runs; the markers come after every line of the same run. The only
    driver-side values are two small aggregates (the highest offset so far,
    then per partition).
    """
    spark = lines.sparkSession
    try:
        existing = spark.read.parquet(target)
    except AnalysisException:  # no earlier run: the folder does not exist yet
        existing = None
    base = _next_offsets(existing)
    msgs = message_lines(lines, col).select(
        F.lit(topic).alias("topic"),
        _spread(num_partitions).alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    msgs.write.mode("append").parquet(target)
    after = _next_offsets(spark.read.parquet(target))
    markers = spark.range(num_partitions).select(
        F.lit(topic).alias("topic"),
        F.col("id").cast("int").alias("partition"),
        (F.lit(after) + F.col("id")).alias("offset"),
        F.lit(None).cast("binary").alias("key"),
        F.lit(END_MARKER).cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    markers.write.mode("append").parquet(target)


def publish_lines_to_kafka(
    lines: DataFrame,
    bootstrap_servers: str,
    topic: str,
    num_partitions: int = 8,
    col: str = "value",
    compression: str = "gzip",
) -> None:
    """Publish keyless, compressed messages to a Kafka topic, then one marker per partition."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.compression.type": compression}
    message_lines(lines, col).write.format("kafka").options(**opts).save()
    spark = lines.sparkSession
    markers = spark.range(num_partitions).select(F.col("id").cast("int").alias("partition"), F.lit(END_MARKER).alias("value"))
    markers.write.format("kafka").options(**opts).save()
