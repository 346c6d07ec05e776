"""Log topic ingest with Structured Streaming.

A message stream has the columns of Spark's Kafka source (``topic,
partition, offset, key, value, timestamp, timestampType``); ``value`` holds
one stripped log line or the end marker ``EOF``. The same code runs on a
Kafka topic and, offline, on a folder of Parquet files with those columns,
and every transformation here also accepts a static DataFrame.

Ingest appends each micro-batch to a Parquet table through the file sink
under a checkpoint, so a restart resumes after the last committed batch and
adds no rows twice. ``trigger(availableNow=True)`` consumes everything that
is available when the query starts and then stops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglex.functions.logfields import STRICT_GROUPS, stored_wall_clock
from loglex.operators.parse import NARROW_FIELDS, parse_strict

END_MARKER = "EOF"
MESSAGES_PER_BATCH = 50_000_000
FILES_PER_BATCH = 1_000


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    topic: str = "weblog",
    bootstrap_servers: str | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the log topic from its earliest offset.

    ``fmt="kafka"`` reads ``topic`` from the brokers in ``bootstrap_servers``;
    ``fmt="parquet"`` treats ``source`` as a folder (or file) of message rows,
    new files being new messages. A micro-batch takes at most
    ``max_per_trigger`` messages of a topic or files of a folder, by default
    ``MESSAGES_PER_BATCH`` and ``FILES_PER_BATCH``, so a long backlog comes in
    batches of bounded size; all of it is read.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", max_per_trigger or MESSAGES_PER_BATCH)
        )
        return reader.load()
    schema = spark.read.format(fmt).load(source).schema
    reader = spark.readStream.schema(schema).format(fmt)
    return reader.option("maxFilesPerTrigger", max_per_trigger or FILES_PER_BATCH).load(source)


def is_end_marker(value: str | Column = "value") -> Column:
    """True for a message whose payload is exactly ``EOF`` (never null)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string").eqNullSafe(END_MARKER)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Log-line messages as ``partition, offset, line``; end markers removed, nothing else."""
    return messages.where(~is_end_marker("value")).select(
        "partition", "offset", F.col("value").cast("string").alias("line")
    )


def parsed_messages(messages: DataFrame, fields: Sequence[str] = tuple(STRICT_GROUPS)) -> DataFrame:
    """Decoded log lines parsed with the strict grammar into ``fields`` only."""
    return parse_strict(decode_messages(messages).select("line"), "line", tuple(fields))


def ingest_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    fields: Sequence[str] = tuple(STRICT_GROUPS),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending parsed log lines to the Parquet table at ``path``.

    One schema per path: pass the same ``fields`` every time a path is used.
    With ``available_now`` the query stops by itself once it has consumed
    every message available at start; otherwise it runs with a
    ``processing_time`` trigger until stopped.
    """
    return append_stream(parsed_messages(messages, fields), path, checkpoint, available_now, processing_time)


def append_stream(
    rows: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start appending a stream's rows to the Parquet table at ``path``, each exactly once under ``checkpoint``."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start(path)


def ingest_stream_narrow(messages: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """:func:`ingest_stream` keeping ``host, method, response_code``."""
    return ingest_stream(messages, path, checkpoint, NARROW_FIELDS, **kw)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a finite (``availableNow``) query to stop; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def running_response_codes(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a running count of response codes across micro-batches and restarts.

    The counts live in the query's state store under ``checkpoint``. Each
    micro-batch appends the codes whose count changed, tagged with the batch
    id, to ``path``; :func:`read_running_counts` takes the latest count of
    each code. A replayed batch appends the same values again, so reading
    stays right.
    """
    counts = parsed_messages(messages, ("response_code",)).groupBy("response_code").count()
    return keep_updates(counts, path, checkpoint, available_now)


def keep_updates(totals: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the rows of a running aggregate that each micro-batch changed, tagged with its ``batch_id``, to ``path``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        # few keys change at a time (codes, hours), so one file holds them; the shuffle leaves the
        # partitions of the state to tasks of their own, where coalesce would bring all into one
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition(1).write.mode("append").parquet(path)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def running_hourly_errors(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep requests, failures and 404s per hour of request time while the topic streams.

    A line counts in its own hour however late it comes, so hours stay in the
    stream's state: one row each, under 9,000 a year. Lines without a readable
    time are left out. Read the result with :func:`read_hourly_errors`.
    """
    lines = parsed_messages(messages, ("date_time", "response_code"))
    code = F.col("response_code")
    hours = (
        lines.select(F.date_trunc("hour", stored_wall_clock("date_time")).alias("hour"), code)
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(code != "200").alias("non_ok"),
            F.count_if(code == "404").alias("not_found"),
        )
    )
    return keep_updates(hours, path, checkpoint, available_now)


def read_hourly_errors(spark: SparkSession, path: str) -> DataFrame:
    """Latest numbers of each hour from the table written by :func:`running_hourly_errors`."""
    latest = F.max_by(F.struct("requests", "non_ok", "not_found"), "batch_id")
    return spark.read.parquet(path).groupBy("hour").agg(latest.alias("n")).select("hour", "n.*")


def read_running_counts(spark: SparkSession, path: str, key: str = "response_code") -> DataFrame:
    """Latest count per key from the table written by :func:`running_response_codes`."""
    updates = spark.read.parquet(path)
    return updates.groupBy(key).agg(F.max_by("count", "batch_id").alias("count"))


def partition_completion(messages: DataFrame, num_partitions: int = 8) -> DataFrame:
    """Per topic partition ``0..num_partitions-1``: lines, end markers and whether it ended.

    A partition has ended when its message with the highest offset is an
    end marker; one that delivered nothing has 0, 0 and false. Messages of
    other partitions are left out before aggregating, so the broadcast
    aggregate has at most ``num_partitions`` rows.
    """
    marker = is_end_marker("value")
    wanted = F.col("partition").between(0, num_partitions - 1)
    per_partition = messages.where(wanted).groupBy("partition").agg(
        F.count_if(~marker).alias("records"),
        F.count_if(marker).alias("markers"),
        F.max_by(marker, "offset").alias("ended"),
    )
    spark = messages.sparkSession
    spine = spark.range(num_partitions).select(F.col("id").cast("int").alias("partition"))
    return (
        spine.join(F.broadcast(per_partition), "partition", "left")
        .select(
            "partition",
            F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
            F.coalesce("markers", F.lit(0).cast("bigint")).alias("markers"),
            F.coalesce("ended", F.lit(False)).alias("ended"),
        )
        .orderBy("partition")
    )
