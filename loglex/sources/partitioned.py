"""Tables partitioned by date, and a request table that takes every delivery of log lines once.

A delivery is one log file. Its lines go to the table's folder in one write:

* ``rows/load=<id>/part=requests/date=<day>/`` holds usable requests,
* ``rows/load=<id>/part=quarantine/`` the lines without a status or a readable time,
* ``loads/`` one row per delivery, written last.

Only deliveries named in ``loads`` count. A load that fails half-way therefore
leaves rows that nobody reads, and can simply run again; a delivery that came
before is skipped. Nothing stored is ever changed or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglex.operators.parse import CLEAN_FIELDS, fill_missing_size, parse_lenient, with_request_time

REQUESTS, QUARANTINE = "requests", "quarantine"


def write_by_date(rows: DataFrame, path: str, *above: str) -> None:
    """Write ``rows`` to the new folder ``path``, partitioned by ``date`` (below the columns ``above``).

    Rows are dealt by partition first, so each day gets few files; Spark
    splits a day that is much larger than the rest over several tasks.
    """
    keys = (*above, "date")
    rows.hint("rebalance", *keys).write.partitionBy(*keys).parquet(path)


def read_by_date(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with the columns of ``schema``, also when it holds no row."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _finished(spark: SparkSession, table: str) -> DataFrame | None:
    """Deliveries that count, each with the load that stored it first; None before the first load."""
    try:
        loads = spark.read.parquet(f"{table}/loads")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return loads.groupBy("log_file").agg(F.min_by("load", F.struct("finished_at", "load")).alias("load"))


def load_deliveries(lines: DataFrame, table: str) -> None:
    """Store the lines (``log_file, line_no, value``) of all log files that ``table`` doesn't hold yet.

    A line is usable if it has a status and a readable time. Usable lines are
    stored as clean log rows under the date of their time; all others, null
    lines included, keep their text in quarantine. Every line is parsed once.
    """
    spark = lines.sparkSession
    known = _finished(spark, table)
    new = lines if known is None else lines.join(known, "log_file", "left_anti")
    if new.isEmpty():
        return
    parsed = new.transform(parse_lenient, keep_line=True).transform(with_request_time)
    usable = F.col("status").isNotNull() & F.col("time").isNotNull()
    rows = fill_missing_size(parsed.withColumn("_usable", F.coalesce(usable, F.lit(False)))).select(
        "log_file",
        "line_no",
        *[F.when(F.col("_usable"), F.col(c)).alias(c) for c in CLEAN_FIELDS],
        F.when(~F.col("_usable"), F.col("value")).alias("value"),
        F.when(F.col("_usable"), F.lit(REQUESTS)).otherwise(F.lit(QUARANTINE)).alias("part"),
        F.when(F.col("_usable"), F.to_date("time")).alias("date"),
    )
    load = f"load-{uuid.uuid4().hex}"
    path = f"{table}/rows/load={load}"
    write_by_date(rows, path, "part")
    stored = read_by_date(spark, path, rows.schema)
    stored.groupBy("log_file").agg(F.count(F.lit(1)).alias("lines")).select(
        "log_file", "lines", F.lit(load).alias("load"), F.current_timestamp().alias("finished_at")
    ).coalesce(1).write.mode("append").parquet(f"{table}/loads")


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """Every line that ``table`` holds, once, with ``part`` and ``date`` (null in quarantine)."""
    rows = spark.read.parquet(f"{table}/rows").withColumn("date", F.col("date").cast("date"))
    return rows.join(_finished(spark, table), ["log_file", "load"], "left_semi").drop("load")


def loaded_requests(spark: SparkSession, table: str) -> DataFrame:
    """The clean log in ``table``, ready for every report; a filter on ``date`` reads only those days."""
    return loaded_rows(spark, table).where(F.col("part") == REQUESTS).drop("part", "value")


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines that could not be stored as requests: ``log_file, line_no, value``."""
    return loaded_rows(spark, table).where(F.col("part") == QUARANTINE).select("log_file", "line_no", "value")
