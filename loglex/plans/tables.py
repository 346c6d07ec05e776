"""Loading the named input tables of a job from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` (Parquet) from the folder ``tables``."""
    return spark.read.parquet(table_path(tables, name))


def load_for_parsing(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` for CPU-heavy per-row work.

    A table written as one row group is read by one task. The caller can
    have its rows dealt to ``spark.loglex.parsingPartitions`` partitions,
    one shuffle of the raw rows; without the setting they stay where they are.
    """
    table = load(spark, tables, name)
    partitions = spark.conf.get("spark.loglex.parsingPartitions", None)
    return table.repartition(int(partitions)) if partitions else table


def table_glob(tables: str, name: str) -> str:
    """A glob that matches exactly table ``name``, file or folder.

    Stream file sources need a folder or a glob; a glob also works when the
    table is a single Parquet file.
    """
    return f"{tables.rstrip('/')}/{{{name}.parquet}}"
