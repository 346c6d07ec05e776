"""Where jobs put the tables they write.

Jobs that stage intermediate tables, write sinks or keep stream checkpoints
put them under the session's ``spark.checkpoint.dir``, which on a cluster
must name a shared folder (HDFS, object store). Only a local-mode session
without that setting gets a fresh local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    missing = RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        raise missing from None
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise missing
    root = tempfile.mkdtemp(prefix="loglex-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


# Paths given out inside each open ``temporary_tables`` block.
_temporary: list[list[str]] = []


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under :func:`work_root` for one run of one job."""
    path = f"{work_root(spark)}/loglex/{name}-{uuid.uuid4().hex}"
    if _temporary:
        _temporary[-1].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what was written to the paths that :func:`fresh_path` gave out inside the block when it ends.

    For steps whose intermediate tables nobody needs once their result is stored.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
