"""Compare a Spark job's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re
from collections import Counter

import duckdb


def duck_connection(tables: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per ``<name>.parquet`` of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(f"{float(v):.9g}")
    return v


_NUMBER_TEXT = re.compile(r"-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?")


def _norm_text_number(v):
    if isinstance(v, str) and _NUMBER_TEXT.fullmatch(v):
        return _norm(float(v))
    return _norm(v)


def normalized(rows, numeric_text: bool = False) -> Counter:
    norm = _norm_text_number if numeric_text else _norm
    return Counter(tuple(norm(v) for v in r) for r in rows)


def compare(
    spark_df, con: duckdb.DuckDBPyConnection, sql: str, columns_only: bool = False, numeric_text: bool = False
) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal as multisets).

    With ``numeric_text`` a string holding a number is compared as that number
    (summaries that carry statistics as text print them in different forms).
    """
    rel = con.sql(sql)
    problems = []
    if list(spark_df.columns) != list(rel.columns):
        problems.append(f"columns {spark_df.columns} != {rel.columns}")
    if columns_only:
        return problems
    got = normalized(spark_df.collect(), numeric_text)
    want = normalized(rel.fetchall(), numeric_text)
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        problems.append(f"rows {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}")
    return problems
