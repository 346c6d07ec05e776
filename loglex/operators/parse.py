"""Parsing and cleaning of raw access log lines.

Every function is a lazy ``DataFrame -> DataFrame`` transformation: columns
other than the line (file name, line number, ...) pass through unchanged, so
results stay keyed by where each line came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.functions.logfields import (
    LENIENT_FIELDS,
    STRICT_GROUPS,
    clf_utc,
    clf_wall_clock,
    lenient_fields,
    strict_fields,
)

CLEAN_FIELDS = ("host", "method", "endpoint", "protocol", "status", "content_size", "time")
NARROW_FIELDS = ("host", "method", "response_code")


def _passthrough(df: DataFrame, line_col: str) -> list[str]:
    return [c for c in df.columns if c != line_col]


def parse_lenient(lines: DataFrame, line_col: str = "value", keep_line: bool = False) -> DataFrame:
    """Seven fields from independent searches; damaged lines keep what is found.

    Output: the other input columns, then ``host, timestamp, method,
    endpoint, protocol`` (strings, ``''`` on a miss), ``status int`` and
    ``content_size bigint`` (null on a miss). One row per input row.
    """
    fields = lenient_fields(line_col)
    extra = [F.col(line_col)] if keep_line else []
    return lines.select(
        *_passthrough(lines, line_col), *[fields[n].alias(n) for n in LENIENT_FIELDS], *extra
    )


def parse_strict(lines: DataFrame, line_col: str = "value", fields=tuple(STRICT_GROUPS)) -> DataFrame:
    """Strict whole-line parse into text fields (all ``''`` when the line does not match)."""
    parsed = strict_fields(line_col, fields)
    return lines.select(*_passthrough(lines, line_col), *[parsed[n].alias(n) for n in fields])


def parse_narrow(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """The strict grammar keeping only ``host, method, response_code``."""
    return parse_strict(lines, line_col, NARROW_FIELDS)


def drop_missing_status(parsed: DataFrame) -> DataFrame:
    """Drop rows without a status: the only rows cleaning removes."""
    return parsed.where(F.col("status").isNotNull())


def fill_missing_size(parsed: DataFrame, value: int = 0) -> DataFrame:
    """A missing ``content_size`` becomes ``value`` (0), so it counts in size statistics."""
    return parsed.withColumn("content_size", F.coalesce(F.col("content_size"), F.lit(value).cast("bigint")))


def with_request_time(parsed: DataFrame, utc: bool = False, keep_text: bool = False) -> DataFrame:
    """Replace the CLF ``timestamp`` text by ``time timestamp_ntz``.

    By default the wall clock is kept and the offset ignored; ``utc=True``
    subtracts the offset. Unreadable text gives a null time.
    """
    conv = clf_utc if utc else clf_wall_clock
    out = parsed.withColumn("time", conv("timestamp"))
    return out if keep_text else out.drop("timestamp")


def clean_logs(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Raw lines to the clean log that the batch reports read.

    Lenient parse, drop lines without status, fill missing sizes with 0 and
    convert the request time. Output: the other input columns, then
    ``host, method, endpoint, protocol, status, content_size, time``.
    """
    return (
        lines.transform(parse_lenient, line_col)
        .transform(drop_missing_status)
        .transform(fill_missing_size)
        .transform(with_request_time)
    )
