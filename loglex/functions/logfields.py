"""Column expressions that pull fields out of Common Log Format lines.

Two grammars are supported:

* the *lenient* grammar runs one independent search per field, so a damaged
  line keeps whatever can still be found (a missing size does not cost the
  host, a dotless host does not cost the status);
* the *strict* grammar matches the whole line at once and yields six text
  fields, all empty when the line does not match.

All patterns are Java regular expressions evaluated inside the JVM by
``regexp_extract`` / ``regexp_replace``; Java's default character classes are
ASCII-only, so ``\\s`` is space, tab, LF, VT, FF or CR and ``\\w`` is
``[A-Za-z0-9_]``. Java's ``$`` also matches before a final line terminator,
so a size followed by a trailing ``\\r`` is still found.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient grammar: one search per field. Possessive runs keep every search linear, so a
# long damaged line costs no more per character than a short one.
HOST_PATTERN = r"^(?=\S+?\.\S\S)(\S++)\s"
TIMESTAMP_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]"
# The endpoint is group 2, or group 4 when the request has no protocol after white space.
REQUEST_PATTERN = r'"(\S++)\s(?:(\S++)\s++(\S*)"|(\S+)")'
STATUS_PATTERN = r"\s(\d{3})\s"
SIZE_PATTERN = r"\s(\d+)$"

# Combined format: a quoted referrer and a quoted agent after the status and size.
REFERRER_PATTERN = r'\s\d{3}\s\S+\s"([^"]*)"\s"[^"]*"'

# Strict grammar: one whole-line match; the endpoint is again one of two groups.
STRICT_PATTERN = (
    r'^(\S++) (\S++) (\S++) \[([\w:/]++\s[+\-]\d{4})\] '
    r'"(\S++) (?:(\S++)\s++(\S*)"|(\S+)") (\d{3}) (\S+)'
)
STRICT_GROUPS = {
    "host": "$1",
    "date_time": "$4",
    "method": "$5",
    "endpoint": "$6$8",
    "protocol": "$7",
    "response_code": "$9",
}

LENIENT_FIELDS = ("host", "timestamp", "method", "endpoint", "protocol", "status", "content_size")

# English month abbreviations of the CLF time stamp, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _request_parts(v: Column) -> Column:
    """Method, endpoint and protocol of the first quoted request, from one regex run.

    The first alternative consumes the text before and after the leftmost
    request match, so the line is rewritten to ``method\\nendpoint\\nprotocol``;
    a line without a request falls to the second alternative, where every
    group is empty. No group can hold ``\\n`` because all are ``\\S`` runs.
    """
    whole = r"^(?:(?s:.*?)" + REQUEST_PATTERN + r"(?s:.*)|(?s:.*))"
    return F.split(F.regexp_replace(v, whole, "$1\n$2$4\n$3"), "\n", 3)


def lenient_fields(line: str | Column) -> dict[str, Column]:
    """The seven lenient fields of a raw line, as named column expressions.

    Text fields are ``''`` when their search fails; ``status`` and
    ``content_size`` are null then. A null line gives null everywhere.
    Numbers use ``try_cast`` so a size beyond 64 bits is null rather than an
    error under ANSI mode.
    """
    v = _col(line)
    request = _request_parts(v)
    return {
        "host": F.regexp_extract(v, HOST_PATTERN, 1),
        "timestamp": F.regexp_extract(v, TIMESTAMP_PATTERN, 1),
        "method": F.get(request, 0),
        "endpoint": F.get(request, 1),
        "protocol": F.get(request, 2),
        "status": F.nullif(F.regexp_extract(v, STATUS_PATTERN, 1), F.lit("")).try_cast("int"),
        "content_size": F.nullif(F.regexp_extract(v, SIZE_PATTERN, 1), F.lit("")).try_cast("bigint"),
    }


# Output order of the strict fields inside the rewritten line; date_time goes
# last because its single white-space character is the only one that could be
# the ``\n`` separator, and the split keeps everything after the fifth one.
_STRICT_ORDER = ("host", "method", "endpoint", "protocol", "response_code", "date_time")


def strict_fields(line: str | Column, names=tuple(STRICT_GROUPS)) -> dict[str, Column]:
    """Named strict fields of a raw line; every field is ``''`` on a miss.

    The whole-line pattern runs once per line: ``regexp_replace`` rewrites a
    matching line to its fields joined by ``\\n`` and any other line to empty
    fields, and ``split`` takes the pieces apart. A null line gives nulls.
    """
    v = _col(line)
    replacement = "\n".join(STRICT_GROUPS[n] for n in _STRICT_ORDER)
    whole = r"^(?:" + STRICT_PATTERN[1:] + r"(?s:.*)|(?s:.*))"
    parts = F.split(F.regexp_replace(v, whole, replacement), "\n", len(_STRICT_ORDER))
    return {n: F.get(parts, _STRICT_ORDER.index(n)) for n in names}


def referrer(line: str | Column) -> Column:
    """The referrer of a combined-format line (first quoted field after status and size); ``''`` when absent."""
    return F.regexp_extract(_col(line), REFERRER_PATTERN, 1)


def link_source(line: str | Column) -> Column:
    """The first of the two quoted texts that end a combined-format line; ``''`` when the line ends otherwise."""
    return F.regexp_extract(_col(line), r'"([^"]*+)" "[^"]*+"\s*+$', 1)


def has_status(line: str | Column) -> Column:
    """True when the line holds a whitespace-delimited three-digit token."""
    return _col(line).rlike(r"\s\d{3}\s")


def _part(ts: Column, pos: int, length: int) -> Column:
    return F.substring(ts, pos, length).try_cast("int")


def clf_wall_clock(timestamp: str | Column) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss ±zzzz`` text to a ``timestamp_ntz``, offset ignored.

    Only the first 20 characters are read. The month must be one of the
    English abbreviations in :data:`MONTHS` (exact case). Impossible dates
    such as a zero day, the month ``000`` or second 60 give null instead of
    an error.
    """
    ts = _col(timestamp)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(ts, 4, 3)).cast("int")
    second = _part(ts, 19, 2)
    return F.try_make_timestamp_ntz(
        _part(ts, 8, 4),
        F.nullif(month, F.lit(0)),
        _part(ts, 1, 2),
        _part(ts, 13, 2),
        _part(ts, 16, 2),
        F.when(second < 60, second),
    )


def stored_wall_clock(date_time: str | Column) -> Column:
    """The wall-clock time of stored request text; null unless it starts like ``dd/Mon/yyyy:HH:mm:ss``."""
    ts = _col(date_time)
    return F.when(ts.rlike(r"^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2}"), clf_wall_clock(ts))


def clf_offset_minutes(timestamp: str | Column) -> Column:
    """Signed UTC offset in minutes of CLF time text; null unless a valid ±hhmm."""
    ts = _col(timestamp)
    off = F.substring(ts, 22, 5)
    hours = F.substring(off, 2, 2).try_cast("int")
    minutes = F.substring(off, 4, 2).try_cast("int")
    sign = F.when(F.substring(off, 1, 1) == "+", F.lit(1)).when(F.substring(off, 1, 1) == "-", F.lit(-1))
    valid = off.rlike(r"^[+-]\d{4}$") & (hours <= 23) & (minutes <= 59)
    return F.when(valid, sign * (hours * 60 + minutes))


def clf_utc(timestamp: str | Column) -> Column:
    """CLF time text to UTC wall clock (``timestamp_ntz``): local time minus offset."""
    ts = _col(timestamp)
    return F.timestamp_add("MINUTE", -clf_offset_minutes(ts), clf_wall_clock(ts))


def iso_weekday(time: str | Column) -> Column:
    """ISO day of week: Monday 1 ... Sunday 7."""
    return F.weekday(_col(time)) + 1


def calendar_parts(time: str | Column) -> dict[str, Column]:
    """Day of month, hour, year and ISO weekday of a timestamp column."""
    t = _col(time)
    return {
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "year": F.year(t),
        "day_of_week": iso_weekday(t),
    }
