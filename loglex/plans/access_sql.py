"""DuckDB SQL stating the results of the access-log jobs.

DuckDB's regular expressions (RE2) differ from Java's in two ways that
matter here, so the patterns are restated: ``\\s`` lacks the vertical tab,
and ``$`` does not match before a final line terminator. The SQL therefore
spells the ASCII white-space class out and allows one terminator before
the end of the line.
"""

# ASCII white space as Java's \s defines it, and its complement.
WS = r"[\t\n\x0B\f\r ]"
NWS = r"[^\t\n\x0B\f\r ]"
# Java's line terminators, one of which may follow the end of a line for $.
EOL = r"(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"

HOST_RE = rf"^({NWS}+\.{NWS}+{NWS}+){WS}"
TIMESTAMP_RE = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]"
REQUEST_RE = rf'"({NWS}+){WS}({NWS}+){WS}*({NWS}*)"'
STATUS_RE = rf"{WS}(\d{{3}}){WS}"
SIZE_RE = rf"{WS}(\d+){EOL}"
STRICT_RE = (
    rf"^({NWS}+) ({NWS}+) ({NWS}+) \[([\w:/]+{WS}[+\-]\d{{4}})\] "
    rf'"({NWS}+) ({NWS}+){WS}*({NWS}*)" (\d{{3}}) ({NWS}+)'
)
MONTH_LIST = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def _wall_clock(ts: str) -> str:
    return (
        f"CASE WHEN list_position({MONTH_LIST}, substr({ts}, 4, 3)) > 0 "
        f"AND try_cast(substr({ts}, 19, 2) AS INTEGER) < 60 "
        f"THEN try_strptime(substr({ts}, 1, 20), '%d/%b/%Y:%H:%M:%S') END"
    )


def _offset_minutes(ts: str) -> str:
    off = f"substr({ts}, 22, 5)"
    h = f"try_cast(substr({off}, 2, 2) AS INTEGER)"
    m = f"try_cast(substr({off}, 4, 2) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({off}, '[+-][0-9]{{4}}') AND {h} <= 23 AND {m} <= 59 "
        f"THEN (CASE WHEN substr({off}, 1, 1) = '+' THEN 1 ELSE -1 END) * ({h} * 60 + {m}) END"
    )


LENIENT = f"""
SELECT log_file, line_no,
  regexp_extract(value, '{HOST_RE}', 1) AS host,
  regexp_extract(value, '{TIMESTAMP_RE}', 1) AS timestamp,
  regexp_extract(value, '{REQUEST_RE}', 1) AS method,
  regexp_extract(value, '{REQUEST_RE}', 2) AS endpoint,
  regexp_extract(value, '{REQUEST_RE}', 3) AS protocol,
  try_cast(nullif(regexp_extract(value, '{STATUS_RE}', 1), '') AS INTEGER) AS status,
  try_cast(nullif(regexp_extract(value, '{SIZE_RE}', 1), '') AS BIGINT) AS content_size
FROM access_lines"""

CLEAN = f"""
SELECT log_file, line_no, host, method, endpoint, protocol, status,
  coalesce(content_size, 0) AS content_size, {_wall_clock('timestamp')} AS time
FROM ({LENIENT}) WHERE status IS NOT NULL"""

STRICT = f"""
SELECT log_file, line_no,
  regexp_extract(value, '{STRICT_RE}', 1) AS host,
  regexp_extract(value, '{STRICT_RE}', 4) AS date_time,
  regexp_extract(value, '{STRICT_RE}', 5) AS method,
  regexp_extract(value, '{STRICT_RE}', 6) AS endpoint,
  regexp_extract(value, '{STRICT_RE}', 7) AS protocol,
  regexp_extract(value, '{STRICT_RE}', 8) AS response_code
FROM access_lines"""


def _on_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN})\n{body}"


LENIENT_FIELDS = ("host", "timestamp", "method", "endpoint", "protocol", "status", "content_size")

CLEAN_ACCESS_LOG = CLEAN
PARSE_ACCESS_LENIENT = LENIENT
PARSE_ACCESS_STRICT = STRICT
PARSE_ACCESS_NARROW = f"SELECT log_file, line_no, host, method, response_code FROM ({STRICT})"
REQUEST_TIME = f"""
SELECT log_file, line_no, timestamp, {_wall_clock('timestamp')} AS time
FROM ({LENIENT}) WHERE timestamp <> ''"""
REQUEST_TIME_UTC = f"""
SELECT log_file, line_no, timestamp,
  {_wall_clock('timestamp')} - to_minutes({_offset_minutes('timestamp')}) AS time_utc
FROM ({LENIENT}) WHERE timestamp <> ''"""
LATE_LINE_PROFILE = f"""
WITH t AS (SELECT log_file, line_no, time_utc AS time FROM ({REQUEST_TIME_UTC})
  WHERE log_file IS NOT NULL AND line_no IS NOT NULL AND time_utc IS NOT NULL),
p AS (SELECT log_file, time, max(time) OVER (PARTITION BY log_file ORDER BY line_no, time
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM t),
l AS (SELECT log_file, CASE WHEN time < prior THEN date_diff('second', time, prior) END AS lag FROM p)
SELECT log_file, count(*) AS timed_lines, count(lag) AS late_lines, count(lag) / count(*) AS late_share,
  max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM l GROUP BY log_file ORDER BY log_file"""
NULL_LINE_COUNT = "SELECT count(*) FILTER (WHERE value IS NULL) AS null_lines FROM access_lines"
INCOMPLETE_PARSED_ROWS = f"""
SELECT * FROM ({LENIENT})
WHERE {' OR '.join(f'{c} IS NULL' for c in LENIENT_FIELDS)}"""
REJECTED_LINES = f"""
SELECT p.*, a.value FROM ({LENIENT}) p JOIN access_lines a USING (log_file, line_no)
WHERE a.value IS NOT NULL AND NOT regexp_matches(a.value, '{WS}[0-9]{{3}}{WS}')"""
NULL_PROFILE = f"""
WITH parsed AS ({LENIENT}),
stages AS (
  SELECT 'parsed' AS stage, 1 AS o, * EXCLUDE (log_file, line_no) FROM parsed
  UNION ALL SELECT 'status_dropped', 2, * EXCLUDE (log_file, line_no) FROM parsed WHERE status IS NOT NULL
  UNION ALL SELECT 'size_filled', 3, host, timestamp, method, endpoint, protocol, status, coalesce(content_size, 0)
    FROM parsed WHERE status IS NOT NULL)
SELECT stage, "column", nulls FROM (
  {' UNION ALL '.join(f"SELECT stage, '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM stages GROUP BY stage" for c in LENIENT_FIELDS)}
) t"""
TABLE_SHAPE = f"""
SELECT 'raw' AS stage, count(*) AS n_rows, 1 AS n_columns FROM access_lines
UNION ALL SELECT 'parsed', count(*), 7 FROM access_lines
UNION ALL SELECT 'clean', count(*), 7 FROM ({CLEAN})"""
BLANK_FIELD_PROFILE = f"""
WITH parsed AS ({LENIENT})
{' UNION ALL '.join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL{' OR ' + c + " = ''" if c not in ('status', 'content_size') else ''}) AS missing FROM parsed"
    for c in LENIENT_FIELDS)}"""
KEYED_REQUEST_SAMPLE = """
SELECT log_file, line_no, value FROM access_lines
WHERE (('0x' || substr(md5('123:' || log_file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT) % 10000 < 100"""

_WEEKDAY_COUNTS = """
SELECT CAST(isodow(time) AS INTEGER) AS day_of_week, endpoint, count(*) AS count
FROM clean WHERE time IS NOT NULL GROUP BY 1, 2"""

WEEKDAY_ENDPOINT_COUNTS = _on_clean(_WEEKDAY_COUNTS)
BUSIEST_ENDPOINT_BY_WEEKDAY = _on_clean(f"""
, c AS ({_WEEKDAY_COUNTS})
SELECT day_of_week, endpoint, count FROM c
WHERE count = (SELECT max(count) FROM c c2 WHERE c2.day_of_week = c.day_of_week)""")
BUSIEST_ENDPOINT_BY_WEEKDAY_JOIN = BUSIEST_ENDPOINT_BY_WEEKDAY + "\nORDER BY day_of_week, endpoint"
BUSIEST_ENDPOINT_COUNT_SEMIJOIN = _on_clean(f"""
, c AS ({_WEEKDAY_COUNTS})
SELECT day_of_week, endpoint, count FROM c
WHERE count IN (SELECT max(count) FROM c GROUP BY day_of_week)
ORDER BY day_of_week, endpoint""")
DESCRIBE_CONTENT_SIZE = _on_clean("""
SELECT 'count' AS summary, CAST(count(content_size) AS VARCHAR) AS content_size FROM clean
UNION ALL SELECT 'mean', CAST(avg(content_size) AS VARCHAR) FROM clean
UNION ALL SELECT 'stddev', CAST(stddev_samp(content_size) AS VARCHAR) FROM clean
UNION ALL SELECT 'min', CAST(min(content_size) AS VARCHAR) FROM clean
UNION ALL SELECT 'max', CAST(max(content_size) AS VARCHAR) FROM clean""")
CONTENT_SIZE_STATS = _on_clean("""
SELECT min(content_size) AS min_, max(content_size) AS max_, avg(content_size) AS mean_,
  stddev_samp(content_size) AS std_, count(content_size) AS count_content_size FROM clean""")
STATUS_COUNTS = _on_clean("SELECT status, count(*) AS count FROM clean GROUP BY status ORDER BY status")
DISTINCT_STATUS_COUNT = _on_clean("SELECT count(DISTINCT status) AS count FROM clean")
STATUSES_BY_FREQUENCY = _on_clean(
    "SELECT status, count(*) AS count FROM clean GROUP BY status ORDER BY count DESC, status")
STATUS_LOG_FREQUENCY = _on_clean(
    "SELECT status, count(*) AS count, ln(count(*)) AS log_count FROM clean GROUP BY status ORDER BY status")


def _top(key: str, n: int, where: str = "TRUE", source: str = "clean") -> str:
    return (
        f"SELECT {key}, count(*) AS count FROM {source} WHERE {where} GROUP BY {key} "
        f"ORDER BY count DESC, {key} LIMIT {n}"
    )


TOP_HOSTS = _on_clean(_top("host", 10))
TOP_ENDPOINTS = _on_clean(_top("endpoint", 20))
NON_OK_REQUESTS = _on_clean("SELECT * FROM clean WHERE status <> 200")
TOP_NON_OK_ENDPOINTS = _on_clean(_top("endpoint", 10, "status <> 200"))
UNIQUE_HOST_COUNT = _on_clean("SELECT count(DISTINCT host) AS count FROM clean")
HOST_DAYS = _on_clean(
    "SELECT log_file, line_no, host, CAST(day(time) AS INTEGER) AS day FROM clean WHERE time IS NOT NULL")
DISTINCT_HOST_DAYS = _on_clean(
    "SELECT DISTINCT host, CAST(day(time) AS INTEGER) AS day FROM clean WHERE time IS NOT NULL")
DAILY_UNIQUE_HOSTS = _on_clean("""
SELECT CAST(day(time) AS INTEGER) AS day, count(DISTINCT host) AS count
FROM clean WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1""")
DAILY_REQUESTS = _on_clean("""
SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS total_reqs
FROM clean WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1""")
DAILY_REQUESTS_PER_HOST = _on_clean("""
SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS total_reqs, count(DISTINCT host) AS total_hosts,
  count(*) / count(DISTINCT host) AS avg_reqs
FROM clean WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1""")
DAILY_REQUESTS_BY_DATE = _on_clean("""
SELECT CAST(time AS DATE) AS date, count(*) AS total_reqs, count(DISTINCT host) AS total_hosts,
  count(*) / count(DISTINCT host) AS avg_reqs
FROM clean WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1""")
REFERRER_RE = rf'{WS}\d{{3}}{WS}{NWS}+{WS}"([^"]*)"{WS}"[^"]*"'
TOP_REFERRERS = f"""
WITH r AS (SELECT regexp_extract(value, '{REFERRER_RE}', 1) AS referrer FROM access_lines WHERE value IS NOT NULL)
SELECT referrer, count(*) AS count FROM r WHERE referrer NOT IN ('', '-')
GROUP BY referrer ORDER BY count DESC, referrer LIMIT 20"""
TOP_BYTES_ENDPOINTS = _on_clean("""
SELECT endpoint, CAST(sum(content_size) AS DECIMAL(38, 0)) AS bytes, count(*) AS requests
FROM clean GROUP BY endpoint ORDER BY bytes DESC, endpoint LIMIT 20""")
DAILY_STATUS_CLASSES = _on_clean("""
SELECT CAST(time AS DATE) AS date, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
  count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_rate
FROM clean WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1""")
NOT_FOUND_REQUESTS = _on_clean("SELECT * FROM clean WHERE status = 404")
NOT_FOUND_TOTAL = _on_clean("SELECT count(*) FILTER (WHERE status = 404) AS count FROM clean")
NOT_FOUND_BY_DAY = _on_clean("""
SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS count
FROM clean WHERE status = 404 AND time IS NOT NULL GROUP BY 1 ORDER BY 1""")
NOT_FOUND_BY_HOUR = _on_clean("""
SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS count
FROM clean WHERE status = 404 AND time IS NOT NULL GROUP BY 1 ORDER BY 1""")
NOT_FOUND_BY_YEAR = _on_clean("""
SELECT CAST(year(time) AS INTEGER) AS year, count(*) AS count
FROM clean WHERE status = 404 AND time IS NOT NULL GROUP BY 1 ORDER BY 1 DESC""")
TOP_NOT_FOUND_ENDPOINTS = _on_clean(_top("endpoint", 20, "status = 404"))
TOP_NOT_FOUND_HOSTS = _on_clean(_top("host", 20, "status = 404"))
TOP_NOT_FOUND_DAYS = _on_clean("""
SELECT CAST(day(time) AS INTEGER) AS day, count(*) AS count
FROM clean WHERE status = 404 AND time IS NOT NULL GROUP BY 1 ORDER BY count DESC, day LIMIT 3""")
FEWEST_NOT_FOUND_YEARS = _on_clean("""
SELECT CAST(year(time) AS INTEGER) AS year, count(*) AS count
FROM clean WHERE status = 404 AND time IS NOT NULL GROUP BY 1 ORDER BY count, year LIMIT 10""")
REQUEST_CALENDAR_PARTS = _on_clean("""
SELECT log_file, line_no, CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour,
  CAST(year(time) AS INTEGER) AS year, CAST(isodow(time) AS INTEGER) AS day_of_week
FROM clean WHERE time IS NOT NULL""")
LOG_PREVIEW = _on_clean("SELECT * FROM clean ORDER BY log_file, line_no LIMIT 10")
