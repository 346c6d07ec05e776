"""DuckDB SQL stating the results of the ingested-table and log-topic jobs."""

from loglex.plans.access_sql import STRICT_RE, _wall_clock

MESSAGES = "SELECT partition, \"offset\", decode(value) AS line FROM log_messages"
LINES = f"SELECT * FROM ({MESSAGES}) WHERE line IS DISTINCT FROM 'EOF'"
STRICT_MESSAGES = f"""
SELECT
  regexp_extract(line, '{STRICT_RE}', 1) AS host,
  regexp_extract(line, '{STRICT_RE}', 4) AS date_time,
  regexp_extract(line, '{STRICT_RE}', 5) AS method,
  regexp_extract(line, '{STRICT_RE}', 6) AS endpoint,
  regexp_extract(line, '{STRICT_RE}', 7) AS protocol,
  regexp_extract(line, '{STRICT_RE}', 8) AS response_code
FROM ({LINES})"""
STORED = f"""
SELECT host, date_time, method, endpoint, protocol, response_code FROM ingested_log
UNION ALL {STRICT_MESSAGES}"""

RESPONSE_CODE_DISTRIBUTION = """
SELECT response_code, count(*) AS count FROM ingested_log GROUP BY 1 ORDER BY count DESC, response_code"""
METHOD_DISTRIBUTION = """
SELECT method, count(*) AS count FROM ingested_log GROUP BY 1 ORDER BY count DESC, method"""
TOP_INGESTED_HOSTS = """
SELECT host, count(*) AS count FROM ingested_log GROUP BY 1 ORDER BY count DESC, host LIMIT 10"""
DECODE_MESSAGES = LINES
PARTITION_COMPLETION = f"""
WITH m AS (SELECT partition, "offset", decode(value) = 'EOF' AS marker FROM log_messages),
agg AS (
  SELECT partition, count(*) FILTER (WHERE NOT marker) AS records, count(*) FILTER (WHERE marker) AS markers,
    arg_max(marker, "offset") AS ended
  FROM m GROUP BY partition)
SELECT CAST(p.partition AS INTEGER) AS partition, coalesce(records, 0) AS records, coalesce(markers, 0) AS markers,
  coalesce(ended, false) AS ended
FROM (SELECT range AS partition FROM range(8)) p LEFT JOIN agg USING (partition)
ORDER BY partition"""
INGEST_LOG_STREAM = STRICT_MESSAGES
INGEST_LOG_STREAM_NARROW = f"SELECT host, method, response_code FROM ({STRICT_MESSAGES})"
STREAMING_RESPONSE_CODES = f"SELECT response_code, count(*) AS count FROM ({STRICT_MESSAGES}) GROUP BY 1"
INGEST_REPORT = f"""
WITH s AS ({STORED})
SELECT * FROM (SELECT 'top_hosts' AS report, host AS key, count(*) AS count FROM s GROUP BY host
               ORDER BY count DESC, host LIMIT 10)
UNION ALL SELECT 'response_codes', response_code, count(*) FROM s GROUP BY response_code
UNION ALL SELECT 'methods', method, count(*) FROM s GROUP BY method"""

STREAMING_HOURLY_ERRORS = f"""
SELECT date_trunc('hour', time) AS hour, count(*) AS requests, count(*) FILTER (WHERE response_code <> '200') AS non_ok,
  count(*) FILTER (WHERE response_code = '404') AS not_found
FROM (SELECT {_wall_clock('date_time')} AS time, response_code FROM ({STRICT_MESSAGES})) WHERE time IS NOT NULL GROUP BY 1"""
REBUILD_INGESTED_LOG = f"""
SELECT *, count(*) AS copies
FROM (SELECT host, date_time, method, endpoint, protocol, response_code, {_wall_clock('date_time')} AS time FROM ingested_log)
WHERE time IS NOT NULL GROUP BY ALL"""
INGEST_WITHOUT_RESENDS = f"""
SELECT partition, "offset", host, date_time, method, endpoint, protocol, response_code
FROM (
  SELECT *, lag("offset") OVER (PARTITION BY partition, line ORDER BY "offset") AS sent
  FROM ({STRICT_MESSAGES.replace("SELECT", 'SELECT partition, "offset", line,', 1)}))
WHERE response_code = '' OR sent IS NULL OR "offset" - sent > 1000"""
