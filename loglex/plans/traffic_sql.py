"""DuckDB SQL stating the results of the jobs on loads, hosts, sessions' pages and broken links."""

from loglex.plans.access_sql import CLEAN, LENIENT, WS, _wall_clock

LOAD_PARTITIONED_LOG = f"""
SELECT log_file, CASE WHEN status IS NOT NULL THEN CAST({_wall_clock('timestamp')} AS DATE) END AS date, count(*) AS lines
FROM ({LENIENT}) GROUP BY 1, 2"""

BROKEN_LINK_SOURCES = f"""
SELECT endpoint, referrer, count(*) AS requests, max(time) AS last_seen
FROM ({CLEAN}) JOIN (
  SELECT log_file, line_no, regexp_extract(value, '"([^"]*)" "[^"]*"{WS}*$', 1) AS referrer FROM access_lines
  GROUP BY ALL) USING (log_file, line_no)
WHERE status = 404 AND referrer NOT IN ('', '-') GROUP BY 1, 2"""

NOT_FOUND_BURSTS = f"""
WITH missing AS (SELECT host, time, endpoint FROM ({CLEAN}) WHERE status = 404 AND time IS NOT NULL AND host <> ''),
hours AS (
  SELECT a.host, a.time, count(*) AS requests, count(DISTINCT b.endpoint) AS endpoints
  FROM (SELECT DISTINCT host, time FROM missing) a
  JOIN missing b ON a.host = b.host AND b.time >= a.time AND b.time < a.time + INTERVAL 60 MINUTE
  GROUP BY 1, 2)
SELECT host, time AS burst_start, requests, endpoints, not_found
FROM hours JOIN (SELECT host, count(*) AS not_found FROM missing GROUP BY 1) USING (host)
QUALIFY row_number() OVER (PARTITION BY host ORDER BY requests DESC, time) = 1"""

SESSION_PAGES = f"""
SELECT *, sum(CASE WHEN time <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY host ORDER BY time, log_file, line_no
  ROWS UNBOUNDED PRECEDING) AS session
FROM (
  SELECT host, time, log_file, line_no, endpoint, lag(time) OVER (PARTITION BY host ORDER BY time, log_file, line_no) AS before
  FROM ({CLEAN}) WHERE time IS NOT NULL AND host <> '' AND endpoint <> '')"""

PAGES_VISITED_TOGETHER = f"""
WITH opened AS (SELECT DISTINCT host, session, endpoint FROM ({SESSION_PAGES})),
wide AS (SELECT * FROM opened QUALIFY count(*) OVER (PARTITION BY host, session) > 1),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT host, session FROM wide)),
alone AS (SELECT endpoint, count(*) / any_value(n) AS share FROM wide, n GROUP BY 1),
pairs AS (
  SELECT a.endpoint AS first_endpoint, b.endpoint AS second_endpoint, count(*) AS sessions, count(*) / any_value(n) AS share
  FROM wide a JOIN wide b ON a.host = b.host AND a.session = b.session AND a.endpoint < b.endpoint, n GROUP BY 1, 2)
SELECT first_endpoint, second_endpoint, sessions, pairs.share, pairs.share / (a.share * b.share) AS lift
FROM pairs JOIN alone a ON a.endpoint = first_endpoint JOIN alone b ON b.endpoint = second_endpoint
WHERE pairs.share >= 0.01"""
