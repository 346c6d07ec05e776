"""DuckDB SQL stating the feature tables of the clustering jobs."""

_IP = r"""CASE WHEN regexp_matches(host, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+(\.|$)')
  THEN 1000 * CAST(split_part(host, '.', 1) AS DOUBLE) + 100 * CAST(split_part(host, '.', 2) AS DOUBLE)
     + 10 * CAST(split_part(host, '.', 3) AS DOUBLE) + CAST(split_part(host, '.', 4) AS DOUBLE)
  ELSE 0.0 END"""


def _digits(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN CAST(trim({c}) AS DOUBLE) END"


REQUEST_FEATURES = f"""
SELECT coalesce({_IP}, 0.0) AS ip_num, {_digits('response_code')} AS response_code,
  {_digits('content_size')} AS content_size
FROM request_export"""
IP_FEATURE = f"SELECT host, coalesce({_IP}, 0.0) AS ip_num FROM (SELECT DISTINCT host FROM request_export)"
ASSEMBLED_FEATURES = f"""
SELECT * FROM ({REQUEST_FEATURES})
WHERE response_code IS NOT NULL AND content_size IS NOT NULL AND NOT isnan(response_code) AND NOT isnan(content_size)"""
SCALED_FEATURES = f"""
WITH a AS ({ASSEMBLED_FEATURES}),
s AS (SELECT stddev_samp(ip_num) AS s1, stddev_samp(response_code) AS s2, stddev_samp(content_size) AS s3 FROM a)
SELECT ip_num, response_code, content_size,
  CASE WHEN s1 = 0 THEN 0.0 ELSE ip_num / s1 END AS scaled_ip_num,
  CASE WHEN s2 = 0 THEN 0.0 ELSE response_code / s2 END AS scaled_response_code,
  CASE WHEN s3 = 0 THEN 0.0 ELSE content_size / s3 END AS scaled_content_size
FROM a, s"""
