"""DuckDB SQL stating the results of the word-frequency jobs.

RE2 has no Unicode ``\\s``; Java's Unicode white space (plus the four
information separators U+001C..U+001F) is the Z categories plus the ASCII
controls and U+0085.
"""

UNICODE_WS = r"[\t\n\x0B\f\r\x1c-\x1f\x85\pZ]"
ASCII_WS = r"[\t\n\x0B\f\r ]"
PUNCT = r"[!-/:-@\[-`{-~]"

CLEAN_TOKENS = f"""
SELECT file_name, line_no,
  list_filter(regexp_split_to_array(regexp_replace(lower(value), '{PUNCT}', '', 'g'), '{UNICODE_WS}+'), lambda t: t <> '') AS toks
FROM corpus_lines"""
RAW_TOKENS = f"""
SELECT file_name, line_no,
  list_filter(regexp_split_to_array(lower(value), '{ASCII_WS}+'), lambda t: t <> '') AS toks
FROM corpus_lines"""


def _exploded(tokens: str) -> str:
    return f"""
SELECT file_name, line_no, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS token_no, unnest(toks) AS token
FROM ({tokens})"""


CLEAN_STOP = f"""
SELECT DISTINCT regexp_replace(value, '^{UNICODE_WS}+|{UNICODE_WS}+$', '', 'g') AS word FROM stop_words
WHERE regexp_replace(value, '^{UNICODE_WS}+|{UNICODE_WS}+$', '', 'g') <> ''"""
RAW_STOP = r"""
SELECT DISTINCT lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM stop_words
WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''"""


def _counts(tokens: str, stop: str, min_length: int = 1) -> str:
    return f"""
SELECT token AS word, count(*) AS count FROM ({_exploded(tokens)}) t
WHERE length(token) >= {min_length} AND token NOT IN (SELECT word FROM ({stop}))
GROUP BY token"""


def _top(counts: str, n: int, word_order: str) -> str:
    return f"SELECT word, count FROM ({counts}) ORDER BY count DESC, word {word_order} LIMIT {n}"


TOKENIZE_CLEAN = _exploded(CLEAN_TOKENS)
TOKENIZE_RAW = _exploded(RAW_TOKENS)
STRIP_PUNCTUATION = f"SELECT file_name, line_no, regexp_replace(value, '{PUNCT}', '', 'g') AS value FROM corpus_lines"
REMOVE_STOP_WORDS = f"""
SELECT * FROM ({TOKENIZE_CLEAN}) WHERE token NOT IN (SELECT word FROM ({CLEAN_STOP}))"""
LONG_TOKENS = f"SELECT * FROM ({TOKENIZE_RAW}) WHERE length(token) >= 7"
STOP_WORD_LIST = RAW_STOP
PARSE_STORED_COUNTS = """
SELECT file_name, split_part(value, chr(9), 1) AS word,
  CASE WHEN regexp_full_match(trim(split_part(value, chr(9), 2)), '-?[0-9]+')
       THEN try_cast(trim(split_part(value, chr(9), 2)) AS BIGINT) END AS count
FROM count_lines WHERE value <> ''"""
MERGE_WORD_COUNTS = f"""
SELECT word, CAST(sum(count) AS BIGINT) AS count FROM ({PARSE_STORED_COUNTS}) WHERE count IS NOT NULL GROUP BY word"""
WORD_COUNTS_CLEAN = _counts(CLEAN_TOKENS, CLEAN_STOP)
WORD_COUNTS_RAW = _counts(RAW_TOKENS, RAW_STOP)
LONG_WORD_COUNTS = _counts(RAW_TOKENS, RAW_STOP, 7)
STORE_WORD_COUNTS = f"SELECT word || chr(9) || CAST(count AS VARCHAR) AS value FROM ({LONG_WORD_COUNTS})"
TOP_WORDS = _top(WORD_COUNTS_CLEAN, 10, "ASC")
TOP_LONG_WORDS = _top(LONG_WORD_COUNTS, 100, "DESC")
TOP_WORDS_OVERALL = _top(WORD_COUNTS_RAW, 100, "DESC")
TOP_WORDS_FROM_STORED_COUNTS = TOP_LONG_WORDS
TOP_LONG_WORDS_ALPHABETICAL = _top(LONG_WORD_COUNTS, 100, "ASC")
TOP_WORDS_PER_FILE = f"""
SELECT file_name, word, count FROM (
  SELECT file_name, token AS word, count(*) AS count,
    row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, token DESC) AS r
  FROM ({_exploded(RAW_TOKENS)}) t
  WHERE length(token) >= 7 AND token NOT IN (SELECT word FROM ({RAW_STOP}))
  GROUP BY file_name, token) WHERE r <= 100"""
WORD_JOB_COUNTS = f"""
SELECT (SELECT count(*) FROM corpus_lines) AS input_records,
  (SELECT count(*) FROM ({TOP_LONG_WORDS})) AS output_records"""
WORD_INDEX = f"""
SELECT token AS word, file_name, line_no, list(token_no ORDER BY token_no) AS positions
FROM ({TOKENIZE_CLEAN}) WHERE token NOT IN (SELECT word FROM ({RAW_STOP})) GROUP BY ALL"""
DISTINCTIVE_WORDS = f"""
WITH tokens AS (
  SELECT doc_id, unnest(regexp_split_to_array(regexp_replace(lower(text), '{PUNCT}', '', 'g'), '{UNICODE_WS}+')) AS word
  FROM documents),
counts AS (
  SELECT doc_id, word, count(*) AS count FROM tokens
  WHERE word <> '' AND word NOT IN (SELECT word FROM ({RAW_STOP})) GROUP BY ALL),
frequency AS (SELECT word, count(*) AS documents FROM counts GROUP BY 1)
SELECT doc_id, word, count, documents, count * ln((SELECT count(DISTINCT doc_id) FROM counts) / documents) AS score
FROM counts JOIN frequency USING (word)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) <= 10"""
