"""Reference SQL (DuckDB dialect) for the text jobs, written independently of
the Spark code and used by the tests."""

from __future__ import annotations

# Lines of every document: split at LF, a final empty piece dropped, an
# empty text kept as one empty line.
_LINES = """pieces AS (
  SELECT doc_id, source, string_split(text, chr(10)) AS p FROM documents
), lines AS (
  SELECT doc_id, source, i AS line_no, p[i] AS line
  FROM pieces, range(1, len(p) + 1) r(i)
  WHERE NOT (i = len(p) AND len(p) > 1 AND p[i] = '')
)"""

# 'regex' tokens of each line.
_REGEX_TOKENS = f"""{_LINES}, runs AS (
  SELECT line, regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+') AS r FROM lines
), toks AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]') AND len(r) > 0
    THEN list_concat([''], r) ELSE r END AS t FROM runs
), words AS (SELECT unnest(t) AS word FROM toks)"""

WORD_COUNT = """SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM documents)
GROUP BY word"""

SHELL_WORD_COUNT = f"""WITH {_LINES}, toks AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
    ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t FROM lines
)
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(t) AS word FROM toks) GROUP BY word"""

LINE_COUNTS = f"""WITH {_LINES}
SELECT source AS unit, false AS is_total, count(*)::BIGINT AS n FROM lines GROUP BY source
UNION ALL SELECT 'ALL', true, count(*)::BIGINT FROM lines"""

ROUND_ROBIN_LINE_COUNTS = f"""WITH {_LINES}
SELECT (line_no % 3)::INTEGER AS bucket, count(*)::BIGINT AS n FROM lines GROUP BY 1"""

TEXT_STAGE_COUNTS = f"""WITH {_REGEX_TOKENS}
SELECT 'lines' AS stage, (SELECT count(*) FROM lines)::BIGINT AS n
UNION ALL SELECT 'tokens', (SELECT count(*) FROM words)::BIGINT
UNION ALL SELECT 'distinct_words', (SELECT count(DISTINCT word) FROM words)::BIGINT"""

VOCABULARY_BY_LENGTH = f"""WITH {_REGEX_TOKENS}
SELECT (length(word) % 10)::INTEGER AS bucket, count(DISTINCT word)::BIGINT AS n_words FROM words GROUP BY 1"""

ROUTED_VOCABULARY = f"""WITH {_REGEX_TOKENS}
SELECT CASE WHEN regexp_matches(word, '^[a-z]') THEN 'lower' WHEN regexp_matches(word, '^[A-Z]') THEN 'upper'
  ELSE 'other' END AS class, word, count(*)::BIGINT AS n FROM words GROUP BY word"""

FIRST_LINE = """SELECT doc_id, string_split(text, chr(10))[1] AS line FROM documents ORDER BY doc_id LIMIT 1"""

LINE_TOKENS = f"""WITH {_LINES}, modes AS (
  SELECT doc_id, line_no, 'words' AS mode, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM lines
  UNION ALL
  SELECT doc_id, line_no, 'regex',
    CASE WHEN line = '' THEN ['']
         WHEN regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]') AND len(regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+')) > 0
           THEN list_concat([''], regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+'))
         ELSE regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+') END
  FROM lines
  UNION ALL
  SELECT doc_id, line_no, 'space',
    CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
      ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END
  FROM lines
)
SELECT mode, doc_id, line_no::INTEGER AS line_no, i::INTEGER AS pos, t[i] AS word
FROM modes, range(1, len(t) + 1) r(i)"""

VOCABULARY_BY_INITIAL = f"""WITH {_REGEX_TOKENS}, distinct_words AS (SELECT DISTINCT word FROM words), classed AS (
  SELECT word, CASE WHEN regexp_matches(word, '^[a-z]') THEN 'lower' WHEN regexp_matches(word, '^[A-Z]') THEN 'upper'
    ELSE 'other' END AS class FROM distinct_words
)
SELECT class, count(*)::BIGINT AS n_words,
  list_sort(list(DISTINCT substr(word, 1, 1)) FILTER (length(word) > 0)) AS initials
FROM classed GROUP BY class"""

DOCUMENT_KEYWORDS = """WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM documents
), pairs AS (SELECT doc_id, word, count(*) AS n FROM words GROUP BY ALL
), spread AS (SELECT word, count(*) AS df FROM pairs GROUP BY word
), weighed AS (
  SELECT doc_id, word, n, round(n * ln((SELECT count(DISTINCT doc_id) FROM words)::DOUBLE / df), 6) AS weight
  FROM pairs JOIN spread USING (word)
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, word)::INTEGER AS rank, word, n, weight
FROM weighed WHERE weight > 0 QUALIFY rank <= 5"""

# Query name to reference SQL.
TEXT_REFERENCE_SQL = {
    "word_count": WORD_COUNT,
    "streaming_word_count": WORD_COUNT,
    "shell_word_count": SHELL_WORD_COUNT,
    "line_counts": LINE_COUNTS,
    "round_robin_line_counts": ROUND_ROBIN_LINE_COUNTS,
    "text_stage_counts": TEXT_STAGE_COUNTS,
    "vocabulary_by_length": VOCABULARY_BY_LENGTH,
    "routed_vocabulary": ROUTED_VOCABULARY,
    "first_line": FIRST_LINE,
    "line_tokens": LINE_TOKENS,
    "vocabulary_by_initial": VOCABULARY_BY_INITIAL,
    "document_keywords": DOCUMENT_KEYWORDS,
}
