"""Reference SQL (DuckDB dialect) for the delay jobs that SQL can state,
written independently of the Spark code and used by the tests."""

from __future__ import annotations


def _unq(x: str) -> str:
    return f"""CASE WHEN starts_with({x}, '"') THEN regexp_replace({x}, '^"|"$|"(")', '\\1', 'g') ELSE {x} END"""


# Scoring lines: field i + 1 holds on-time position i (1-based lists here).
SCORING_FLIGHT_KEYS = f"""WITH split AS (
  SELECT file, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1) AS f
  FROM scoring_lines
), named AS (
  SELECT file, line_no, {_unq('f[7]')} AS d, {_unq('f[12]')} AS num, {_unq('f[31]')} AS dep, {_unq('f[5]')} AS dom
  FROM split
)
SELECT file, line_no,
  num || '_' || CASE WHEN len(string_split(d, '/')) = 3 THEN replace(d, '/', '-') ELSE d END || '_' || dep AS flight_key,
  dom AS day_of_month
FROM named"""

LATEST_DELAY_LABELS = """SELECT flight_key, arg_max(delayed, label_seq) AS delayed,
  arg_max(delayed, label_seq) = 'TRUE' AS is_delayed
FROM delay_labels GROUP BY flight_key"""

# Query name to reference SQL.
DELAY_REFERENCE_SQL = {
    "scoring_flight_keys": SCORING_FLIGHT_KEYS,
    "latest_delay_labels": LATEST_DELAY_LABELS,
}
