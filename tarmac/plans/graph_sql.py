"""Reference SQL (DuckDB dialect) for the graph jobs that SQL can state,
written independently of the Spark code and used by the tests."""

from __future__ import annotations

GRAPH_EDGES = """WITH names AS (
  SELECT regexp_extract_all(line, '[^ \\t]+') AS n FROM adjacency_lines
)
SELECT DISTINCT n[1] AS src, unnest(n[2:]) AS dst FROM names WHERE len(n) > 1"""

# Query name to reference SQL.
GRAPH_REFERENCE_SQL = {"graph_edges": GRAPH_EDGES}
