"""Shared building blocks of the DuckDB statements that restate each job's result.

Each job module keeps, as top-level constants next to its code, a SQL
statement of what it computes; tests run them with DuckDB over the same
tables (registered as views under their table names) and compare with the
Spark result. These fragments state the wire format and the grid once, by
brute force where the Spark side uses a closed form.
"""

# A coordinate as commonly written, or NaN / Infinity, with blanks around it.
NUMBER_RE = r"\s*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*"

# One row per record (topic_partition, record_offset) with its decoded payload.
RECORDS_CTE = """
records AS (
  SELECT DISTINCT topic_partition, record_offset, broker_ts, decode(payload) AS value
  FROM wire_records
),
fields AS (
  SELECT *, string_split(value, ', ') AS f FROM records
)"""

# Parsable records: x, y and the text with every comma-space removed.
PARSED_CTE = RECORDS_CTE + f""",
parsed AS (
  SELECT topic_partition, record_offset, broker_ts,
         TRY_CAST(regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS x,
         TRY_CAST(regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS y,
         array_to_string(f[3:], '') AS text,
         value
  FROM fields
  WHERE value IS NOT NULL AND len(f) >= 2
    AND regexp_full_match(f[1], '{NUMBER_RE}')
    AND regexp_full_match(f[2], '{NUMBER_RE}')
)"""

# The 10,001 centres of the default grid.
CENTRES_CTE = """
centres AS (
  SELECT i,
         CASE WHEN i = 10000 THEN 17.0 ELSE (i % 100) * 34 + 17.0 END AS cx,
         CASE WHEN i = 10000 THEN 2412.0 ELSE (i // 100) * 24 + 12.0 END AS cy
  FROM range(10001) r(i)
)"""

# Every parsable record in its nearest cell, by a search over all centres.
CELLS_CTE = PARSED_CTE + "," + CENTRES_CTE + """,
finite AS (
  SELECT * FROM parsed WHERE NOT (isnan(x) OR isnan(y) OR isinf(x) OR isinf(y))
),
nearest AS (
  SELECT p.topic_partition, p.record_offset,
         min({'d': (c.cx - p.x) * (c.cx - p.x) + (c.cy - p.y) * (c.cy - p.y), 'i': c.i}).i AS cell
  FROM finite p, centres c
  GROUP BY p.topic_partition, p.record_offset
),
cells AS (
  SELECT p.*, CAST(coalesce(n.cell, 0) AS INTEGER) AS cell
  FROM parsed p LEFT JOIN nearest n USING (topic_partition, record_offset)
)"""

# Flagged records: the text contains at least one phrase, literally.
FLAGGED_CTE = CELLS_CTE + """,
flagged AS (
  SELECT * FROM cells c
  WHERE EXISTS (SELECT 1 FROM watch_phrases w WHERE contains(c.text, w.phrase))
)"""

# Valid rows of the legacy serving table.
STORED_CTE = """
stored AS (
  SELECT CAST(cell AS INTEGER) AS cell, CAST(count AS BIGINT) AS count
  FROM stored_counts
  WHERE count IS NOT NULL AND cell = floor(cell) AND cell >= 0 AND cell <= 10000
)"""


def cells_cte(centres: str) -> str:
    """``cells`` over ``parsed`` for a given centres CTE body (columns i, cx, cy)."""
    return PARSED_CTE + f""",
centres AS ({centres}),
finite AS (
  SELECT * FROM parsed WHERE NOT (isnan(x) OR isnan(y) OR isinf(x) OR isinf(y))
),
nearest AS (
  SELECT p.topic_partition, p.record_offset,
         min({{'d': (c.cx - p.x) * (c.cx - p.x) + (c.cy - p.y) * (c.cy - p.y), 'i': c.i}}).i AS cell
  FROM finite p, centres c
  GROUP BY p.topic_partition, p.record_offset
),
cells AS (
  SELECT p.*, CAST(coalesce(n.cell, 0) AS INTEGER) AS cell
  FROM parsed p LEFT JOIN nearest n USING (topic_partition, record_offset)
)"""


# The plain 100 x 100 lattice of 34 x 24 cells, without the extra cell.
PLAIN_CENTRES = "SELECT i, (i % 100) * 34 + 17.0 AS cx, (i // 100) * 24 + 12.0 AS cy FROM range(10000) r(i)"
# The 100 x 100 lattice of 34.8 x 24.7 cells covering the plane.
FINE_CENTRES = "SELECT i, (i % 100) * 34.8 + 17.4 AS cx, (i // 100) * 24.7 + 12.35 AS cy FROM range(10000) r(i)"
