"""Running reference SQL with DuckDB and comparing it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["wire_records", "watch_phrases", "corpus_lines", "stored_counts", "publish_points"]


class SqlResult:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def run_sql(folder: str, sql: str) -> SqlResult:
    """Run ``sql`` with DuckDB over the tables of ``folder``, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return SqlResult(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (4, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (2, v)
        return (2, round(v, 9))
    if isinstance(v, decimal.Decimal):
        return _norm(float(v)) if v != int(v) else (4, int(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (5, bytes(v))
    return (4, v)


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected: SqlResult, rel: float = 1e-9) -> None:
    """The Spark DataFrame holds the same multiset of rows as ``expected`` (columns matched by name)."""
    cols = spark_df.columns
    assert sorted(cols) == sorted(expected.columns), (cols, expected.columns)
    got = [tuple(r[c] for c in expected.columns) for r in spark_df.collect()]
    a, b = _sorted(got), _sorted(expected.rows)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va[0] == 2 and vb[0] == 2 and not (math.isinf(va[1]) or math.isinf(vb[1])):
                assert math.isclose(va[1], vb[1], rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert va == vb, (ra, rb)
