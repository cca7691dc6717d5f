"""Comparing a Spark result with an expected table as multisets of rows, with a tolerance for doubles.

Both sides travel through Arrow, which keeps NULL and NaN apart and integers as integers.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pyarrow as pa

TABLES = ("sensor_messages", "message_feed", "view_feed", "text_lines", "job_events")


def duck(tables_dir: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list | tuple):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    return v


def _rows(table: pa.Table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(c[i]) for c in cols) for i in range(table.num_rows)]


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 5)) if isinstance(x, float) else (2, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual, expected: pa.Table, ordered: bool = False) -> None:
    """``actual`` is a Spark DataFrame; ``expected`` an Arrow table."""
    got = actual.toArrow()
    assert got.column_names == expected.column_names, (got.column_names, expected.column_names)
    a, e = _rows(got), _rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        ok = len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_))
        assert ok, f"row {i} differs:\n  got      {ra}\n  expected {re_}"
