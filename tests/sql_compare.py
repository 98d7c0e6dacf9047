"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("feed_messages", "push_payloads", "light_responses", "thermo_objects", "wards",
          "room_readings", "occupancy_samples", "events")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with each table of ``data_dir`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _exact_part(row: tuple) -> tuple:
    return tuple("number" if isinstance(v, float) else _exact_part(v) if isinstance(v, tuple) else v for v in row)


def without_close(extra: Counter, missing: Counter) -> tuple[Counter, Counter]:
    """Both sides less the pairs of rows that differ only in the last digits of floats."""
    open_rows: dict[tuple, list] = {}
    for row in missing.elements():
        open_rows.setdefault(_exact_part(row), []).append(row)
    left = Counter()
    for row in extra.elements():
        others = open_rows.get(_exact_part(row), [])
        match = next((i for i, other in enumerate(others) if _close(row, other)), None)
        if match is None:
            left[row] += 1
        else:
            others.pop(match)
    return left, Counter(row for rows in open_rows.values() for row in rows)


def compare(df, sql: str, data_dir: str) -> tuple[Counter, Counter]:
    """(rows only Spark gave, rows only DuckDB gave); both empty when equal."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalised(df.collect())
    want = normalised(expected)
    return without_close(got - want, want - got)
