"""Comparing a job's result with its reference SQL evaluated by DuckDB.

Used by the test suite: the SQL runs over the same Parquet tables, each
registered as a view under its table name.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence


def duckdb_rows(sql: str, source: str, tables: Iterable[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the Parquet tables of ``source``; return (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables if tables is not None else [f[: -len(".parquet")] for f in os.listdir(source) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row: Sequence) -> tuple:
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def normalise(rows: Iterable[Sequence], digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=_key)


def differences(actual: Iterable[Sequence], expected: Iterable[Sequence], digits: int = 6, show: int = 5) -> list:
    """Rows present in one side and not the other (after normalising), up to ``show`` of each."""
    a, e = normalise(actual, digits), normalise(expected, digits)
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    only_a = list((ca - ce).elements())[:show]
    only_e = list((ce - ca).elements())[:show]
    return [("only in job", r) for r in only_a] + [("only in reference", r) for r in only_e]
