"""Comparison helpers for tests: Spark results against DuckDB statements."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


class DuckResult:
    """Rows of a DuckDB statement as Python values (NULL stays None)."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(sql: str, folder: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, __import__("decimal").Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df) -> list[tuple]:
    """Rows of a Spark or pandas frame as normalized tuples."""
    if hasattr(df, "toPandas"):
        data = [tuple(_norm(v) for v in r) for r in df.collect()]
    elif isinstance(df, DuckResult):
        data = [tuple(_norm(v) for v in row) for row in df.rows]
    else:
        data = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False)]
    return data


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9, columns=None):
    """Multiset equality with float tolerance; columns compared by position."""
    if columns is not None:
        assert list(actual.columns) == list(columns)
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        assert all(_close(p, q, rel, abs_) for p, q in zip(x, y)), f"{x} != {y}"
