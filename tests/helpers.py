"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of(df_rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df_rows]


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Compare two lists of tuples as multisets, numbers with a small tolerance."""
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows vs {len(expected)} expected"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{context}: row widths differ {x} vs {y}"
        for xv, yv in zip(x, y):
            if not _same(xv, yv):
                raise AssertionError(f"{context}: row {i} differs:\n  spark:  {x}\n  oracle: {y}")


def assert_matches_sql(df, con, sql: str, context: str = "") -> None:
    cols = df.columns
    actual = rows_of(df.collect(), cols)
    res = con.sql(sql)
    ecols = res.columns
    assert len(ecols) == len(cols), f"{context}: columns {cols} vs {ecols}"
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert_same_rows(actual, expected, context)
