"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np


def norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        return float(f"{float(v):.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> int:
    """Same multiset of rows (and same column names when given); returns the row count."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    expected = [tuple(norm(x) for x in r) for r in rel.fetchall()]
    got = rows_of_spark(df)
    assert df.columns == duck_cols, (df.columns, duck_cols)
    if columns is not None:
        assert df.columns == columns
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"rows differ: {len(expected)} expected, {len(got)} got; "
                             f"missing {missing}; unexpected {extra}")
    return len(got)
