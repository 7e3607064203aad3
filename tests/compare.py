"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

from tests.conftest import duck_views


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        if isinstance(a, float) and math.isnan(a):
            return b is None
        if isinstance(b, float) and math.isnan(b):
            return a is None
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_rows_match(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ {a} vs {b}"
        for x, y in zip(a, b):
            assert _close(x, y, rel, abs_), f"row {i} differs:\n spark {a}\n sql   {b}"


def check_against_sql(df, sql: str, data_dir: str, rel=1e-9, abs_=1e-9):
    con = duck_views(data_dir)
    cols = df.columns
    duck = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) AS q").fetchall()
    assert_rows_match([tuple(r) for r in df.collect()], duck, rel, abs_)
