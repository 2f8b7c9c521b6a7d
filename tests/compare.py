"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same(df, con, sql, allow_empty=False):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    cols = df.columns
    duck_cols = [d[0] for d in con.execute(sql).description]
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; extra={extra} missing={missing}")
    assert allow_empty or len(got) > 0, "empty result: the comparison proves nothing"
