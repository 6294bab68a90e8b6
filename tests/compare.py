"""Order-insensitive comparison of a Spark result with an Arrow table."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def arrow_rows(table):
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return Counter(tuple(_norm(c[i]) for c in cols) for i in range(table.num_rows))


def assert_same_rows(df, table):
    assert [c.lower() for c in df.columns] == [c.lower() for c in table.column_names]
    left, right = spark_rows(df), arrow_rows(table)
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:3]}; "
        f"{sum(only_right.values())} only in the SQL statement, e.g. {list(only_right)[:3]}"
    )
