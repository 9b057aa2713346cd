"""Multiset comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_rows, duck_rows, columns):
    left, right = as_bag(spark_rows), as_bag(duck_rows)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"results differ on {columns}: {sum(left.values())} vs {sum(right.values())} rows; "
            f"only in Spark {only_spark}; only in DuckDB {only_duck}"
        )
