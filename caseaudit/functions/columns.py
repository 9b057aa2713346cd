"""Column expressions used across the audit and workload jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(col: Column | str) -> Column:
    """Comparison key of an employee code or status text: upper case, trailing blanks removed.

    Codes typed by hand differ in case and trailing blanks; the audit treats such variants as
    equal. Leading blanks and accents are kept. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def month_key(date_col: Column | str) -> Column:
    """The yyyyMM integer of a date (NULL for NULL)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_start(month: int) -> _dt.date:
    return _dt.date(month // 100, month % 100, 1)


def month_end(month: int) -> _dt.date:
    y, m = divmod(month, 100)
    nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - _dt.timedelta(days=1)


def next_month(month: int) -> int:
    y, m = divmod(month, 100)
    return (y + 1) * 100 + 1 if m == 12 else y * 100 + m + 1


def months_between_keys(first: int, last: int) -> list[int]:
    """All yyyyMM keys from ``first`` to ``last`` inclusive, in order."""
    out, m = [], first
    while m <= last:
        out.append(m)
        m = next_month(m)
    return out


def months_of_period(start: _dt.date, end: _dt.date) -> list[int]:
    return months_between_keys(start.year * 100 + start.month, end.year * 100 + end.month)


def previous_month_start(as_of: Column) -> Column:
    """First day of the calendar month before ``as_of``."""
    return F.trunc(F.add_months(as_of, -1), "month")


def previous_month_end(as_of: Column) -> Column:
    """Last day of the calendar month before ``as_of`` (leap years included)."""
    return F.last_day(F.add_months(as_of, -1))


def quote_name(col: Column) -> Column:
    """Bracket-quote a name, doubling any ``]`` inside it: ``a]b`` becomes ``[a]]b]``."""
    return F.concat(F.lit("["), F.replace(col, F.lit("]"), F.lit("]]")), F.lit("]"))


def draw_key(seed: int, phase: str, *cols: str | Column) -> Column:
    """A seeded pseudo-random sort key computed from the row's own values.

    Unlike ``rand(seed)``, it does not depend on partitioning or task order, so a rerun with the
    same seed and data picks the same rows, and every consumer of a sample sees the same draw.
    """
    return F.xxhash64(F.lit(seed), F.lit(phase), *cols)


def count_distinct_with_null(col: str | Column) -> Column:
    """Number of distinct values, NULL counting as one value of its own."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))
