"""Dynamic pivot: one output column per key discovered in the data.

The key discovery is a small distinct job whose result (one name per employee) comes back to the
driver; the pivot itself is Spark's ``groupBy().pivot(column, values)``, which aggregates
partially before the shuffle. Passing the discovered values avoids a second discovery job and
keeps NULL keys out of the column list, while rows with a NULL key still form their row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.columns import quote_name

class PivotKeyError(ValueError):
    """The discovered keys cannot be used as column names."""


def pivot_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col``."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def key_list(df: DataFrame, col: str, sep: str = ",") -> DataFrame:
    """One row with the bracket-quoted distinct keys, sorted by code point and joined by ``sep``.

    NULL when there is no key. Sorting runs in the aggregate over the distinct keys only.
    """
    keys = pivot_keys(df, col)
    # Sort the raw keys, then quote: quoting first would change the order ("A!" < "A").
    agg = keys.agg(F.transform(F.array_sort(F.collect_list(F.col(col))), quote_name).alias("_keys"))
    return agg.select(
        F.when(F.size("_keys") > 0, F.array_join("_keys", sep)).alias("key_list")
    )


def collect_keys(df: DataFrame, col: str, reserved: Sequence[str] = ()) -> list[str]:
    """The distinct non-NULL keys, sorted by code point; with ``reserved``, checked for use as columns beside those."""
    keys = sorted(r[0] for r in pivot_keys(df, col).collect())  # Python orders strings by code point
    if reserved:
        check_columns(keys, reserved)
    return keys


def check_columns(keys: Sequence[str], reserved: Sequence[str]) -> None:
    """Raise unless every key can be a column beside ``reserved``; column names ignore case."""
    seen = {c.lower() for c in reserved}
    clash = [k for k in keys if k.lower() in seen or seen.add(k.lower())]
    if clash:
        raise PivotKeyError(f"pivot keys equal to other column names: {clash}")


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def pivot_map(
    df: DataFrame, index: Sequence[str], key: str, value: str, name: str, agg=F.max, hidden: Sequence[str] = ()
) -> DataFrame:
    """The pivot with one map column instead of wide columns: every key of the data on every row.

    It is built from the long cells, so keys may be any strings and as many as there are.
    """
    keys = F.array(*map(F.lit, collect_keys(df, key))).cast("array<string>")
    groups = [*index, *hidden]
    cells = df.groupBy(*groups, key).agg(agg(F.col(value)).alias("_value"))
    filled = F.when(F.col(key).isNotNull(), F.struct(F.col(key), F.col("_value")))
    rows = cells.groupBy(*groups).agg(F.map_from_entries(F.collect_list(filled)).alias("_cells"))
    values = F.transform(keys, lambda k: F.element_at("_cells", k))
    return rows.select(*map(column, index), F.map_from_arrays(keys, values).alias(name))


def dynamic_pivot(
    df: DataFrame,
    index: Sequence[str],
    key: str,
    value: str,
    keys: Sequence[str] | None = None,
    agg=F.max,
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Wide pivot: rows grouped by ``index + hidden``, one column per key holding ``agg(value)``.

    Only ``index`` columns are shown, so a hidden column splits rows without appearing. Keys are
    discovered from the data unless given; a key with no value in a group is NULL.
    """
    groups = [*index, *hidden]
    keys = collect_keys(df, key) if keys is None else list(keys)
    check_columns(keys, groups)
    if not keys:
        return df.select(*groups).distinct().select(*index)
    wide = df.groupBy(*groups).pivot(key, keys).agg(agg(F.col(value)))
    return wide.select(*map(column, [*index, *keys]))

