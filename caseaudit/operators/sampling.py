"""Balanced, quota-driven sampling of exact row counts per group.

``DataFrame.sample`` and ``sampleBy`` draw fractions; an audit needs *exactly* ``k`` rows per
group, spread across strata (claim types): one row of every stratum before a second row of any.
The draw is expressed with two ``row_number`` windows whose bounds are literals, so Catalyst
plans a ``WindowGroupLimit`` that trims every group to ``k`` rows inside each map task, before
the shuffle. A group holding a large share of all rows therefore never reaches a single task in
full: with ``buckets`` set, the trimmed rows of each map task go first to one of ``buckets``
sub-groups, and only ``k`` rows per sub-group reach the final ranking.

Order comes from seeded hash keys (:func:`caseaudit.functions.columns.draw_key`), so a rerun with
the same seed and input draws the same rows whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups of the first trimming level. A hot group is spread over this many reducers, each of
# which receives at most k rows per map task that saw the group.
DEFAULT_BUCKETS = 16

_BUCKET = "_trim_bucket"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
    colocate: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of every group in the given order, numbered 1..k in ``rank_col``.

    Groups with fewer rows keep all of them. ``k`` must be a Python int so that Spark can trim
    rows before each shuffle. With ``buckets > 1`` the trim runs in two levels, first within
    (group, map-task bucket) and then within the group, which bounds the rows any task receives
    for a hot group. With ``colocate`` (a prefix of the group columns) the trimmed rows end up
    hash-partitioned by those columns, so later windows over them need no further shuffle; this
    is safe because every group is already trimmed to at most ``k * buckets`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _cols(order_cols)
    w_group = Window.partitionBy(*group_cols).orderBy(*order)
    out = df
    if buckets > 1:
        out = out.withColumn(_BUCKET, F.spark_partition_id() % F.lit(buckets))
        w1 = Window.partitionBy(*group_cols, _BUCKET).orderBy(*order)
        out = out.withColumn(rank_col, F.row_number().over(w1)).filter(F.col(rank_col) <= k)
        out = out.drop(_BUCKET)
        if colocate:
            out = out.repartition(*colocate)
        return out.withColumn(rank_col, F.row_number().over(w_group)).filter(F.col(rank_col) <= k)
    out = out.withColumn(rank_col, F.row_number().over(w_group)).filter(F.col(rank_col) <= k)
    return out.repartition(*colocate) if colocate else out


def stratum_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    stratum_col: str,
    order_cols: Sequence[str | Column],
    rank_col: str = "stratum_rank",
    split: bool = False,
) -> DataFrame:
    """Number every row within (group, stratum) in the given order, 1..n without gaps.

    A NULL stratum is a stratum of its own. With ``split`` the first order column must be a column of
    evenly spread longs: each stratum is numbered in parts by its top bits, after the rows of lower
    parts, so that no task sorts a whole stratum.
    """
    if split:
        keys = [*group_cols, stratum_col, "_part"]
        parts = df.withColumn("_part", F.shiftright(F.col(order_cols[0]), 54))
        sizes = parts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
        below = F.sum("_size").over(Window.partitionBy(*keys[:-1]).orderBy("_part")) - F.col("_size")
        sizes = sizes.select(*[F.col(k).alias(f"_of_{k}") for k in keys], below.alias("_below"))
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
        inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*_cols(order_cols)))
        return parts.join(sizes, same).withColumn(rank_col, F.col("_below") + inside).select(*df.columns, rank_col)
    w = Window.partitionBy(*group_cols, stratum_col).orderBy(*_cols(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w))


def balanced_pick(
    df: DataFrame,
    group_cols: Sequence[str],
    stratum_col: str,
    stratum_order: Sequence[str | Column],
    pick_order: Sequence[str | Column],
    k: int,
    rank_col: str = "pick_no",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rank rows per group so that any prefix of the ranking is balanced across strata.

    Rows are first ranked within their stratum by ``stratum_order``; the group's ranking then
    takes rank-1 rows of every stratum (in ``pick_order``), then rank-2 rows, and so on. Keeping
    ``rank_col <= q`` for any ``q <= k`` draws ``min(q, n)`` rows whose per-stratum counts differ
    by at most one, except strata that are exhausted. Only the first ``k`` ranks are returned.
    """
    trimmed = top_k_per_group(df, [*group_cols, stratum_col], stratum_order, k, "stratum_rank", buckets)
    w = Window.partitionBy(*group_cols).orderBy(F.col("stratum_rank"), *_cols(pick_order))
    return trimmed.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def remove_drawn_copies(
    candidates: DataFrame,
    drawn: DataFrame,
    key_cols: Sequence[str],
    row_col: str,
    order_col: str,
) -> DataFrame:
    """Remove from ``candidates`` one copy per row of ``drawn`` (bag difference).

    Rows match on ``key_cols`` plus the struct column ``row_col`` (NULL fields match NULL).
    Repeated candidate rows are separate candidates: if two copies exist and one was drawn, one
    remains. Drawn rows and candidates are stacked and numbered per identity, drawn rows first;
    a candidate survives when its number among the candidates exceeds the number drawn. Copies
    are interchangeable, so which of them is removed does not change the remaining multiset.
    """
    marks = drawn.select(*key_cols, row_col).withColumn("_is_drawn", F.lit(1))
    both = candidates.withColumn("_is_drawn", F.lit(0)).unionByName(marks, allowMissingColumns=True)
    same = Window.partitionBy(*key_cols, row_col)
    ordered = same.orderBy(F.col("_is_drawn").desc(), F.col(order_col))
    return (
        both.withColumn("_drawn_copies", F.sum("_is_drawn").over(same))
        .withColumn("_copy_no", F.row_number().over(ordered))
        .filter((F.col("_is_drawn") == 0) & (F.col("_copy_no") > 2 * F.col("_drawn_copies")))
        .drop("_is_drawn", "_drawn_copies", "_copy_no")
    )
