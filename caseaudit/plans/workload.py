"""The workload report: metric feeds stacked into one long table and pivoted per employee.

Twelve feeds measure the claims department's work (assessments, open and resolved claims,
registrations, payment requests, medical opinions, ...). Each is a table of
``(employee, aspect, volume, category)``. The report stacks them (a bag union) and pivots the long
table to one column per employee, holding the largest volume. Employee codes are normalised
(upper case, trailing blanks removed) before they become column names; the columns are
discovered from the data and ordered by code point.

Published wide, the matrix has one bigint column per employee. The query form returns the same
numbers as a ``volumes`` map with every discovered key on every row, which keeps the schema fixed
while the set of employees changes.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.functions.columns import month_key, normalize_key
from caseaudit.operators.pivot import collect_keys, column, dynamic_pivot, key_list, pivot_map
from caseaudit.plans.pools import in_period
from caseaudit.plans.policy import AuditPolicy
from caseaudit.sources.schemas import METRIC_RECORD
from caseaudit.sources.tables import Sources

# The twelve feeds of the report, in stacking order.
FEEDS = (
    "assessment", "open", "resolved", "pending", "life_transactions", "registered_components",
    "payment_requests", "registrations", "medical_opinions", "decisions", "waiting", "tia",
)
METRIC_COLUMNS = METRIC_RECORD.fieldNames()


def conform_feed(feed: DataFrame) -> DataFrame:
    """Take a feed's four columns by position, whatever they are called, and type them."""
    first4 = feed.columns[:4]
    renamed = feed.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(first4, METRIC_COLUMNS)])
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRIC_RECORD.fields])


def consolidate_metrics(feeds: list[DataFrame]) -> DataFrame:
    """Stack separately built feeds by position into the long table, keeping repeats."""
    return reduce(DataFrame.unionByName, [conform_feed(f) for f in feeds])


def stacked_feed(workload_feed: DataFrame) -> DataFrame:
    """The long table of the stored, already stacked feeds: rows of the twelve feeds, as stored."""
    return workload_feed.filter(F.col("feed").isin(*FEEDS)).select(*METRIC_COLUMNS)


def all_metrics(workload_feed: DataFrame) -> DataFrame:
    """The long table of every stored feed, for the pivots, which take whatever they find."""
    return workload_feed.select(*METRIC_COLUMNS)


def with_employee_key(long: DataFrame) -> DataFrame:
    return long.withColumn("employee_key", normalize_key("employee"))


def discover_employee_keys(long: DataFrame) -> list[str]:
    return collect_keys(with_employee_key(long), "employee_key")


def matrix_wide(long: DataFrame, index: list[str], hidden: list[str] = (), keys: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """The wide pivot of a long metric table and the employee keys that became its columns."""
    keyed = with_employee_key(long)
    if keys is None:
        keys = discover_employee_keys(long)
    wide = dynamic_pivot(keyed, index, "employee_key", "volume", keys, F.max, hidden)
    return wide, keys


def matrix_map(long: DataFrame, index: list[str], hidden: list[str] = ()) -> DataFrame:
    return pivot_map(with_employee_key(long), index, "employee_key", "volume", "volumes", F.max, hidden)


def pivot_keys(sources: Sources) -> DataFrame:
    long = with_employee_key(all_metrics(sources.workload_feed))
    return long.select(F.col("employee_key").alias("employee")).filter(F.col("employee").isNotNull()).distinct()


def pivot_key_list(sources: Sources) -> DataFrame:
    return key_list(with_employee_key(all_metrics(sources.workload_feed)), "employee_key")


def dynamic_pivot_by_aspect(sources: Sources) -> DataFrame:
    """One row per aspect, the largest volume per employee key."""
    return matrix_map(all_metrics(sources.workload_feed), ["aspect"])


def workload_matrix(sources: Sources) -> DataFrame:
    """One row per (aspect, hidden category), showing the aspect and the volumes per employee."""
    return matrix_map(all_metrics(sources.workload_feed), ["aspect"], ["category"])


def workload_report(workload_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both results of the report: the long table and the wide matrix."""
    long = all_metrics(workload_feed)
    wide, _ = matrix_wide(long, ["aspect"], ["category"])
    return long, wide


def workload_matrix_monthly(sources: Sources) -> DataFrame:
    return matrix_map(monthly_metrics(sources.workload_feed), ["report_month", "aspect", "category"])


def monthly_metrics(workload_feed: DataFrame) -> DataFrame:
    return workload_feed.select(*METRIC_COLUMNS, month_key("report_date").alias("report_month"))


# Feeds rebuilt from the claims tables -------------------------------------------------------------


def feed_registered_components(components: DataFrame, policy: AuditPolicy | None = None) -> DataFrame:
    """Components each employee registered in the period, by component type."""
    policy = policy or AuditPolicy()
    rows = components.filter(in_period(F.to_date("registered_at"), policy)).select(
        normalize_key("registration_user_code").alias("employee"), F.col("component_type").alias("aspect")
    )
    return (
        rows.filter(F.col("employee").isNotNull())
        .groupBy("employee", "aspect")
        .agg(F.count(F.lit(1)).alias("volume"))
        .withColumn("category", F.lit("registered_components"))
    )


def feed_payment_requests(payments: DataFrame) -> DataFrame:
    """Distinct payment requests each employee registered, by payment status."""
    rows = payments.select(
        normalize_key("payment_registrar").alias("employee"),
        normalize_key("payment_status").alias("aspect"),
        "payment_request_id",
    ).filter(F.col("employee").isNotNull())
    return (
        rows.groupBy("employee", "aspect")
        .agg(F.count_distinct("payment_request_id").alias("volume"))
        .withColumn("category", F.lit("payment_requests"))
    )


def feed_medical_opinions(medical_decisions: DataFrame) -> DataFrame:
    """Distinct opinions each physician gave, by verdict (``unknown`` when NULL)."""
    rows = medical_decisions.select(
        normalize_key("opinion_user_code").alias("employee"),
        F.coalesce(F.col("medical_decision"), F.lit("unknown")).alias("aspect"),
        "medical_decision_id",
    ).filter(F.col("employee").isNotNull())
    return (
        rows.groupBy("employee", "aspect")
        .agg(F.count_distinct("medical_decision_id").alias("volume"))
        .withColumn("category", F.lit("medical_opinions"))
    )


#: Ages of open work in days, by the name under which the feed counts them.
OPEN_AGES = {"open up to 30 days": (0, 30), "open 31-90 days": (31, 90), "open over 90 days": (91, None)}


def feed_open_components(sources: Sources, first: _dt.date = _dt.date(2018, 1, 5), weeks: int = 104) -> DataFrame:
    """Components each employee had open on every weekly report date, by age.

    A component is open from its registration until the day before its first decision. It adds one to its
    count in the week in which it reaches an age and takes it away when it leaves, so it gives a few rows, not one
    for every week that it was open. The counts are then carried forward from week to week.
    """
    decided = sources.dashboard.groupBy("component_id").agg(F.min("decision_date").alias("decided_on"))
    components = sources.components.select(
        "component_id", normalize_key("registration_user_code").alias("employee"), F.to_date("registered_at").alias("since")
    ).filter(F.col("employee").isNotNull() & F.col("since").isNotNull())
    # Weeks are numbered from 0. Where an age begins between two report dates, the later one counts it first.
    week_from = lambda day: F.greatest(F.lit(0), F.ceil(F.date_diff(day, F.lit(first)) / 7)).cast("int")
    end = F.when(F.col("decided_on").isNull(), weeks).otherwise(week_from(F.col("decided_on")))
    changes = []
    for aspect, (low, high) in OPEN_AGES.items():
        start = week_from(F.date_add("since", low))
        stop = end if high is None else F.least(end, week_from(F.date_add("since", high + 1)))
        stop = F.least(stop, F.lit(weeks))
        changes += [F.when(start < stop, F.struct(F.lit(aspect).alias("aspect"), w.alias("week"), F.lit(n).alias("n"))) for w, n in ((start, 1), (stop, -1))]
    counted = components.join(decided, "component_id").select("employee", F.explode(F.array_compact(F.array(*changes))).alias("change"))
    totals = counted.groupBy("employee", "change.aspect", "change.week").agg(F.sum("change.n").alias("n"))
    by_week = Window.partitionBy("employee", "aspect").orderBy("week")
    carried = totals.select(
        "employee", "aspect", "week", F.sum("n").over(by_week).alias("volume"), F.lead("week", 1, weeks).over(by_week).alias("until")
    ).filter((F.col("volume") > 0) & (F.col("week") < F.col("until")))
    dated = carried.select("employee", "aspect", "volume", F.explode(F.sequence("week", F.col("until") - 1)).alias("week"))
    return dated.select(F.date_add(F.lit(first), F.col("week") * 7).alias("report_date"), "employee", "aspect", "volume", F.lit("open").alias("category"))


def claims_feeds(sources: Sources) -> DataFrame:
    return consolidate_metrics(
        [
            feed_registered_components(sources.components),
            feed_payment_requests(sources.payments),
            feed_medical_opinions(sources.medical_decisions),
        ]
    )


def workload_matrix_from_claims(sources: Sources) -> DataFrame:
    return matrix_map(claims_feeds(sources), ["aspect"], ["category"])


# Who approves whose payouts --------------------------------------------------------------------


def approval_pairs(payments: DataFrame) -> DataFrame:
    rows = payments.select(
        normalize_key("payment_registrar").alias("registrar"),
        normalize_key("payment_approver").alias("approver"),
        "payment_request_id",
    )
    return rows.filter(F.col("registrar") != F.col("approver"))


def approval_chain_wide(payments: DataFrame) -> DataFrame:
    """One column per approver; pairs without a request are NULL."""
    pairs = approval_pairs(payments)
    keys = collect_keys(pairs, "approver")
    return mask_zero_counts(dynamic_pivot(pairs, ["registrar"], "approver", "payment_request_id", keys, F.count_distinct), keys)


def approval_chain_matrix(sources: Sources) -> DataFrame:
    """Registrars as rows, approvers as keys, distinct two-person payment requests per pair."""
    return pivot_map(approval_pairs(sources.payments), ["registrar"], "approver", "payment_request_id", "approvals", F.count_distinct)


def mask_zero_counts(wide: DataFrame, keys: list[str]) -> DataFrame:
    cols = [column(c) for c in wide.columns if c not in keys]
    cols += [F.when(column(k) != 0, column(k).cast("bigint")).alias(k) for k in keys]
    return wide.select(*cols)
