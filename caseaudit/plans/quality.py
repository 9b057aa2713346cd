"""Checks of the input reports that change which cases can be audited.

They are run before an audit to explain its pools: rows without a decision date or owner, codes
that are not in canonical form, repeated report rows, broken links along the claim chain,
self-given medical opinions and candidates that arrived after their month was drawn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.columns import month_key, normalize_key
from caseaudit.plans.policy import AuditPolicy
from caseaudit.plans.pools import in_period, medical_lineage_rows, on_roster, payment_candidates, refusal_candidates, roster
from caseaudit.sources.tables import Sources


def _check_rows(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One aggregation over ``df`` counting the rows failing each check, then one row per check."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.selectExpr(f"'{table}' as table_name", f"stack({len(checks)}, {stack}) as (check, rows)").select(
        "table_name", "check", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def _noncanonical(col: str) -> Column:
    return F.coalesce(F.col(col) != normalize_key(col), F.lit(False))


def source_quality(sources: Sources) -> DataFrame:
    pay = sources.payments
    payments = _check_rows(
        pay,
        "payments",
        {
            "null_decision_date": F.col("decision_date").isNull(),
            "month_mismatch": F.col("decision_date").isNotNull()
            & F.coalesce(F.col("decision_month") != month_key("decision_date"), F.lit(True)),
            "null_payout": F.col("payout_amount").isNull(),
            "null_registrar": F.col("payment_registrar").isNull(),
            "null_approver": F.col("payment_approver").isNull(),
            "noncanonical_code": _noncanonical("payment_registrar") | _noncanonical("payment_approver"),
        },
    )
    dashboard = _check_rows(
        sources.dashboard,
        "dashboard",
        {"null_decision_date": F.col("decision_date").isNull(), "null_registrar": F.col("component_registrar").isNull()},
    )
    medical = _check_rows(
        sources.medical_decisions,
        "medical_decisions",
        {"null_author": F.col("opinion_user_code").isNull(), "null_verdict": F.col("medical_decision").isNull()},
    )
    staff = sources.staff.select(F.upper(F.col("corporate_key")).alias("k"))
    dup_keys = staff.groupBy("k").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    staff_dups = dup_keys.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit("staff").alias("table_name"), F.lit("duplicate_key").alias("check"), "rows"
    )
    return reduce(DataFrame.unionByName, [payments, dashboard, medical, staff_dups])


# Links along the claim chain: (link name, child table, child key, parent table, parent key).
LINKS = (
    ("contracts.claim_id", "contracts", "claim_id", "claims", "claim_id"),
    ("components.customer_contract_id", "components", "customer_contract_id", "contracts", "customer_contract_id"),
    ("dashboard.component_id", "dashboard", "component_id", "components", "component_id"),
    ("payments.component_id", "payments", "component_id", "components", "component_id"),
    ("medical_decisions.component_id", "medical_decisions", "component_id", "components", "component_id"),
)


def orphan_links(sources: Sources) -> DataFrame:
    """Per link: child rows and those whose parent id matches no parent row."""
    parts = []
    for name, child, ckey, parent, pkey in LINKS:
        c = sources.table(child).select(F.col(ckey).alias("_id"))
        p = sources.table(parent).select(F.col(pkey).alias("_id"), F.lit(True).alias("_found")).distinct()
        joined = c.join(p, "_id", "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).cast("bigint").alias("child_rows"),
                F.count_if(F.col("_found").isNull()).cast("bigint").alias("orphan_rows"),
            ).select(F.lit(name).alias("link"), "child_rows", "orphan_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_source_rows(sources: Sources) -> DataFrame:
    """Repeated rows in the two report tables, and keys found on several rows."""
    parts = []
    for table, key in (("payments", "payment_request_id"), ("dashboard", "component_id")):
        df = sources.table(table)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        rows = copies.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        keys = (
            df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).cast("bigint").alias("keys_on_several_rows"))
        )
        parts.append(
            rows.withColumn("table_name", F.lit(table))
            .join(keys.withColumn("table_name", F.lit(table)), "table_name")
            .select(
                "table_name", "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "keys_on_several_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def self_opinions(sources: Sources, policy: AuditPolicy | None = None) -> DataFrame:
    """Opinions in the period given by the component's own registrar, per author and month."""
    policy = policy or AuditPolicy()
    lineage = medical_lineage_rows(
        sources.medical_decisions, sources.components, sources.contracts, sources.claims, sources.dashboard, policy
    )
    author = normalize_key("opinion_user_code")
    own = lineage.filter(author == normalize_key("registration_user_code"))
    return own.groupBy(author.alias("employee"), month_key("medical_opinion_date").alias("audit_month")).agg(
        F.count_distinct("medical_decision_id").cast("bigint").alias("opinions")
    )


def late_candidates(sources: Sources, policy: AuditPolicy | None = None) -> DataFrame:
    """Payment and refusal candidates that arrived at or after their month's draw.

    A month is drawn at midnight starting the next month; a candidate is late when its source row
    was loaded (payments) or refreshed (dashboard) at or after that time.
    """
    policy = policy or AuditPolicy()
    r = roster(sources.staff)
    pay = payment_candidates(sources.payments, policy, extra=("loaded_at",)).withColumnRenamed("loaded_at", "_arrived")
    ref = refusal_candidates(sources.dashboard, policy, extra=("refreshed_at",)).withColumnRenamed("refreshed_at", "_arrived")
    cands = on_roster(pay.unionByName(ref), r)
    draw_time = F.to_timestamp_ntz(
        F.add_months(F.to_date(F.concat(F.col("audit_month").cast("string"), F.lit("01")), "yyyyMMdd"), 1)
    )
    per = cands.groupBy("audit_month", "employee", F.col("category").alias("stage")).agg(
        F.count_if(F.col("_arrived") >= draw_time).cast("bigint").alias("late"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )
    return per.filter(F.col("late") > 0)


def late_months(sources: Sources, policy: AuditPolicy | None = None) -> list[int]:
    """The audited months that have at least one late candidate (a small driver-side list)."""
    rows = late_candidates(sources, policy).select("audit_month").distinct().collect()
    return sorted(r[0] for r in rows)

