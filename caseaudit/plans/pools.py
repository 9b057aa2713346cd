"""Candidate pools of the monthly audit.

Each pool turns report rows into *case records*: the row's case columns, the employee who owns
the case (the roster key) and the month it belongs to. Payments are scanned once for all three
payment pools: every qualifying row is exploded into its (category, owner) pairs, so the
fast-track, second-hand and approval pools share one Parquet scan. Codes and statuses are
compared through :func:`~caseaudit.functions.columns.normalize_key`; a NULL operand never
matches, so such rows drop out as they would in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.columns import month_key, normalize_key
from caseaudit.plans.policy import CATEGORIES, MEDICAL, REGULAR, AuditPolicy
from caseaudit.sources.schemas import AMOUNT, CASE_COLUMNS
from caseaudit.sources.tables import Sources

G = ["audit_month", "employee"]



def _null_str() -> Column:
    return F.lit(None).cast("string")


def _null_long() -> Column:
    return F.lit(None).cast("bigint")


def _null_amount() -> Column:
    return F.lit(None).cast(AMOUNT)


def _empty() -> Column:
    return F.lit("")


# Roster --------------------------------------------------------------------------------------


def roster(staff: DataFrame) -> DataFrame:
    """Audited employees, one row per normalised corporate key, with their role.

    Only rows with ``in_audit`` true count. A key on several audited rows gives one row, with
    role ``medical`` when any of them has the medical role.
    """
    return (
        staff.filter(F.col("in_audit"))
        .select(
            normalize_key("corporate_key").alias("employee"),
            F.coalesce(F.lower(F.trim(F.col("role"))) == F.lit(MEDICAL), F.lit(False)).alias("_medical"),
        )
        .filter(F.col("employee").isNotNull())
        .groupBy("employee")
        .agg(F.max("_medical").alias("_medical"))
        .select("employee", F.when(F.col("_medical"), F.lit(MEDICAL)).otherwise(F.lit(REGULAR)).alias("role"))
    )


def roster_months(roster_df: DataFrame, months: list[int]) -> DataFrame:
    """Every roster employee paired with every audited month (no join: a literal array is exploded)."""
    return roster_df.select(
        F.explode(F.array(*[F.lit(m) for m in months])).alias("audit_month"), "employee", "role"
    )


# Payments ------------------------------------------------------------------------------------


def conform_payments(payments: DataFrame) -> DataFrame:
    """Payments with the normalised codes and statuses that every payment pool filters on."""
    return (
        payments.withColumn("registrar_key", normalize_key("payment_registrar"))
        .withColumn("approver_key", normalize_key("payment_approver"))
        .withColumn("component_registrar_key", normalize_key("component_registrar"))
        .withColumn("decided_by_key", normalize_key("decided_by"))
        .withColumn("payment_status_key", normalize_key("payment_status"))
        .withColumn("component_status_key", normalize_key("component_status"))
        .withColumn("is_paid", is_paid(F.col("payment_status_key"), F.col("component_status_key")))
    )


def is_paid(payment_status_key: Column, component_status_key: Column) -> Column:
    """Paid means payment status PAID and component status PAIDOUT (false when either is NULL)."""
    return F.coalesce((payment_status_key == "PAID") & (component_status_key == "PAIDOUT"), F.lit(False))


def in_period(col: str | Column, policy: AuditPolicy) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(policy.period_start), F.lit(policy.period_end))


def _payment_case(owner: Column, category: str) -> list[Column]:
    return [
        month_key("decision_date").alias("audit_month"),
        owner.alias("employee"),
        F.lit(category).alias("category"),
        F.col("decision_month"),
        *[F.col(c) for c in CASE_COLUMNS[4:12]],
        F.col("payment_status"),
        F.col("request_amount"),
        F.col("component_registrar"),
        F.col("decided_by"),
        F.col("payment_registrar"),
        F.col("payment_approver"),
        F.col("payment_request_id"),
        F.col("component_id"),
        _null_long().alias("medical_decision_id"),
    ]


def payment_candidates(payments: DataFrame, policy: AuditPolicy, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fast-track, second-hand and approval candidates from one scan of payments.

    Self-approved payouts up to the threshold are fast-track cases of their registrar. Payouts
    above the threshold approved by a second person are second-hand cases of the registrar and
    approval cases of the approver, so one payment can be a candidate twice. Owners are not yet
    restricted to the roster. ``extra`` names source columns to carry along.
    """
    reg = normalize_key("payment_registrar")
    appr = normalize_key("payment_approver")
    paid = is_paid(normalize_key("payment_status"), normalize_key("component_status"))
    thr = F.lit(policy.threshold).cast(AMOUNT)
    small_self = (reg == appr) & (F.col("payout_amount") <= thr)
    big_two = (reg != appr) & (F.col("payout_amount") > thr)
    owners = (
        F.when(small_self, F.array(F.struct(F.lit("fast_track").alias("category"), reg.alias("owner"))))
        .when(
            big_two,
            F.array(
                F.struct(F.lit("second_hand").alias("category"), reg.alias("owner")),
                F.struct(F.lit("approval").alias("category"), appr.alias("owner")),
            ),
        )
    )
    qualifying = payments.filter(in_period("decision_date", policy)).filter(paid).filter(owners.isNotNull())
    exploded = qualifying.select("*", F.explode(owners).alias("_role"))
    cols = _payment_case(F.col("_role.owner"), "x")
    cols[2] = F.col("_role.category").alias("category")
    return exploded.select(*cols, *extra)


def refusal_candidates(dashboard: DataFrame, policy: AuditPolicy, extra: tuple[str, ...] = ()) -> DataFrame:
    """Refused components in the period, as cases of the component's registrar."""
    rows = dashboard.filter(in_period("decision_date", policy)).filter(
        normalize_key("component_status") == "REFUSED"
    )
    return rows.select(
        month_key("decision_date").alias("audit_month"),
        normalize_key("component_registrar").alias("employee"),
        F.lit("refusal").alias("category"),
        F.col("decision_month"),
        *[F.col(c) for c in CASE_COLUMNS[4:12]],
        _empty().alias("payment_status"),
        _null_amount().alias("request_amount"),
        F.col("component_registrar"),
        F.col("decided_by"),
        _empty().alias("payment_registrar"),
        _empty().alias("payment_approver"),
        _null_long().alias("payment_request_id"),
        F.col("component_id"),
        _null_long().alias("medical_decision_id"),
        *extra,
    )


# Medical opinions ----------------------------------------------------------------------------

LINEAGE_COLUMNS = [
    "medical_decision_id", "component_id", "medical_opinion_date", "opinion_user_code",
    "medical_decision", "registration_user_code", "customer_contract_id", "claim_id",
    "business_line", "claim_no", "contract_no", "contract_type", "agreement_type", "claim_type",
    "claim_status", "component_status",
]

_DASHBOARD_CASE = ["business_line", "claim_no", "contract_no", "contract_type", "agreement_type",
                   "claim_type", "claim_status", "component_status", "component_registrar"]


def medical_lineage_rows(
    medical_decisions: DataFrame,
    components: DataFrame,
    contracts: DataFrame,
    claims: DataFrame,
    dashboard: DataFrame,
    policy: AuditPolicy | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Every opinion linked to its component, contract, claim and dashboard rows (inner joins).

    The opinion, component and dashboard joins share the key ``component_id``, so they run on
    one hash partitioning; the contract and claim joins follow. ``claims`` only proves that the
    claim exists (a semi join). With ``policy`` only opinions dated in its period are joined.
    The result also carries the dashboard row's ``component_registrar``, and the opinion's ``extra`` columns.
    """
    md = medical_decisions.select(
        "medical_decision_id", "component_id", "medical_opinion_date", "opinion_user_code", "medical_decision", *extra
    )
    if policy is not None:
        md = md.filter(in_period("medical_opinion_date", policy))
    comp = components.select("component_id", "customer_contract_id", "registration_user_code")
    dash = dashboard.select("component_id", *_DASHBOARD_CASE)
    contract = contracts.select("customer_contract_id", "claim_id")
    claim = claims.select("claim_id")
    return (
        md.join(comp, "component_id")
        .join(dash, "component_id")
        .join(contract, "customer_contract_id")
        .join(claim, "claim_id", "left_semi")
    )


def medical_lineage(sources: Sources) -> DataFrame:
    return medical_lineage_rows(
        sources.medical_decisions, sources.components, sources.contracts, sources.claims, sources.dashboard
    ).select(*LINEAGE_COLUMNS)


def medical_candidates(lineage: DataFrame, policy: AuditPolicy, extra: tuple[str, ...] = ()) -> DataFrame:
    """Independent opinions in the period: the author did not register the component."""
    author = normalize_key("opinion_user_code")
    rows = lineage.filter(in_period("medical_opinion_date", policy)).filter(
        author != normalize_key("registration_user_code")
    )
    month = month_key("medical_opinion_date")
    return rows.select(
        month.alias("audit_month"),
        author.alias("employee"),
        F.lit("medical").alias("category"),
        month.alias("decision_month"),
        *[F.col(c) for c in CASE_COLUMNS[4:12]],
        _empty().alias("payment_status"),
        _null_amount().alias("request_amount"),
        F.col("component_registrar"),
        F.col("opinion_user_code").alias("decided_by"),
        _null_str().alias("payment_registrar"),
        _null_str().alias("payment_approver"),
        _null_long().alias("payment_request_id"),
        F.col("component_id"),
        F.col("medical_decision_id"),
        *extra,
    )


# Pools on the roster -------------------------------------------------------------------------


def on_roster(candidates: DataFrame, roster_df: DataFrame, keep_role: bool = False) -> DataFrame:
    """Keep candidates whose owner is an audited employee, optionally with the owner's role.

    The roster comes from the staff directory, a small dimension; Spark's planner broadcasts it
    when its estimated size is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    if keep_role:
        return candidates.join(roster_df.select("employee", "role"), "employee")
    return candidates.join(roster_df.select("employee"), "employee", "left_semi")


def _ordered(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*CASE_COLUMNS, *extra)


def pool(sources: Sources, category: str, policy: AuditPolicy | None = None) -> DataFrame:
    """One candidate pool, restricted to the roster, as case records."""
    policy = policy or AuditPolicy()
    r = roster(sources.staff)
    if category in ("fast_track", "second_hand", "approval"):
        cands = payment_candidates(sources.payments, policy).filter(F.col("category") == category)
    elif category == "refusal":
        cands = refusal_candidates(sources.dashboard, policy)
    elif category == "medical":
        cands = medical_candidates(
            medical_lineage_rows(
                sources.medical_decisions, sources.components, sources.contracts, sources.claims,
                sources.dashboard, policy,
            ),
            policy,
        )
    else:
        raise ValueError(f"unknown category {category}")
    return _ordered(on_roster(cands, r))


def all_candidates(sources: Sources, policy: AuditPolicy, roster_df: DataFrame | None = None) -> DataFrame:
    """The five pools together, each row with its category and its owner's role.

    Payments are scanned once for the three payment pools; refusals and opinions are added by a
    bag union, and one roster join restricts all of them.
    """
    r = roster_df if roster_df is not None else roster(sources.staff)
    lineage = medical_lineage_rows(
        sources.medical_decisions, sources.components, sources.contracts, sources.claims,
        sources.dashboard, policy,
    )
    cands = reduce(
        DataFrame.unionByName,
        [
            payment_candidates(sources.payments, policy),
            refusal_candidates(sources.dashboard, policy),
            medical_candidates(lineage, policy),
        ],
    )
    return on_roster(cands, r, keep_role=True).select(*CASE_COLUMNS, "role")


def fallback_pool(sources: Sources, medical: bool = False, policy: AuditPolicy | None = None) -> DataFrame:
    """Union of the payment and refusal pools (plus opinions with ``medical``), repeats kept."""
    policy = policy or AuditPolicy()
    cats = ("approval", "second_hand", "fast_track", "refusal") + (("medical",) if medical else ())
    cands = all_candidates(sources, policy).filter(F.col("category").isin(*cats))
    return _ordered(cands)


def pool_sizes(candidates: DataFrame, grid: DataFrame) -> DataFrame:
    """Row counts of the five pools and distinct claim types per roster employee and month.

    The counts are one aggregation over the candidates (partially aggregated before the
    shuffle), left-joined to the roster-month grid so that empty months count 0.
    """
    counts = candidates.groupBy(*G).agg(
        *[F.count_if(F.col("category") == c).alias(c) for c in CATEGORIES],
        (F.count_distinct("claim_type") + F.max(F.col("claim_type").isNull().cast("int"))).alias("claim_types"),
    )
    joined = grid.join(counts, G, "left")
    return joined.select(
        *G, "role", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [*CATEGORIES, "claim_types"]]
    )
