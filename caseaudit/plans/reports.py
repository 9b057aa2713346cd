"""Reports around the audit draw: stage views, shortfalls, coverage, activity and estimates.

All counts of the draw come from :class:`~caseaudit.plans.audit.AuditDraw`: the summary and the
quotas follow from the pool sizes, so most reports need one aggregation over the candidates and
no ranking at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.columns import count_distinct_with_null, draw_key, month_key, normalize_key
from caseaudit.operators.sampling import balanced_pick, stratum_rank
from caseaudit.plans.audit import AuditDraw
from caseaudit.plans.policy import CATEGORIES, STAGES, AuditPolicy
from caseaudit.plans.pools import G, in_period, is_paid, payment_candidates, pool, roster, roster_months
from caseaudit.sources.schemas import AMOUNT, CASE_COLUMNS, SAMPLE_COLUMNS, STAFF
from caseaudit.sources.tables import Sources

FIXED_STAGES = ("fast_track", "refusal", "second_hand", "medical")

# Progress messages of the audit procedure, per stage: "For employee <key> <n> <suffix>".
MESSAGE_PREFIX = "Dla pracownika "
MESSAGE_SUFFIXES = {
    "fast_track": "fast trackow",
    "refusal": "odmow",
    "second_hand": "akceptacji na druga reke",
    "approval": "akceptacji",
    "medical": "opinii medycznych",
    "top_up": "losowych uzupełnień",
}


# Stage views of the draw ----------------------------------------------------------------------


def quota_sample(draw: AuditDraw) -> DataFrame:
    """The fixed-quota stages: fast track, refusals, second-hand approvals, medical opinions."""
    return draw.stage_picks(FIXED_STAGES).select(*SAMPLE_COLUMNS)


def remaining_quota(draw: AuditDraw) -> DataFrame:
    q = draw.exact_quotas
    fixed = F.col("q_fast_track") + F.col("q_refusal") + F.col("q_second_hand")
    return q.select(
        *G,
        "role",
        (fixed + F.col("q_medical")).cast("bigint").alias("fixed_drawn"),
        F.when(F.col("role").isin(*draw.policy.approval_fill_roles), F.lit(draw.policy.target) - fixed)
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("approval_quota"),
        (F.lit(draw.policy.target) - fixed - F.col("q_medical") - F.col("q_approval")).cast("bigint").alias("gap_before_top_up"),
    )


def fill_to_target(draw: AuditDraw) -> DataFrame:
    """The approval stage: regular employees filled up from the payouts they approved."""
    return draw.stage_picks(("approval",)).select(*CASE_COLUMNS, "pick_no")


def top_up(draw: AuditDraw, mode: str = "corrected") -> DataFrame:
    stages = draw.stage_picks()
    return draw.top_up_picks(stages, mode).select(*CASE_COLUMNS, F.col("pick_no").cast("int"))


def balanced_sample(sources: Sources, policy: AuditPolicy | None = None, k: int = 2) -> DataFrame:
    """``k`` fast-track payouts per audited employee and month, spread across claim types."""
    policy = policy or AuditPolicy()
    ft = pool(sources, "fast_track", policy)
    ident = list(CASE_COLUMNS)
    keyed = ft.withColumn("_k1", draw_key(policy.seed, "balanced", *ident)).withColumn(
        "_k2", draw_key(policy.seed, "balanced-pick", *ident)
    ).withColumn("_id", F.xxhash64(*ident))
    picked = balanced_pick(keyed, G, "claim_type", ["_k1", "_id"], ["_k2", "_id"], k, "pick_no")
    return picked.select(*CASE_COLUMNS, F.col("pick_no").cast("int"))


def fast_track_stratum_rank(sources: Sources, policy: AuditPolicy | None = None) -> DataFrame:
    """Every fast-track candidate numbered within (month, employee, claim type) in random order."""
    policy = policy or AuditPolicy()
    ft = pool(sources, "fast_track", policy)
    ident = list(CASE_COLUMNS)
    keyed = ft.withColumn("_k", draw_key(policy.seed, "stratum", *ident)).withColumn("_id", F.xxhash64(*ident))
    ranked = stratum_rank(keyed, G, "claim_type", ["_k", "_id"], split=True)
    return ranked.select(*G, "claim_type", "payment_request_id", F.col("stratum_rank").cast("int"))


# The cap guard --------------------------------------------------------------------------------


def cap_check(sample: DataFrame, cap: int = 5, keys: tuple[str, ...] = ("employee", "decision_month")) -> DataFrame:
    """Largest row count per (employee, decision month) and whether it stays within the cap.

    A NULL month is a group of its own; an empty table passes with ``max_group_rows = 0``.
    """
    groups = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    agg = groups.agg(F.count(F.lit(1)).alias("groups"), F.coalesce(F.max("_rows"), F.lit(0)).alias("max_group_rows"))
    return agg.select(
        F.col("groups").cast("bigint"),
        F.col("max_group_rows").cast("bigint"),
        (F.col("max_group_rows") <= cap).alias("passes"),
    )


# Summary-based reports -----------------------------------------------------------------------


def shortfall_report(draw: AuditDraw) -> DataFrame:
    target = draw.policy.target
    summ = draw.summary().select(*G, "total")
    sizes = draw.exact_quotas.select(*G, "role", "fallback_size")
    joined = summ.join(sizes, G).filter(F.col("total") < target)
    return joined.select(
        *G,
        "role",
        "total",
        (F.lit(target) - F.col("total")).cast("bigint").alias("missing"),
        F.col("fallback_size").alias("candidates"),
        F.when(F.col("fallback_size") == 0, F.lit("no candidates")).otherwise(F.lit("pools exhausted")).alias("reason"),
    )


def _summary_long(draw: AuditDraw) -> DataFrame:
    summ = draw.summary()
    stack = ", ".join(f"'{s}', {s}" for s in STAGES)
    return summ.selectExpr(*G, "total", f"stack({len(STAGES)}, {stack}) as (stage, n)")


def stage_fill_rates(draw: AuditDraw) -> DataFrame:
    target = draw.policy.target
    long = _summary_long(draw)
    return long.groupBy("audit_month", "stage").agg(
        F.sum("n").cast("bigint").alias("drawn"),
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count_if(F.col("total") < target).cast("bigint").alias("short_employees"),
    )


def progress_report(draw: AuditDraw) -> DataFrame:
    long = _summary_long(draw)
    suffix = F.lit(None).cast("string")
    for stage, text in MESSAGE_SUFFIXES.items():
        suffix = F.when(F.col("stage") == stage, F.lit(text)).otherwise(suffix)
    message = F.concat(
        F.lit(MESSAGE_PREFIX), F.col("employee"), F.lit(" "), F.col("n").cast("string"), F.lit(" "), suffix
    )
    return long.select(*G, "stage", F.col("n").cast("bigint"), message.alias("message"))


def claim_type_coverage(draw: AuditDraw) -> DataFrame:
    """Per month and stage: claim types available in the pools, covered by the draw, rows drawn."""
    types = draw.candidates.groupBy(*G, "category").agg(count_distinct_with_null("claim_type").alias("t"))
    q = draw.exact_quotas
    stack = ", ".join(f"'{s}', q_{s}" for s in CATEGORIES)
    drawn = q.selectExpr(*G, f"stack({len(CATEGORIES)}, {stack}) as (category, d)")
    per = drawn.join(types, [*G, "category"], "left").withColumn("t", F.coalesce(F.col("t"), F.lit(0)))
    return per.groupBy("audit_month", F.col("category").alias("stage")).agg(
        F.sum("t").cast("bigint").alias("types_available"),
        F.sum(F.least(F.col("d"), F.col("t"))).cast("bigint").alias("types_covered"),
        F.sum("d").cast("bigint").alias("drawn"),
    )


def under_quota_users(sources: Sources, draw: AuditDraw, month: int) -> DataFrame:
    """Directory entries of employees whose audit for ``month`` fell short of the target."""
    short = draw.summary().filter((F.col("audit_month") == month) & (F.col("total") < draw.policy.target))
    staff = sources.staff
    return staff.join(short.select("employee"), normalize_key(staff["corporate_key"]) == short["employee"], "left_semi").select(*STAFF.fieldNames())


# Activity and payouts ------------------------------------------------------------------------


def employee_month_activity(sources: Sources, policy: AuditPolicy | None = None) -> DataFrame:
    """Per roster employee and month: requests registered, approved, self-approved; refusals; opinions."""
    policy = policy or AuditPolicy()
    r = roster(sources.staff)
    grid = roster_months(r, policy.months)
    pay = sources.payments.filter(in_period("decision_date", policy))
    reg, appr = normalize_key("payment_registrar"), normalize_key("payment_approver")
    month = month_key("decision_date")
    pairs = F.array(
        F.struct(F.lit("registered").alias("m"), reg.alias("e")),
        F.struct(F.lit("approved").alias("m"), appr.alias("e")),
        F.when(reg == appr, F.struct(F.lit("self_approved").alias("m"), reg.alias("e"))),
    )
    ids = (
        pay.select(month.alias("audit_month"), "payment_request_id", F.explode(pairs).alias("p"))
        .filter(F.col("p").isNotNull() & F.col("p.e").isNotNull())
        .select("audit_month", F.col("p.e").alias("employee"), F.col("p.m").alias("measure"), F.col("payment_request_id").alias("id"))
    )
    md = sources.medical_decisions.filter(in_period("medical_opinion_date", policy)).select(
        month_key("medical_opinion_date").alias("audit_month"),
        normalize_key("opinion_user_code").alias("employee"),
        F.lit("opinions").alias("measure"),
        F.col("medical_decision_id").alias("id"),
    )
    distinct_counts = (
        ids.unionByName(md)
        .groupBy(*G, "measure")
        .agg(F.count_distinct("id").alias("n"))
        .groupBy(*G)
        .pivot("measure", ["registered", "approved", "self_approved", "opinions"])
        .agg(F.first("n"))
    )
    refused = (
        sources.dashboard.filter(in_period("decision_date", policy))
        .filter(normalize_key("component_status") == "REFUSED")
        .select(month_key("decision_date").alias("audit_month"), normalize_key("component_registrar").alias("employee"))
        .groupBy(*G)
        .agg(F.count(F.lit(1)).alias("refused"))
    )
    out = grid.join(distinct_counts, G, "left").join(refused, G, "left")
    return out.select(
        *G,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("registered", "approved", "self_approved", "refused", "opinions")],
    )


def dual_role_payments(sources: Sources, policy: AuditPolicy | None = None) -> DataFrame:
    """Two-person payouts that are candidates both for their registrar and for their approver."""
    policy = policy or AuditPolicy()
    r = roster(sources.staff).select("employee")
    cands = payment_candidates(sources.payments, policy, extra=("payout_amount",)).filter(
        F.col("category").isin("second_hand", "approval")
    ).join(r, "employee", "left_semi")
    per_id = cands.groupBy("audit_month", "payment_request_id").agg(
        F.count_if(F.col("category") == "second_hand").alias("_sh"),
        F.count_if(F.col("category") == "approval").alias("_ap"),
        F.max("payout_amount").alias("payout_amount"),
    ).filter((F.col("_sh") > 0) & (F.col("_ap") > 0))
    return per_id.groupBy("audit_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("payout_amount").cast("decimal(38,2)").alias("payout_sum"),
    )


def unpooled_payouts(sources: Sources, policy: AuditPolicy | None = None) -> DataFrame:
    """Paid payouts in the period that no payment pool takes, by month and reason."""
    policy = policy or AuditPolicy()
    reg, appr = normalize_key("payment_registrar"), normalize_key("payment_approver")
    payout = F.col("payout_amount")
    thr = F.lit(policy.threshold).cast(AMOUNT)
    reason = (
        F.when(reg.isNull() | appr.isNull() | payout.isNull(), F.lit("incomplete"))
        .when((reg == appr) & (payout > thr), F.lit("self_approved_above_threshold"))
        .when((reg != appr) & (payout <= thr), F.lit("two_person_up_to_threshold"))
    )
    paid = is_paid(normalize_key("payment_status"), normalize_key("component_status"))
    rows = sources.payments.filter(in_period("decision_date", policy)).filter(paid).select(
        month_key("decision_date").alias("audit_month"), reason.alias("reason"), payout
    ).filter(F.col("reason").isNotNull())
    return rows.groupBy("audit_month", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("payout_amount"), F.lit(0)).cast("decimal(38,2)").alias("payout_sum"),
    )


def approx_claims_per_employee(sources: Sources, lg_config_k: int = 14) -> DataFrame:
    """Distinct claims per registrar and decision month, estimated with an HLL sketch.

    The DataSketches HLL sketch keeps exact hashed coupons while a group is small and switches to
    registers when it grows, so small groups are counted (almost) exactly and large ones within
    about 0.8 % (``lg_config_k = 14``); each group's state stays a few kilobytes at most, merged
    partially before the shuffle.
    """
    rows = sources.payments.select(
        normalize_key("payment_registrar").alias("employee"), "decision_month", "claim_no"
    ).filter(F.col("employee").isNotNull() & F.col("decision_month").isNotNull())
    return rows.groupBy("employee", "decision_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("claim_no", lg_config_k)).cast("double").alias("claims_estimate")
    )


def approx_payout_quantiles(sources: Sources, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of paid payouts per claim type, from a quantile sketch."""
    paid = is_paid(normalize_key("payment_status"), normalize_key("component_status"))
    rows = sources.payments.filter(paid & F.col("payout_amount").isNotNull()).select("claim_type", "payout_amount")
    agg = rows.groupBy("claim_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx("payout_amount", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "claim_type", "rows", F.col("_q")[0].cast(AMOUNT).alias("p50"), F.col("_q")[1].cast(AMOUNT).alias("p90")
    )

