"""Findings about single claims, for auditors to look into beside the drawn cases.

They show payouts made against a medical refusal, payouts split to stay under the limit for
approving alone, by one employee or among colleagues, payouts approved in a circle or by people who
were not employed, refusals that were reversed, and components that the dashboard, and with it the
audit, misses or misplaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.functions.columns import normalize_key
from caseaudit.plans.policy import AuditPolicy
from caseaudit.plans.pools import is_paid
from caseaudit.session import written_table
from caseaudit.sources.schemas import AMOUNT
from caseaudit.sources.tables import Sources


def _paid(payments: DataFrame) -> DataFrame:
    return payments.filter(is_paid(normalize_key("payment_status"), normalize_key("component_status")))


def overruled_opinions(sources: Sources) -> DataFrame:
    """Payouts whose latest medical opinion by the decision date was for refusal.

    Payments and opinions are put in one order of time per component, and each payment takes the
    last opinion before it, so no payment is paired with every opinion.
    """
    payment = ["payment_request_id", "decision_date", "payout_amount", "payment_registrar", "payment_approver"]
    opinion = ["medical_decision_id", "medical_opinion_date", "opinion_user_code"]
    paid = _paid(sources.payments).filter(F.col("decision_date").isNotNull() & F.col("component_id").isNotNull())
    given = sources.medical_decisions.filter(F.col("medical_decision").isNotNull())
    events = paid.select("component_id", F.col("decision_date").alias("day"), F.struct(*payment).alias("payment")).unionByName(
        given.select(
            "component_id", F.col("medical_opinion_date").alias("day"),
            F.struct(*opinion, (normalize_key("medical_decision") == "FALSE").alias("refused")).alias("opinion"),
        ),
        allowMissingColumns=True,
    )
    # On equal days opinions come first, the one with the larger id last.
    in_time = Window.partitionBy("component_id").orderBy("day", F.col("opinion.medical_decision_id").asc_nulls_last())
    latest = F.last("opinion", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    overruled = events.withColumn("latest", latest).filter(F.col("payment").isNotNull() & F.col("latest.refused"))
    return overruled.select(
        "payment.payment_request_id", "component_id", *[f"payment.{c}" for c in payment[1:]], *[f"latest.{c}" for c in opinion]
    ).distinct()


def _approved_alone(sources: Sources, limit: Column) -> DataFrame:
    """Paid payouts up to ``limit`` that the employee who entered them approved too."""
    employee = normalize_key("payment_registrar")
    return _paid(sources.payments).filter((employee == normalize_key("payment_approver")) & (F.col("payout_amount") <= limit))


def split_payouts(sources: Sources, policy: AuditPolicy | None = None) -> DataFrame:
    """Claims on which an employee's self-approved small payouts together exceed the threshold."""
    limit = F.lit((policy or AuditPolicy()).threshold).cast(AMOUNT)
    requests = _approved_alone(sources, limit).groupBy(normalize_key("payment_registrar").alias("employee"), "claim_no", "payment_request_id").agg(
        F.max("payout_amount").alias("payout"), F.min("decision_date").alias("first"), F.max("decision_date").alias("last")
    )
    return (
        requests.groupBy("employee", "claim_no")
        .agg(
            F.count(F.lit(1)).alias("payouts"),
            F.sum("payout").cast("decimal(38,2)").alias("payout_sum"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
        .filter(F.col("payout_sum") > limit)
    )


def payout_bursts(sources: Sources, policy: AuditPolicy | None = None, *, days: int = 14) -> DataFrame:
    """Self-approved small payouts on one claim, each at most ``days`` after the one before, that together exceed the threshold.

    Unlike ``split_payouts`` it adds up the payouts of all employees, so it shows amounts split among colleagues,
    and it leaves out payouts that only add up over a long time. A request counts once, on its first decision date.
    """
    limit = F.lit((policy or AuditPolicy()).threshold).cast(AMOUNT)
    requests = _approved_alone(sources, limit).groupBy("claim_no", "payment_request_id").agg(
        F.max("payout_amount").alias("payout"), F.min("decision_date").alias("day"), F.collect_set(normalize_key("payment_registrar")).alias("by")
    )
    # Dates are midnights; half a day more includes the last day, also where clocks change.
    burst = F.session_window(F.col("day").cast("timestamp"), f"{24 * days + 12} hours")
    return (
        requests.groupBy("claim_no", burst)
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count(F.lit(1)).alias("payouts"),
            F.size(F.array_distinct(F.flatten(F.collect_set("by")))).cast("long").alias("employees"),
            F.sum("payout").cast("decimal(38,2)").alias("payout_sum"),
        )
        .filter(F.col("payout_sum") > limit)
        .drop("session_window")
    )


def dashboard_gaps(sources: Sources) -> DataFrame:
    """Components that the dashboard lacks, or whose status none of its latest rows shows."""
    shown = sources.dashboard.groupBy("component_id", normalize_key("component_status").alias("status")).agg(
        F.max("refreshed_at").alias("at")
    )
    current = shown.groupBy("component_id").agg(
        F.max("at").alias("latest"), F.collect_list(F.struct("status", "at")).alias("statuses")
    )
    own = normalize_key("component_status")
    agrees = F.exists("statuses", lambda s: (s["at"] == F.col("latest")) & s["status"].eqNullSafe(own))
    finding = F.when(F.col("latest").isNull(), "missing").when(~agrees, "differs")
    return (
        sources.components.join(current, "component_id", "left")
        .select("component_id", "component_status", "registration_user_code", finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def _reachable(steps: DataFrame) -> DataFrame:
    """All (claim, from, to) that a chain of one or more steps leads to.

    Each round doubles the length of the chains, and their number on a claim is bounded by its
    employees. Steps that can't lie on a circle, as nobody leads there or on from there, are left out first.
    """
    arrivals = steps.select("claim_no", F.col("to").alias("from"))
    departures = steps.select("claim_no", F.col("from").alias("to"))
    found = written_table(
        steps.join(arrivals.distinct(), ["claim_no", "from"], "left_semi").join(departures.distinct(), ["claim_no", "to"], "left_semi")
        .select("claim_no", "from", "to"), "approval_steps",
    )
    known, last = found.count(), -1
    while known > last:
        onward = found.select("claim_no", F.col("from").alias("to"), F.col("to").alias("end"))
        longer = found.join(onward, ["claim_no", "to"]).select("claim_no", "from", F.col("end").alias("to"))
        found = written_table(found.unionByName(longer).distinct(), "approval_steps")
        known, last = found.count(), known
    return found


def approval_rings(sources: Sources) -> DataFrame:
    """Employees who approve each other's payment requests on one claim, directly or through others."""
    requests = sources.payments.select(
        "claim_no", normalize_key("payment_registrar").alias("from"), normalize_key("payment_approver").alias("to"), "payment_request_id",
    ).filter(F.col("from") != F.col("to"))
    chains = _reachable(requests.select("claim_no", "from", "to").distinct())
    back = chains.select("claim_no", F.col("to").alias("from"), F.col("from").alias("to"))
    members = chains.join(back, ["claim_no", "from", "to"], "left_semi").groupBy("claim_no", F.col("from").alias("employee")).agg(
        F.min("to").alias("ring"), F.count(F.lit(1)).alias("members")
    )
    members = written_table(members, "approval_rings")
    by_registrar = members.select("claim_no", F.col("employee").alias("from"), "ring", "members")
    by_approver = members.select("claim_no", F.col("employee").alias("to"), "ring")
    inside = requests.join(by_registrar, ["claim_no", "from"]).join(by_approver, ["claim_no", "ring", "to"])
    parts = F.explode(F.array(
        F.struct(F.col("from").alias("employee"), F.col("payment_request_id").alias("registered"), F.lit(None).cast("bigint").alias("approved")),
        F.struct(F.col("to").alias("employee"), F.lit(None).cast("bigint").alias("registered"), F.col("payment_request_id").alias("approved")),
    ))
    return inside.select("claim_no", "ring", "members", parts.alias("part")).groupBy("claim_no", "ring", "part.employee", "members").agg(
        F.count_distinct("part.registered").alias("registered"), F.count_distinct("part.approved").alias("approved")
    ).select("claim_no", "ring", "employee", "members", "registered", "approved")


def payouts_outside_employment(sources: Sources) -> DataFrame:
    """Payouts that were registered or approved under the code of someone not employed on that day."""
    spells = sources.staff.groupBy(normalize_key("corporate_key").alias("employee")).agg(
        F.collect_list(F.struct("hired_on", "left_on")).alias("spells"), F.min("hired_on").alias("first_hired")
    )
    parts = F.explode(F.array(*[
        F.struct(F.lit(part).alias("part"), normalize_key(code).alias("employee"))
        for part, code in (("registrar", "payment_registrar"), ("approver", "payment_approver"))
    ]))
    paid = _paid(sources.payments).filter(F.col("decision_date").isNotNull())
    named = paid.select("payment_request_id", "decision_date", "payout_amount", parts.alias("by")).select("payment_request_id", "by.*", "decision_date", "payout_amount")
    day = F.col("decision_date")
    employed = F.exists("spells", lambda s: (s["hired_on"] <= day) & (s["left_on"].isNull() | (s["left_on"] >= day)))
    reason = F.when(F.col("first_hired").isNull(), "unknown").when(F.col("first_hired") > day, "not_hired").otherwise("left")
    found = named.filter(F.col("employee").isNotNull()).join(spells, "employee", "left").filter(F.col("spells").isNull() | ~employed)
    return found.select("payment_request_id", "part", "employee", "decision_date", "payout_amount", reason.alias("reason")).distinct()


def reversed_refusals(sources: Sources) -> DataFrame:
    """Components that were refused and paid out on a later day, with the latest such refusal.

    Decisions are first reduced to one row per component, status and day, so a component has few however
    often its rows repeat.
    """
    status = normalize_key("component_status")
    days = sources.dashboard.filter(F.col("decision_date").isNotNull() & status.isin("REFUSED", "PAIDOUT")).groupBy(
        "component_id", status.alias("status"), "decision_date"
    ).agg(F.min(normalize_key("decided_by")).alias("by"))
    component = Window.partitionBy("component_id")
    day, paid, refused = F.col("decision_date"), F.col("status") == "PAIDOUT", F.col("status") == "REFUSED"
    known = days.withColumn("last_paid", F.max(F.when(paid, day)).over(component))
    known = known.withColumn("refused_on", F.max(F.when(refused & (day < F.col("last_paid")), day)).over(component))
    return known.filter(F.col("refused_on").isNotNull()).groupBy("component_id", "refused_on").agg(
        F.min(F.when(refused & (day == F.col("refused_on")), F.col("by"))).alias("refused_by"),
        F.min(F.when(paid & (day > F.col("refused_on")), day)).alias("paid_on"),
    ).select("component_id", "refused_on", "refused_by", "paid_on")
