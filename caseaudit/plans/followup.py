"""What auditors need once cases are drawn: their files, the odds of the draw and its history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.plans.audit import AuditDraw, stage_quotas
from caseaudit.plans.policy import CATEGORIES, STAGES
from caseaudit.plans.pools import G
from caseaudit.sources.schemas import AMOUNT
from caseaudit.sources.tables import Sources


def _records(table: DataFrame, record: str, record_id: str, day: str, entered_by: str | None, decided_by: str | None, status: str, amount: str | None = None) -> DataFrame:
    def value(name: str | None, kind: str) -> Column:
        return F.lit(None).cast(kind) if name is None else F.col(name)

    return table.select(
        "component_id", F.lit(record).alias("record"), F.col(record_id).alias("record_id"), F.col(day).cast("date").alias("record_date"),
        value(entered_by, "string").alias("entered_by"), value(decided_by, "string").alias("decided_by"),
        F.col(status).alias("status"), value(amount, AMOUNT.simpleString()).alias("amount"),
    )


def case_files(sources: Sources, sample: DataFrame) -> DataFrame:
    """Everything the tables hold on the component of each case of ``sample``.

    A payment without a component has only itself as its file.
    """
    records = reduce(DataFrame.unionByName, [
        _records(sources.components, "registration", "component_id", "registered_at", "registration_user_code", None, "component_status"),
        _records(sources.dashboard, "decision", "component_id", "decision_date", "component_registrar", "decided_by", "component_status"),
        _records(sources.payments, "payment", "payment_request_id", "decision_date", "payment_registrar", "payment_approver", "payment_status", "payout_amount"),
        _records(sources.medical_decisions, "opinion", "medical_decision_id", "medical_opinion_date", None, "opinion_user_code", "medical_decision"),
    ])
    alone = F.when(F.col("component_id").isNull(), F.col("record_id"))
    cases = sample.select(
        *G, "stage", "pick_no", F.col("component_id").alias("of_component"),
        F.when(F.col("component_id").isNull(), F.col("payment_request_id")).alias("of_request"),
    )
    same = F.col("component_id").eqNullSafe(F.col("of_component")) & alone.eqNullSafe(F.col("of_request"))
    return records.join(cases, same).select(*G, "stage", "pick_no", *records.columns).distinct()


def draw_chances(draw: AuditDraw) -> DataFrame:
    """How likely each candidate of a stage's pool was to be drawn, by claim type.

    A stage takes one case of every claim type that has any left, round after round, until its
    quota is used up; the types of a round that can't all be served have equal chances.
    """
    counts = draw.candidates.groupBy(*G, "role", "category", "claim_type").agg(F.count(F.lit(1)).alias("candidates"))
    month = Window.partitionBy(*G)
    sizes = counts.withColumns({
        c: F.coalesce(F.sum(F.when(F.col("category") == c, F.col("candidates"))).over(month), F.lit(0)) for c in CATEGORIES
    })
    quota = F.coalesce(*[F.when(F.col("category") == c, F.col(f"q_{c}")) for c in CATEGORIES])
    rounds = range(1, draw.policy.target + 1)
    pool = Window.partitionBy(*G, "category")
    quotas = stage_quotas(sizes, draw.policy).select(
        *G, "category", "claim_type", "candidates", quota.alias("quota"),
        *[F.count_if(F.col("candidates") >= r).over(pool).alias(f"types_{r}") for r in rounds],
    )
    expected, left = F.lit(0.0), F.col("quota")
    for r in rounds:
        types = F.col(f"types_{r}")
        served = F.least(F.greatest(left, F.lit(0)), types) / types
        expected = expected + F.when(F.col("candidates") >= r, served).otherwise(0.0)
        left = left - types
    return quotas.select(*G, F.col("category").alias("stage"), "claim_type", "candidates", expected.alias("expected")).withColumn(
        "chance", F.col("expected") / F.col("candidates")
    )


def error_estimate(draw: AuditDraw, faulty: Column) -> DataFrame:
    """The share of faulty cases among each stage's candidates, estimated from the drawn ones.

    ``faulty`` tells of a drawn case whether the auditors found a fault. A case stands for one over its chance
    of being drawn candidates, so the draw's preference for rare claim types and small pools is undone. The
    standard error is that of a weighted mean of cases drawn independently of each other; cases that were sure to
    be drawn add nothing to it.
    """
    chances = draw_chances(draw).filter("chance > 0")
    stages = chances.groupBy("stage").agg(F.sum("candidates").alias("candidates"))
    keys = [*G, "stage", "claim_type"]
    odds = chances.select(*[F.col(k).alias(f"of_{k}") for k in keys], "chance")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
    cases = draw.stage_picks().select(*keys, F.coalesce(faulty, F.lit(False)).cast("double").alias("faulty")).join(odds, same)
    sums = cases.withColumn("weight", 1 / F.col("chance")).groupBy("stage").agg(
        F.count(F.lit(1)).alias("drawn"), (F.sum(F.col("faulty") * F.col("weight")) / F.sum("weight")).alias("faulty_share"),
        F.sum("weight").alias("total"), *[
            F.sum((1 - F.col("chance")) * F.col("weight") ** 2 * of).alias(name)
            for name, of in (("spread_faulty", F.col("faulty")), ("spread_sound", 1 - F.col("faulty")))
        ],
    )
    share = F.col("faulty_share")
    variance = F.col("spread_faulty") * (1 - share) ** 2 + F.col("spread_sound") * share**2
    return stages.join(sums, "stage").select("stage", "candidates", "drawn", "faulty_share", (F.sqrt(variance) / F.col("total")).alias("standard_error"))


def stage_history(summary: DataFrame) -> DataFrame:
    """Each stage's share of an employee's cases in the months before, from the count summary."""
    before = Window.partitionBy("employee").orderBy("audit_month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = summary.select(*G, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in (*STAGES, "total")])
    stages = earlier.select(
        *G, F.col("total").alias("earlier_total"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("earlier_cases")) for s in STAGES])).alias("of"),
    )
    share = F.when(F.col("earlier_total") > 0, F.col("earlier_cases") / F.col("earlier_total"))
    return stages.select(*G, "of.stage", "of.earlier_cases", "earlier_total").withColumn("share", share)
