"""The monthly audit draw and its count summary, as one lazy plan over all employees and months.

How many cases each stage draws is deterministic and follows from the pool sizes alone
(:func:`stage_quotas`); which cases are drawn is random but reproducible from the seed. The draw
ranks all stage pools in one pass (:func:`~caseaudit.operators.sampling.balanced_pick`, trimmed to
the target before every shuffle) and keeps the first *quota* picks of every stage. Only where that leaves
an employee's month short does the top-up rank the fallback pool, in ``corrected`` mode without the cases
that the stages already drew.

``mode="as_written"`` reproduces the historic procedure instead: regular employees get no top-up
rows although the summary claims one, and medical employees top up from pools that still hold
the cases already drawn, with those rows counted as approvals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.functions.columns import draw_key
from caseaudit.operators.sampling import DEFAULT_BUCKETS, remove_drawn_copies, top_k_per_group
from caseaudit.plans.policy import CATEGORIES, MEDICAL, REGULAR, AuditPolicy
from caseaudit.plans.pools import G, all_candidates, pool_sizes, roster, roster_months
from caseaudit.session import written_table
from caseaudit.sources.schemas import CASE_DETAIL_COLUMNS, SAMPLE_COLUMNS, SUMMARY_COUNTS
from caseaudit.sources.tables import Sources

MODES = ("corrected", "as_written")


def _least(*cols: Column) -> Column:
    return F.least(*cols)


def stage_quotas(sizes: DataFrame, policy: AuditPolicy) -> DataFrame:
    """Rows drawn per stage for every employee-month, from the pool sizes.

    Adds ``q_<stage>`` for the five stages, ``drawn``, ``fallback_size`` (U) and
    ``q_top_up`` (corrected: ``min(gap, U - drawn)``), plus ``gap``. The sizes may be capped
    counts (see :attr:`AuditDraw.quotas`): every formula only compares them with numbers up to the
    target. A ``fallback_size`` column in ``sizes`` is used as U instead of the pool sum.
    """
    role = F.col("role")
    fixed = policy.fixed_quotas

    def fixed_q(stage: str) -> Column:
        return F.when(role == MEDICAL, F.lit(fixed[MEDICAL][stage])).otherwise(F.lit(fixed[REGULAR][stage]))

    out = sizes
    for stage in ("fast_track", "refusal", "second_hand", "medical"):
        out = out.withColumn(f"q_{stage}", _least(fixed_q(stage), F.col(stage)).cast("bigint"))
    fixed_sum = F.col("q_fast_track") + F.col("q_refusal") + F.col("q_second_hand")
    fills = role.isin(*policy.approval_fill_roles)
    out = out.withColumn(
        "q_approval",
        F.when(fills, _least(F.greatest(F.lit(policy.target) - fixed_sum, F.lit(0)), F.col("approval")))
        .otherwise(F.lit(0))
        .cast("bigint"),
    )
    out = out.withColumn("drawn", sum((F.col(f"q_{s}") for s in CATEGORIES), F.lit(0)).cast("bigint"))
    if "fallback_size" not in sizes.columns:
        fallback = policy.fallback_categories
        out = out.withColumn(
            "fallback_size",
            F.when(role == MEDICAL, sum((F.col(c) for c in fallback[MEDICAL]), F.lit(0)))
            .otherwise(sum((F.col(c) for c in fallback[REGULAR]), F.lit(0)))
            .cast("bigint"),
        )
    out = out.withColumn("gap", (F.lit(policy.target) - F.col("drawn")).cast("bigint"))
    return out.withColumn(
        "q_top_up", _least(F.col("gap"), F.col("fallback_size") - F.col("drawn")).cast("bigint")
    )


def summary_from_quotas(quotas: DataFrame, mode: str = "corrected") -> DataFrame:
    """The count summary per employee-month from :func:`stage_quotas`.

    In ``as_written`` mode a regular employee with a gap gets ``top_up = 1`` although nothing is
    drawn, and a medical employee's top-up is counted as approvals.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "corrected":
        approval, top_up = F.col("q_approval"), F.col("q_top_up")
    else:
        medical = F.col("role") == MEDICAL
        has_gap = F.col("gap") > 0
        approval = F.when(medical & has_gap, _least(F.col("gap"), F.col("fallback_size"))).otherwise(
            F.col("q_approval")
        )
        top_up = F.when(~medical & has_gap, F.lit(1)).otherwise(F.lit(0))
    counts = {
        "fast_track": F.col("q_fast_track"),
        "refusal": F.col("q_refusal"),
        "second_hand": F.col("q_second_hand"),
        "approval": approval,
        "medical": F.col("q_medical"),
        "top_up": top_up,
    }
    cols = [counts[c].cast("bigint").alias(c) for c in SUMMARY_COUNTS]
    total = sum((counts[c] for c in SUMMARY_COUNTS), F.lit(0)).cast("bigint").alias("total")
    return quotas.select(*G, *cols, total)


class AuditDraw:
    """The pieces of one audit draw, built from the sources and a policy when they are first asked for.

    One pass over the candidates keeps, per (employee-month, pool, claim type), only the first
    ``2 * target`` rows in draw order, trimmed inside each map task before the shuffle. This small, bounded
    set is written to the shared folder, so that the quotas and the stage picks share it, and nothing stays cached. Of the
    employee-months that the stages leave short, only those with larger pools are read again for the top-up. Exact pool sizes (:attr:`sizes`)
    are a separate aggregation, used only by reports that show them.
    """

    def __init__(self, sources: Sources, policy: AuditPolicy | None = None, buckets: int = DEFAULT_BUCKETS):
        self.sources = sources
        self.policy = policy or AuditPolicy()
        self.buckets = buckets
        self.roster = roster(sources.staff)
        self.grid = roster_months(self.roster, self.policy.months)
        self.candidates = self._keyed(all_candidates(sources, self.policy, self.roster))
        self._trimmed: DataFrame | None = None
        self._quotas: DataFrame | None = None

    @property
    def sizes(self) -> DataFrame:
        """The exact size of every pool."""
        return pool_sizes(self.candidates, self.grid)

    @property
    def exact_quotas(self) -> DataFrame:
        """The quotas from exact pool sizes, with the exact fallback size U."""
        return stage_quotas(self.sizes, self.policy)

    @property
    def quotas(self) -> DataFrame:
        """Rows to draw per stage and employee-month, from the trimmed candidates.

        Trimming keeps up to ``2 * target`` rows of every stratum, so a pool's trimmed count is
        exact below ``2 * target`` and at least ``2 * target`` otherwise; the quota formulas only
        compare pool sizes with numbers up to the target, so they come out exact.
        """
        if self._quotas is None:
            capped = self.trimmed.groupBy(*G).agg(
                *[F.count_if(F.col("category") == c).alias(c) for c in CATEGORIES], F.max("stratum_rank").alias("deepest"),
            )
            counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [*CATEGORIES, "deepest"]]
            sizes = self.grid.join(capped, G, "left").select(*G, "role", *counts)
            self._quotas = written_table(stage_quotas(sizes, self.policy), "audit_quotas")
        return self._quotas

    def _keyed(self, cands: DataFrame) -> DataFrame:
        """Add the candidate hash and the four seeded draw keys derived from it.

        ``cand_id`` hashes the candidate's case columns once; each draw key hashes the seed, the
        phase, the employee-month and ``cand_id``, which keeps the generated code small.
        """
        seed = self.policy.seed
        ident = [*G, "cand_id"]
        return (
            cands.withColumn("cand_id", F.xxhash64(*CASE_DETAIL_COLUMNS))
            .withColumn("stage_key", draw_key(seed, "stage", *ident))
            .withColumn("stage_pick_key", draw_key(seed, "stage-pick", *ident))
            .withColumn("top_up_key", draw_key(seed, "top_up", *ident))
            .withColumn("top_up_pick_key", draw_key(seed, "top_up-pick", *ident))
        )

    def _role_filter(self, cats_of_role) -> Column:
        cond = F.lit(False)
        for role in (REGULAR, MEDICAL):
            cats = cats_of_role(role)
            if cats:
                cond = cond | ((F.col("role") == role) & F.col("category").isin(*cats))
        return cond

    def _strata(self, rows: DataFrame, group_cols: list[str], order_key: str) -> DataFrame:
        """The first ``2 * target`` candidates of each group and claim type, numbered by ``stratum_rank``."""
        keys = [*G, *group_cols, "claim_type"]
        return top_k_per_group(rows, keys, [order_key, "cand_id"], 2 * self.policy.target, "stratum_rank", self.buckets, colocate=G)

    @property
    def strata(self) -> DataFrame:
        """Per (employee-month, pool, claim type) the first ``2 * target`` candidates, not computed yet."""
        drawn = self._role_filter(lambda r: {*self.policy.stage_categories(r), *self.policy.fallback_categories[r]})
        return self._strata(self.candidates.filter(drawn), ["category"], "stage_key")

    @property
    def trimmed(self) -> DataFrame:
        """The rows of :attr:`strata`, written once."""
        if self._trimmed is None:
            self._trimmed = written_table(self.strata, "audit_candidates")
        return self._trimmed

    def fallback_strata(self, short: DataFrame) -> DataFrame:
        """Per claim type the first candidates of the fallback pools of the employee-months in ``short``.

        Where no stratum was trimmed, the trimmed set still has all candidates. Only other employee-months are
        read from the sources again; their months are few and known before the plan is made.
        """
        fallback = self._role_filter(lambda r: self.policy.fallback_categories[r])
        trimmed = F.col("deepest") >= 2 * self.policy.target
        rows = self.trimmed.drop("stratum_rank").join(short.filter(~trimmed).select(*G), G, "left_semi")
        again = short.filter(trimmed).select(*G)
        if months := [r[0] for r in again.select("audit_month").distinct().collect()]:
            reread = self.candidates.filter(F.col("audit_month").isin(months)).join(again, G, "left_semi")
            rows = rows.unionByName(reread.select(*rows.columns))
        return self._strata(rows.filter(fallback), [], "top_up_key")

    # Stages 1 to 5 ---------------------------------------------------------------------------

    def stage_picks(self, stages: tuple[str, ...] = CATEGORIES) -> DataFrame:
        """Rows drawn by the fixed and approval stages, with ``stage`` and ``pick_no``."""
        p = self.policy
        rows = self.trimmed.filter((F.col("stratum_rank") <= p.target) & F.col("category").isin(*stages))
        w = Window.partitionBy(*G, "category").orderBy("stratum_rank", "stage_pick_key", "cand_id")
        ranked = rows.withColumn("pick_no", F.row_number().over(w)).filter(F.col("pick_no") <= p.target)
        quota = F.lit(0)
        for c in CATEGORIES:
            quota = F.when(F.col("category") == c, F.col(f"q_{c}")).otherwise(quota)
        q = self.quotas.select(*G, *[f"q_{c}" for c in CATEGORIES])
        return ranked.join(q, G).filter(F.col("pick_no") <= quota).withColumn("stage", F.col("category"))

    # Stage 6 ---------------------------------------------------------------------------------

    def top_up_picks(self, drawn: DataFrame, mode: str = "corrected") -> DataFrame:
        """Rows drawn by the top-up, with ``stage = 'top_up'`` and ``pick_no``."""
        p = self.policy
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        short = F.col("q_top_up") > 0 if mode == "corrected" else (F.col("gap") > 0) & (F.col("role") == MEDICAL)
        fb = self.fallback_strata(self.quotas.filter(short))
        if mode == "corrected":
            # The first 2 * target rows of a stratum contain the first `target` rows left after
            # removing at most `target` drawn cases, so trimming before the removal is exact.
            case_row = F.struct(*CASE_DETAIL_COLUMNS).alias("case_row")
            remaining = remove_drawn_copies(
                fb.withColumn("case_row", case_row), drawn.withColumn("case_row", case_row),
                [*G, "category", "cand_id"], "case_row", "stratum_rank",
            ).drop("case_row")
            w = Window.partitionBy(*G, "claim_type").orderBy("stratum_rank", "cand_id")
            remaining = remaining.withColumn("stratum_rank", F.row_number().over(w))
            bound = F.col("q_top_up")
        else:
            remaining = fb
            bound = F.when(F.col("gap") > 0, _least(F.col("gap"), F.col("fallback_size"))).otherwise(F.lit(0))
        remaining = remaining.filter(F.col("stratum_rank") <= p.target)
        w = Window.partitionBy(*G).orderBy("stratum_rank", "top_up_pick_key", "cand_id")
        ranked = remaining.withColumn("pick_no", F.row_number().over(w)).filter(F.col("pick_no") <= p.target)
        q = self.quotas.select(*G, "q_top_up", "gap", "fallback_size")
        return ranked.join(q, G).filter(F.col("pick_no") <= bound).withColumn("stage", F.lit("top_up"))

    # Whole draw ------------------------------------------------------------------------------

    def sample(self, mode: str = "corrected") -> DataFrame:
        """The audit sample: one row per drawn case with its stage and pick number."""
        stages = self.stage_picks()
        top = self.top_up_picks(stages, mode)
        out = stages.select(*SAMPLE_COLUMNS).unionByName(top.select(*SAMPLE_COLUMNS))
        return out.withColumn("pick_no", F.col("pick_no").cast("int"))

    def summary(self, mode: str = "corrected") -> DataFrame:
        """Counts by stage, from the draw's quotas if it was made and else from the pool sizes alone."""
        return summary_from_quotas(self.exact_quotas if self._quotas is None else self._quotas, mode)
