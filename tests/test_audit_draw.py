"""Properties of the audit draw over the sf0.01 tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caseaudit.plans.audit import AuditDraw
from caseaudit.plans.policy import AuditPolicy
from caseaudit.plans.pools import pool
from caseaudit.sources.schemas import CASE_COLUMNS, SAMPLE_COLUMNS, SUMMARY_COUNTS
from caseaudit.sources.tables import Sources
from tests.balance import balanced

G = ("audit_month", "employee")


@pytest.fixture(scope="module")
def draw(spark, sf001):
    d = AuditDraw(Sources(spark, sf001))
    return d


@pytest.fixture(scope="module")
def sample_rows(draw):
    return draw.sample().collect()


@pytest.fixture(scope="module")
def pools(spark, sf001):
    src = Sources(spark, sf001)
    out = {}
    for cat in ("fast_track", "refusal", "second_hand", "approval", "medical"):
        out[cat] = pool(src, cat).collect()
    return out


def _case(row):
    return tuple(row[c] for c in CASE_COLUMNS)


def test_stage_counts_equal_summary(draw, sample_rows):
    summary = {(r["audit_month"], r["employee"]): r for r in draw.summary().collect()}
    counts = Counter((r["audit_month"], r["employee"], r["stage"]) for r in sample_rows)
    assert len(summary) == 40 * 24
    for key, s in summary.items():
        for stage in SUMMARY_COUNTS:
            assert counts.get((*key, stage), 0) == s[stage], (key, stage)
        assert s["total"] <= 5


def test_sample_schema_and_pick_numbers(draw, sample_rows):
    assert draw.sample().columns == SAMPLE_COLUMNS
    picks = defaultdict(list)
    for r in sample_rows:
        picks[(r["audit_month"], r["employee"], r["stage"])].append(r["pick_no"])
    for key, nos in picks.items():
        assert sorted(nos) == list(range(1, len(nos) + 1)), key
    per_group = Counter((r["audit_month"], r["employee"]) for r in sample_rows)
    assert max(per_group.values()) <= 5


def test_drawn_rows_come_from_their_pool_and_are_balanced(sample_rows, pools):
    by_pool = {cat: defaultdict(list) for cat in pools}
    for cat, rows in pools.items():
        for r in rows:
            by_pool[cat][(r["audit_month"], r["employee"])].append(r)
    drawn = defaultdict(list)
    for r in sample_rows:
        drawn[(r["audit_month"], r["employee"], r["stage"])].append(r)
    for (month, emp, stage), rows in drawn.items():
        if stage == "top_up":
            continue
        avail = by_pool[stage][(month, emp)]
        avail_bag = Counter(_case(a) for a in avail)
        got_bag = Counter(_case(r) for r in rows)
        assert not (got_bag - avail_bag), (month, emp, stage)
        assert balanced([r["claim_type"] for r in rows], [a["claim_type"] for a in avail]), (month, emp, stage)


def test_corrected_top_up_never_repeats_a_candidate(sample_rows, pools, draw):
    roles = {r["employee"]: r["role"] for r in draw.roster.collect()}
    fallback = defaultdict(Counter)
    for cat, rows in pools.items():
        for r in rows:
            if cat == "medical" and roles[r["employee"]] != "medical":
                continue
            fallback[(r["audit_month"], r["employee"])][_case(r)] += 1
    used = defaultdict(Counter)
    for r in sample_rows:
        used[(r["audit_month"], r["employee"])][_case(r)] += 1
    for key, bag in used.items():
        assert not (bag - fallback[key]), key


def test_same_seed_same_rows_and_partitioning_does_not_matter(spark, sf001, sample_rows):
    other = AuditDraw(Sources(spark, sf001), buckets=1)
    again = other.sample().collect()
    assert Counter(tuple(r) for r in again) == Counter(tuple(r) for r in sample_rows)


def test_another_seed_draws_other_rows_with_the_same_counts(spark, sf001, sample_rows):
    other = AuditDraw(Sources(spark, sf001), AuditPolicy().with_seed(7))
    rows = other.sample().collect()
    assert Counter((r["audit_month"], r["employee"], r["stage"]) for r in rows) == Counter(
        (r["audit_month"], r["employee"], r["stage"]) for r in sample_rows
    )
    assert Counter(tuple(r) for r in rows) != Counter(tuple(r) for r in sample_rows)


def test_as_written_top_up_only_for_medical_employees(draw):
    rows = draw.sample("as_written").filter(F.col("stage") == "top_up").collect()
    roles = {r["employee"]: r["role"] for r in draw.roster.collect()}
    assert rows, "some medical employee-month has a gap at this scale"
    assert all(roles[r["employee"]] == "medical" for r in rows)
    summ = {(r["audit_month"], r["employee"]): r for r in draw.summary("as_written").collect()}
    per = Counter((r["audit_month"], r["employee"]) for r in rows)
    medical_stage = {"fast_track", "refusal", "medical"}
    for key, n in per.items():
        s = summ[key]
        assert n == s["approval"]
        assert s["total"] == sum(s[c] for c in SUMMARY_COUNTS)
        assert s["total"] - n == sum(s[c] for c in medical_stage)


def test_plan_has_no_python_udf_and_trims_before_shuffles(draw):
    plan = draw.strata._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    full = draw.sample()._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in full and "ArrowEvalPython" not in full
