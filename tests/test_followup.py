"""Case files, chances and history of the draw on tables built by the test (codes are made up)."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caseaudit.plans.audit import AuditDraw
from caseaudit.plans.followup import case_files, draw_chances, error_estimate, stage_history
from caseaudit.plans.policy import AuditPolicy
from caseaudit.sources.tables import Sources
from tests.builders import TableBuilder


def _retyped(builder: TableBuilder, table: str, types: list) -> None:
    """Gives the table's rows these claim types in turn."""
    at = 9 if table == "payments" else 8
    builder.rows[table] = [r[:at] + (t,) + r[at + 1 :] for r, t in zip(builder.rows[table], types, strict=True)]


@pytest.fixture(scope="module")
def src(spark):
    b = TableBuilder()
    b.pools("E1", "regular", f=6, r=0, s=0, a=0, m=0)
    b.pools("M1", "medical", f=0, r=0, s=1, a=2, m=3)
    b.payment("E1", "E1", "5.00")
    b.rows["payments"][-1] = (*b.rows["payments"][-1][:1], None, *b.rows["payments"][-1][2:])  # no component
    _retyped(b, "payments", ["life", "life", "life", "life", "health", None, "life", "health", "life", "life"])
    return Sources(spark, b.write(spark))


def test_chances_follow_the_rounds(src):
    rows = {(r["employee"], r["stage"], r["claim_type"]): r for r in draw_chances(AuditDraw(src, AuditPolicy().for_month(201909))).collect()}
    # Two cases from three types: each type is served with a chance of two thirds.
    fast = {t: rows["E1", "fast_track", t] for t in ("life", "health", None)}
    assert {t: r["candidates"] for t, r in fast.items()} == {"life": 5, "health": 1, None: 1}
    assert all(r["expected"] == pytest.approx(2 / 3) for r in fast.values())
    assert fast["life"]["chance"] == pytest.approx(2 / 15)
    # Medical employees have no quota for payouts they entered or approved.
    assert all(r["expected"] == r["chance"] == 0 for (e, s, _), r in rows.items() if e == "M1" and s != "medical")
    assert sum(r["expected"] for (e, s, _), r in rows.items() if (e, s) == ("M1", "medical")) == pytest.approx(2)


def test_chances_add_up_to_the_cases_drawn(src):
    draw = AuditDraw(src, AuditPolicy().for_month(201909))
    drawn, expected = defaultdict(int), defaultdict(float)
    for r in draw.stage_picks().collect():
        drawn[r["employee"], r["stage"]] += 1
    for r in draw_chances(draw).collect():
        expected[r["employee"], r["stage"]] += r["expected"]
    assert {k: n for k, n in expected.items() if n} == pytest.approx(dict(drawn))


def test_every_case_has_the_record_it_was_drawn_from(src):
    sample = AuditDraw(src, AuditPolicy().for_month(201909)).sample()
    files = case_files(src, sample).collect()
    found = {(r["employee"], r["stage"], r["pick_no"], r["record"], r["record_id"]) for r in files}
    cases = sample.collect()
    assert len(cases) == 10
    for c in cases:
        record = ("opinion", c["medical_decision_id"]) if c["category"] == "medical" else ("payment", c["payment_request_id"])
        assert (c["employee"], c["stage"], c["pick_no"], *record) in found
    opinions = [c for c in cases if c["category"] == "medical"]
    for c in opinions:
        mine = [r["record"] for r in files if (r["employee"], r["stage"], r["pick_no"]) == (c["employee"], c["stage"], c["pick_no"])]
        assert sorted(mine) == ["decision", "opinion", "registration"]
    assert sum(r["component_id"] is None for r in files) == sum(c["component_id"] is None for c in cases)


def test_history_counts_only_earlier_months(spark):
    counts = "fast_track long, refusal long, second_hand long, approval long, medical long, top_up long, total long"
    summary = spark.createDataFrame(
        [(201801, "E1", 1, 0, 0, 0, 0, 0, 1), (201802, "E1", 2, 1, 0, 0, 0, 0, 3), (201803, "E1", 0, 0, 0, 5, 0, 0, 5)],
        f"audit_month int, employee string, {counts}",
    )
    rows = {(r["audit_month"], r["stage"]): (r["earlier_cases"], r["earlier_total"], r["share"]) for r in stage_history(summary).collect()}
    assert len(rows) == 18
    assert rows[201801, "fast_track"] == (0, 0, None)
    assert rows[201802, "fast_track"] == (1, 1, 1.0)
    assert rows[201803, "fast_track"] == (3, 4, 0.75)
    assert rows[201803, "approval"] == (0, 4, 0.0)


def test_the_estimated_share_of_faulty_cases_undoes_the_draws_preferences(spark):
    """Made-up findings: payouts of type life are faulty, 5 of each employee's 7, though they are a third of the drawn ones."""
    b = TableBuilder()
    for k in range(60):
        b.pools(f"E{k}", "regular", f=7, r=0, s=0, a=0, m=0)
    _retyped(b, "payments", ["life", "life", "health", "life", None, "life", "life"] * 60)
    rows = error_estimate(AuditDraw(Sources(spark, b.write(spark)), AuditPolicy().for_month(201909)), F.col("claim_type") == "life").collect()
    assert [(r["stage"], r["candidates"], r["drawn"]) for r in rows] == [("fast_track", 420, 120)]
    assert abs(rows[0]["faulty_share"] - 5 / 7) < 0.1 and 0 < rows[0]["standard_error"] < 0.1
