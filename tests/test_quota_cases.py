"""Quota cases: pool sizes of one employee-month and the rows each mode draws."""

from __future__ import annotations

from collections import Counter

import pytest

from caseaudit.plans.audit import AuditDraw
from caseaudit.plans.policy import AuditPolicy
from caseaudit.sources.tables import Sources
from tests.builders import TableBuilder

# (key, role, pools F R S A M, drawn in stages 1-5, as_written rows, as_written total, corrected rows)
CASES = [
    ("H1", "regular", (3, 3, 2, 4, 0), (2, 2, 1, 0, 0), 5, 5, 5),
    ("H2", "regular", (1, 0, 1, 5, 0), (1, 0, 1, 3, 0), 5, 5, 5),
    ("H3", "regular", (6, 0, 0, 1, 0), (2, 0, 0, 1, 0), 3, 4, 5),
    ("H4", "regular", (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), 0, 1, 0),
    ("H5", "regular", (2, 2, 0, 0, 3), (2, 2, 0, 0, 0), 4, 5, 4),
    ("H6", "medical", (3, 3, 2, 2, 3), (2, 1, 0, 0, 2), 5, 5, 5),
    ("H7", "medical", (1, 0, 0, 0, 0), (1, 0, 0, 0, 0), 2, 2, 1),
    ("H8", "medical", (0, 0, 3, 4, 1), (0, 0, 0, 0, 1), 5, 5, 5),
    ("H9", "regular", (30, 0, 0, 0, 0), (2, 0, 0, 0, 0), 2, 3, 5),  # more than the draw keeps of one claim type
]
STAGES = ["fast_track", "refusal", "second_hand", "approval", "medical"]


@pytest.fixture(scope="module")
def draw(spark):
    b = TableBuilder()
    for key, role, pools, *_ in CASES:
        b.pools(key, role, *pools)
    d = AuditDraw(Sources(spark, b.write(spark)), AuditPolicy().for_month(201909))
    return d


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_quota_case(draw, case):
    key, role, pools, stages, aw_rows, aw_total, corr_rows = case
    corrected = [r for r in draw.sample("corrected").collect() if r["employee"] == key]
    per_stage = Counter(r["stage"] for r in corrected)
    assert tuple(per_stage.get(s, 0) for s in STAGES) == stages
    assert len(corrected) == corr_rows
    as_written = [r for r in draw.sample("as_written").collect() if r["employee"] == key]
    assert len(as_written) == aw_rows
    summary = {r["employee"]: r for r in draw.summary("as_written").collect()}
    assert summary[key]["total"] == aw_total
    corr_summary = {r["employee"]: r for r in draw.summary("corrected").collect()}
    assert corr_summary[key]["total"] == corr_rows
    assert len({(r["payment_request_id"], r["component_id"], r["medical_decision_id"]) for r in corrected}) == corr_rows
    if key == "H7":
        # The historic top-up draws from pools that still hold the drawn case: a repeat.
        assert max(Counter(r["payment_request_id"] for r in as_written).values()) == 2


def test_a_draw_leaves_nothing_cached(draw, spark):
    assert draw.sample().count() and draw.summary().count()
    assert not spark.sparkContext._jsc.getPersistentRDDs()
