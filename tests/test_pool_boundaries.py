"""Boundaries of the candidate pools on tables built by the test (codes are made up)."""

from __future__ import annotations

import datetime as _dt

import pytest

from caseaudit.plans.policy import AuditPolicy
from caseaudit.plans.pools import pool
from caseaudit.sources.tables import Sources
from tests.builders import TableBuilder


@pytest.fixture(scope="module")
def src(spark):
    b = TableBuilder()
    for key in ("E1", "E2", "E3", "E4", "E5", "E6", "M1", "M2"):
        b.employee(key, "medical" if key.startswith("M") else "regular")
    b.payment("E1", "E1", "10000.00")                       # fast track
    b.payment("E1", "E1", "10000.01")                       # no pool
    b.payment("E2", "E4", "10000.00")                       # no pool
    b.payment("E2", "E4", "10000.01")                       # second hand for E2, approval for E4
    b.payment("E5", None, "50.00")                          # NULL approver: no pool
    b.payment("E5", "E5", "0.00")                           # fast track
    b.rows["payments"][-1] = b.rows["payments"][-1][:14] + (None,) + b.rows["payments"][-1][15:]  # NULL payout
    b.payment("E6", "E6", "1.00", day=_dt.date(2018, 1, 1))  # first day: in
    b.payment("E6", "E6", "1.00", day=_dt.date(2019, 12, 31))  # last day: in
    b.payment("E6", "E6", "1.00", day=_dt.date(2017, 12, 31))  # a day before: out
    b.payment("e3 ", "E3", "100.00", status="paid ")        # codes and statuses in other case: fast track for E3
    b.opinion("M1", registrar="m1")                          # by the component's registrar: none
    b.opinion("M2")
    b.opinion("M2")                                          # two independent opinions: two rows
    b.opinion("M2")
    b.rows["claims"].pop()                                   # the last opinion's claim is missing: none
    return Sources(spark, b.write(spark))


def _owners(df):
    return sorted(r["employee"] for r in df.collect())


def test_fast_track_boundaries(src):
    assert _owners(pool(src, "fast_track", AuditPolicy())) == ["E1", "E3", "E6", "E6"]


def test_two_person_payouts(src):
    assert _owners(pool(src, "second_hand", AuditPolicy())) == ["E2"]
    assert _owners(pool(src, "approval", AuditPolicy())) == ["E4"]


def test_refusal_columns_and_medical_pool(src):
    med = pool(src, "medical", AuditPolicy()).collect()
    assert sorted(r["employee"] for r in med) == ["M2", "M2"]
    assert all(r["payment_status"] == "" and r["payment_registrar"] is None and r["request_amount"] is None for r in med)
    assert all(r["decision_month"] == r["audit_month"] == 201909 for r in med)
