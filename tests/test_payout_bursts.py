"""Bursts of small payouts on tables built by the test (codes and amounts are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from caseaudit.plans.findings import payout_bursts, split_payouts
from caseaudit.sources.tables import Sources
from tests.builders import TableBuilder


def test_bursts_join_colleagues_and_end_at_the_gap(spark):
    b = TableBuilder()

    def pay(claim, employee, amount, day, approver=None):
        b.payment(employee, approver or employee, amount, day=dt.date(2019, 3, 1) + dt.timedelta(days=day))
        b.rows["payments"][-1] = (*b.rows["payments"][-1][:5], claim, *b.rows["payments"][-1][6:])

    for employee, day in (("E1", 20), ("e2 ", 34), ("E1", 48)):  # across a change of clocks, in all 28 days
        pay("together", employee, "4000.00", day)
    b.rows["payments"].append(b.rows["payments"][-1])  # a repeated row is no further payout
    for day in (0, 15):
        pay("apart", "E1", "6000.00", day)
    pay("second person", "E1", "6000.00", 0)
    pay("second person", "E1", "6000.00", 1, approver="E2")
    for day in (0, 1, 40, 41):
        pay("twice", "E3", "5000.01", day)
    pay("exactly", "E1", "5000.00", 0)
    pay("exactly", "E2", "5000.00", 0)
    sources = Sources(spark, b.write(spark))
    start = dt.date(2019, 3, 1)
    found = sorted((r["claim_no"], (r["first_date"] - start).days, (r["last_date"] - start).days, r["payouts"], r["employees"], r["payout_sum"]) for r in payout_bursts(sources).collect())
    assert found == [
        ("together", 20, 48, 3, 2, Decimal("12000.00")), ("twice", 0, 1, 2, 1, Decimal("10000.02")), ("twice", 40, 41, 2, 1, Decimal("10000.02")),
    ]
    assert {r["claim_no"] for r in split_payouts(sources).collect()} == {"apart", "twice"}
