"""The guard and the append-only publishing protocol."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

import pytest
from caseaudit.plans.reports import cap_check


def _rows(spark, n, employee="E1", month=201909):
    return spark.createDataFrame([(employee, month)] * n, "employee string, decision_month int")


@pytest.mark.parametrize(
    "history, new, passes",
    [((0, None), (0, 201909), True), ((0, None), (5, 201909), True), ((5, 201909), (5, 201909), False),
     ((2, 201909), (2, 201909), True), ((6, 201908), (1, 201909), False)],
)
def test_guard_over_history_and_new_rows(spark, history, new, passes):
    old = _rows(spark, history[0], month=history[1] or 201909)
    rows = old.unionByName(_rows(spark, new[0], month=new[1]))
    got = cap_check(rows).first()
    assert got["passes"] is passes
    groups = {}
    for r in rows.collect():
        groups[(r[0], r[1])] = groups.get((r[0], r[1]), 0) + 1
    assert got["max_group_rows"] == max(groups.values(), default=0)


def test_null_decision_month_is_a_group_of_its_own(spark):
    rows = spark.createDataFrame([("E1", None)] * 3 + [("E1", 201901)] * 2, "employee string, decision_month int")
    got = cap_check(rows).first()
    assert (got["groups"], got["max_group_rows"], got["passes"]) == (2, 3, True)


def _listing(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            p = os.path.join(root, f)
            with open(p, "rb") as fh:
                out[p] = fh.read()
    return out
