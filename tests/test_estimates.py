"""The approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

from caseaudit import queries
from tests.conftest import duck_views


def test_distinct_claims_estimate_within_five_percent(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in queries.approx_claims_per_employee_query(spark, sf001).collect()}
    con = duck_views(sf001)
    exact = con.execute(
        "SELECT upper(rtrim(payment_registrar)), decision_month, count(DISTINCT claim_no) FROM payments "
        "WHERE payment_registrar IS NOT NULL AND decision_month IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert set(got) == {(a, b) for a, b, _ in exact}
    for a, b, n in exact:
        assert abs(got[(a, b)] - n) <= 0.05 * n


def test_payout_quantiles_are_payouts_near_the_exact_rank(spark, sf001):
    got = {r["claim_type"]: r for r in queries.approx_payout_quantiles_query(spark, sf001).collect()}
    con = duck_views(sf001)
    rows = con.execute(
        "SELECT claim_type, payout_amount FROM payments WHERE upper(rtrim(payment_status)) = 'PAID' "
        "AND upper(rtrim(component_status)) = 'PAIDOUT' AND payout_amount IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for t, v in rows:
        groups.setdefault(t, []).append(v)
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[t][col]
            assert v in values
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1
