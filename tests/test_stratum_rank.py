"""The fast-track numbering: ranks 1..n within every (month, employee, claim type)."""

from __future__ import annotations

from collections import Counter, defaultdict

from caseaudit import queries


def test_ranks_are_one_to_n_per_group_and_rows_are_the_pool(spark, sf001):
    rows = queries.stratum_rank_query(spark, sf001).collect()
    pool = queries.pool_fast_track_query(spark, sf001).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["audit_month"], r["employee"], r["claim_type"])].append(r["stratum_rank"])
    for key, ranks in groups.items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)), key
    assert Counter((r["audit_month"], r["employee"], r["claim_type"], r["payment_request_id"]) for r in rows) == Counter(
        (r["audit_month"], r["employee"], r["claim_type"], r["payment_request_id"]) for r in pool
    )
