"""Every deterministic query equals its expected-result SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from caseaudit import oracle, queries
from tests.compare import assert_same_bag
from tests.conftest import duck_views

STATEMENTS = oracle.statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_expected_sql(spark, sf001, name):
    job = getattr(queries, f"{name}_query")
    df = job(spark, sf001)
    got = df.collect()
    con = duck_views(sf001)
    rel = con.execute(STATEMENTS[name])
    expected = rel.fetchall()
    names = [d[0] for d in rel.description]
    assert names == df.columns, f"columns {df.columns} vs {names}"
    assert_same_bag(got, expected, df.columns)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_expected_sql_on_dirty_tables(spark, name):
    """The same comparison over the small copy with NULLs, repeated rows and repeated keys."""
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    job = getattr(queries, f"{name}_query")
    df = job(spark, odd)
    con = duck_views(odd)
    rel = con.execute(STATEMENTS[name])
    assert_same_bag(df.collect(), rel.fetchall(), df.columns)
