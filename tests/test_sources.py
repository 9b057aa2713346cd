"""Reading inputs against their declared schemas."""

from __future__ import annotations

import os
import tempfile

import pytest

from caseaudit.sources.tables import SchemaMismatch, read_table


def test_missing_or_retyped_columns_fail(spark):
    folder = tempfile.mkdtemp(prefix="caseaudit-schema-")
    spark.createDataFrame([(1, "K1")], "user_id bigint, corporate_key string").write.parquet(os.path.join(folder, "staff.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column team"):
        read_table(spark, folder, "staff")
    spark.createDataFrame([("x",)], "claim_id string").write.parquet(os.path.join(folder, "claims.parquet"))
    with pytest.raises(SchemaMismatch, match="claim_id is string"):
        read_table(spark, folder, "claims")


def test_declared_columns_come_back_in_declared_order(spark, sf0001):
    df = read_table(spark, sf0001, "payments")
    assert df.columns[:3] == ["payment_request_id", "component_id", "decision_date"]
    plan = df.select("payment_request_id").filter("decision_date >= '2019-01-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(decision_date), GreaterThanOrEqual(decision_date" in plan
