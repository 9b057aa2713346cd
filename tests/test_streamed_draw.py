"""The draw on streams gives the cases of the draw on tables, once, whatever arrives after a month closed."""

from __future__ import annotations

import datetime as dt

from caseaudit.plans.audit import AuditDraw
from caseaudit.plans.policy import AuditPolicy
from caseaudit.session import new_work_folder
from caseaudit.sources import schemas
from caseaudit.sources.tables import Sources
from caseaudit.streaming import draw, jobs
from tests.builders import TableBuilder

NAMES = ["payments", "dashboard", "medical_decisions"]
LATER = dt.datetime(2020, 1, 2)


def _arrive(spark, folder: str, rows: dict[str, list[tuple]]) -> None:
    for name, new in rows.items():
        spark.createDataFrame(new, schemas.INPUTS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _later(b: TableBuilder) -> dict[str, list[tuple]]:
    return {
        "payments": [(*b.rows["payments"][0][:-1], LATER)],  # another candidate, months late
        "dashboard": [(*next(r for r in b.rows["dashboard"] if r[10] == "REFUSED")[:-1], LATER)],
        "medical_decisions": [(999, 999, LATER.date(), "M1", "true", None)],
    }


def _run(spark, src: Sources, policy: AuditPolicy, folder: str):
    stream = draw.StreamedDraw(src, policy)
    closed = stream.closed_months(stream.arriving(*[jobs.read_stream(spark, f"{folder}/{n}", schemas.INPUTS[n]) for n in NAMES]))
    draw.start(closed, f"{folder}/closed", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(closed.schema).parquet(f"{folder}/closed")


def test_a_closed_month_is_drawn_once_and_late_rows_change_nothing(spark):
    b = TableBuilder()
    b.pools("E1", "regular", f=35, r=0, s=2, a=0, m=0)  # a top-up from a large pool
    b.pools("E2", "regular", f=6, r=3, s=2, a=2, m=0)
    b.pools("M1", "medical", f=3, r=2, s=0, a=0, m=3)
    src, policy, folder = Sources(spark, b.write(spark)), AuditPolicy().for_month(201909), new_work_folder(spark, "test")
    expected = sorted(map(str, AuditDraw(src, policy).sample().collect()))
    later, run = _later(b), lambda: _run(spark, src, policy, folder)
    _arrive(spark, folder, {n: b.rows[n] for n in NAMES})
    assert run().count() == 0  # September is still open
    _arrive(spark, folder, later)
    kept = run().count()
    _arrive(spark, folder, later)
    closed = run()
    assert closed.count() == kept > 0
    assert sorted(map(str, draw.StreamedDraw(src, policy, closed).sample().collect())) == expected


def test_a_month_closes_in_a_batch_that_brings_late_rows_for_it(spark):
    b = TableBuilder()
    b.pools("E1", "regular", f=6, r=3, s=2, a=2, m=0)
    b.pools("M1", "medical", f=3, r=2, s=0, a=0, m=3)
    src, policy, folder = Sources(spark, b.write(spark)), AuditPolicy().for_month(201909), new_work_folder(spark, "test")
    expected = sorted(map(str, AuditDraw(src, policy).sample().collect()))
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        for rows in ({n: b.rows[n] for n in NAMES}, _later(b), _later(b)):
            _arrive(spark, folder, rows)
            closed = _run(spark, src, policy, folder)
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    assert sorted(map(str, draw.StreamedDraw(src, policy, closed).sample().collect())) == expected
