"""Streaming pool sizes: files arriving in order, a restart from the checkpoint, late rows."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

from caseaudit.plans.policy import AuditPolicy
from caseaudit.plans.pools import roster
from caseaudit.sources import schemas
from caseaudit.streaming import jobs
from tests.builders import TableBuilder


def _chunk(spark, builder, folder):
    spark.createDataFrame(builder.rows["payments"], schemas.PAYMENTS).coalesce(1).write.mode("append").parquet(folder)
    builder.rows["payments"] = []


def test_restart_from_checkpoint_counts_each_row_once(spark):
    base = tempfile.mkdtemp(prefix="caseaudit-stream-")
    source, sink, ckpt = (os.path.join(base, n) for n in ("in", "sink", "ckpt"))
    b = TableBuilder()
    b.employee("E1")
    b.employee("E2")
    staff = spark.createDataFrame(b.rows["staff"], schemas.STAFF)
    r = roster(staff)
    policy = AuditPolicy()
    b.payment("E1", "E1", "10.00")
    b.payment("E1", "E2", "20000.00")
    _chunk(spark, b, source)
    stream = jobs.read_stream(spark, source, schemas.PAYMENTS)
    jobs.start(jobs.pool_size_updates(stream, r, policy), sink, ckpt, "restart_a").awaitTermination()
    # More rows arrive, one of them for a month long closed (late), then the job restarts.
    b.payment("E1", "E1", "10.00")
    b.payment("E2", "E2", "5.00", day=_dt.date(2018, 2, 3))
    _chunk(spark, b, source)
    stream = jobs.read_stream(spark, source, schemas.PAYMENTS)
    jobs.start(jobs.pool_size_updates(stream, r, policy), sink, ckpt, "restart_b").awaitTermination()
    got = sorted(tuple(x) for x in jobs.pool_sizes_result(spark, sink).collect())
    assert got == [(201802, "E2", 1, 0, 0), (201909, "E1", 2, 1, 0), (201909, "E2", 0, 0, 1)]


def test_files_that_arrived_together_are_one_batch_with_compact_state(spark):
    base = tempfile.mkdtemp(prefix="caseaudit-stream-")
    source, sink, ckpt = (os.path.join(base, n) for n in ("in", "sink", "ckpt"))
    b = TableBuilder()
    for name in ("E1", "E2"):
        b.employee(name)
    for _ in range(5):
        b.payment("E1", "E1", "10.00")
        _chunk(spark, b, source)
    r, usual = roster(spark.createDataFrame(b.rows["staff"], schemas.STAFF)), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        stream = jobs.read_stream(spark, source, schemas.PAYMENTS)
        jobs.start(jobs.pool_size_updates(stream, r, AuditPolicy()), sink, ckpt, "together").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert [x[0] for x in spark.read.parquet(sink).select(jobs.BATCH).distinct().collect()] == [0]
    assert len([n for n in os.listdir(f"{ckpt}/state/0") if n.isdigit()]) <= spark.sparkContext.defaultParallelism
    assert [tuple(x) for x in jobs.pool_sizes_result(spark, sink).collect()] == [(201909, "E1", 5, 0, 0)]
