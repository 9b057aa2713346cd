"""Structured Streaming jobs that keep pool sizes, run history and the workload matrix current.

Each job reads a folder of Parquet files as a stream (files are taken in arrival order), keeps
its aggregates in Spark's state store and writes every micro-batch's changed rows with
``foreachBatch`` to an append-only sink table, tagged with the batch id. The current result is
the latest row per key (:func:`latest_rows`). A restart resumes from the checkpoint: a batch that
was written but not committed is written again with the same id and the same rows, so reading the
latest row per key never counts anything twice. No watermark is set, because late rows must count
however late they are; the state holds one row per key (employees x months, runs, matrix cells),
which is bounded by the dimensions, not by the number of input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseaudit.functions.columns import normalize_key
from caseaudit.operators.pivot import dynamic_pivot, pivot_map
from caseaudit.plans.policy import AuditPolicy
from caseaudit.plans.pools import G, payment_candidates
from caseaudit.plans.runlog import fold_events, with_status
from caseaudit.plans.workload import METRIC_COLUMNS

BATCH = "batch_id"


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream.

    A micro-batch takes all files that are new, or up to ``files_per_batch``. Every batch costs some seconds however few
    rows it has, as all state partitions are committed, so a small bound makes a run as slow as it has files.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


@contextmanager
def compact_state(spark: SparkSession) -> Iterator[None]:
    """Streams first started within this keep their state in at most one partition per core.

    The state is small, but every batch reads and commits each of its partitions, even without new rows. A restarted
    stream keeps the number in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def _append_batches(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    return write


def start(agg: DataFrame, sink: str, checkpoint: str, name: str, until_done: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode into an append-only sink."""
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_append_batches(sink))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if until_done:
        writer = writer.trigger(availableNow=True)
    with compact_state(agg.sparkSession):
        return writer.start()


def latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest row of every key in an append-only sink (the highest batch id)."""
    rows = spark.read.parquet(sink)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in (*keys, BATCH)]), BATCH).alias("_newest"))
    return newest.select(*keys, "_newest.*")


# Pool sizes ---------------------------------------------------------------------------------------


def pool_size_updates(payment_stream: DataFrame, roster_df: DataFrame, policy: AuditPolicy) -> DataFrame:
    """Streaming counts of the three payment pools per audited employee and month."""
    cands = payment_candidates(payment_stream, policy).join(roster_df.select("employee"), "employee", "left_semi")
    return cands.groupBy(*G).agg(
        *[F.count_if(F.col("category") == c).cast("bigint").alias(c) for c in ("fast_track", "second_hand", "approval")]
    )


def pool_sizes_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, G).select(*G, "fast_track", "second_hand", "approval")


# Run history --------------------------------------------------------------------------------------


def run_history_updates(event_stream: DataFrame) -> DataFrame:
    """Streaming fold of run events, as in the batch run history."""
    return fold_events(event_stream)


def run_history_result(spark: SparkSession, sink: str) -> DataFrame:
    rows = with_status(latest_rows(spark, sink, ["run_id"]))
    return rows.select("run_id", "procedure_name", "start_time", "end_time", "error_time", "status")


# Workload matrix ----------------------------------------------------------------------------------


def workload_cell_updates(feed_stream: DataFrame) -> DataFrame:
    """Streaming maximum volume per (aspect, category, employee key); NULL keys keep their groups."""
    rows = feed_stream.select(*METRIC_COLUMNS)
    return rows.groupBy("aspect", "category", normalize_key("employee").alias("employee_key")).agg(
        F.max("volume").alias("volume")
    )


def publish_workload_matrix(spark: SparkSession, sink: str, folder: str) -> DataFrame:
    """Write the wide matrix of the current cells to ``folder``; returns it with the volumes as a map."""
    cells = latest_rows(spark, sink, ["aspect", "category", "employee_key"])
    dynamic_pivot(cells, ["aspect"], "employee_key", "volume", hidden=["category"]).write.parquet(folder)
    return pivot_map(cells, ["aspect"], "employee_key", "volume", "volumes", hidden=["category"])
