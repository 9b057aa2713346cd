"""The procedure run log: appended events folded into one row per run, and audit periods.

Every run appends a ``start`` event, optionally ``middle`` events, and an ``end`` or an ``error``
event carrying the error's number, severity, state, procedure, line and message. Appending events
instead of updating one row per run keeps the log safe to write from concurrent runs; the
history is a fold of the events by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.columns import month_key, previous_month_end, previous_month_start

ERROR_FIELDS = ["error_number", "error_severity", "error_state", "error_procedure", "error_line", "error_message"]
EVENTS = ("start", "middle", "end", "error")
AUDIT_PROCEDURE = "reports.audit_sample_monthly"


def _latest_time(event: str) -> Column:
    return F.max(F.when(F.col("event") == event, F.col("event_time"))).alias(f"{event}_time")


def run_history(procedure_log: DataFrame) -> DataFrame:
    """One row per run: latest time of each event kind, the latest error's fields, the outcome.

    The error fields come from the latest ``error`` event, ties on time going to the larger
    ``log_event_id``. Status is ``failed`` with an error event, else ``succeeded`` with an end
    event, else ``stopped``. One aggregation, partially computed before the shuffle.
    """
    return with_status(fold_events(procedure_log))


def fold_events(procedure_log: DataFrame) -> DataFrame:
    """The aggregation behind ``run_history``; it also runs over a stream of events."""
    is_error = F.col("event") == "error"
    err_order = F.when(is_error, F.struct("event_time", "log_event_id"))
    err = F.max_by(F.when(is_error, F.struct(*ERROR_FIELDS)), err_order).alias("_err")
    return procedure_log.groupBy("run_id").agg(
        F.max("procedure_name").alias("procedure_name"),
        *[_latest_time(e) for e in EVENTS],
        err,
    )


def with_status(folded: DataFrame) -> DataFrame:
    """The run history's columns from the folded events."""
    status = (
        F.when(F.col("error_time").isNotNull(), F.lit("failed"))
        .when(F.col("end_time").isNotNull(), F.lit("succeeded"))
        .otherwise(F.lit("stopped"))
    )
    return folded.select(
        "run_id", "procedure_name", "start_time", "middle_time", "end_time", "error_time",
        *[F.col(f"_err.{c}").alias(c) for c in ERROR_FIELDS],
        status.alias("status"),
    )


def audit_log(events: DataFrame) -> DataFrame:
    """How each monthly audit run ended: committed, rejected, failed, or stopped without a word."""
    has = lambda event: F.bool_or(F.col("event") == event)
    status = F.when(has("error"), "failed").when(has("rejected"), "rejected").when(has("end"), "committed").otherwise("stopped")
    return events.groupBy("run_id").agg(
        _latest_time("start"), F.max("audit_month").alias("audit_month"), status.alias("status"), F.max("error_message").alias("error_message"),
    ).select("start_time", "run_id", "audit_month", "status", "error_message")


def audit_period(procedure_log: DataFrame, procedure_name: str = AUDIT_PROCEDURE) -> DataFrame:
    """Each audit run's period: the calendar month before the date of its latest start event."""
    starts = procedure_log.filter((F.col("procedure_name") == procedure_name) & (F.col("event") == "start"))
    as_of = starts.groupBy("run_id").agg(F.to_date(F.max("event_time")).alias("as_of"))
    return as_of.select(
        "run_id",
        "as_of",
        previous_month_start(F.col("as_of")).alias("period_start"),
        previous_month_end(F.col("as_of")).alias("period_end"),
        month_key(previous_month_start(F.col("as_of"))).alias("audit_month"),
    )
