"""Ready-made jobs over a data location: each takes ``(spark, location)`` and returns a DataFrame.

``location`` is a folder with one Parquet dataset per input table (``staff.parquet``,
``payments.parquet``, ...). Jobs that publish tables write them to a fresh folder under the
session's checkpoint folder (``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseaudit.functions.columns import normalize_key
from caseaudit.operators.pivot import PivotKeyError
from caseaudit.plans import findings, followup, quality, reports, runlog, workload
from caseaudit.plans.audit import AuditDraw
from caseaudit.plans.policy import AuditPolicy
from caseaudit.plans.pools import LINEAGE_COLUMNS, conform_payments, fallback_pool, medical_lineage, pool, roster
from caseaudit.session import new_work_folder
from caseaudit.sources import schemas
from caseaudit.sources.tables import Sources

AUDIT_MONTH = 201909
PREVIOUS_MONTH = 201908
SHORTFALL_MONTH = 201907
RERUN_SEED = 4242
STAMP_TIME = _dt.datetime(2019, 10, 1, 6, 0, 0)


def _sources(spark: SparkSession, location: str) -> Sources:
    return Sources(spark, location)


def _draw(spark: SparkSession, location: str, policy: AuditPolicy | None = None) -> AuditDraw:
    return AuditDraw(_sources(spark, location), policy)


def _publish_wide(spark: SparkSession, wide: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder and read it back."""
    folder = new_work_folder(spark, name)
    wide.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


# Pools and roster --------------------------------------------------------------------------------


def roster_query(spark, location):
    return roster(_sources(spark, location).staff)


def conform_payments_query(spark, location):
    """Payments with normalised keys, written as the conformed table and read back."""
    src = _sources(spark, location)
    conformed = conform_payments(src.payments).select(
        "payment_request_id", "component_id", "decision_date", "decision_month", "payout_amount",
        "registrar_key", "approver_key", "component_registrar_key", "decided_by_key",
        "payment_status_key", "component_status_key", "is_paid",
    )
    folder = new_work_folder(spark, "conformed_payments")
    conformed.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(conformed.schema).parquet(folder)


def pool_fast_track_query(spark, location):
    return pool(_sources(spark, location), "fast_track")


def pool_refusal_query(spark, location):
    return pool(_sources(spark, location), "refusal")


def pool_second_hand_query(spark, location):
    return pool(_sources(spark, location), "second_hand")


def pool_approval_query(spark, location):
    return pool(_sources(spark, location), "approval")


def pool_medical_query(spark, location):
    return pool(_sources(spark, location), "medical")


def medical_lineage_query(spark, location):
    return medical_lineage(_sources(spark, location)).select(*LINEAGE_COLUMNS)


def fallback_pool_query(spark, location):
    return fallback_pool(_sources(spark, location))


def fallback_pool_medical_query(spark, location):
    return fallback_pool(_sources(spark, location), medical=True)


def pool_sizes_query(spark, location):
    d = _draw(spark, location)
    return d.sizes.drop("role")


# The draw ---------------------------------------------------------------------------------------


def _publish_sample(spark, draw: AuditDraw) -> DataFrame:
    folder = new_work_folder(spark, "audit_sample")
    # One file per month: a month holds at most target x roster rows.
    sample = draw.sample("corrected").repartition("audit_month")
    sample.write.mode("errorifexists").partitionBy("audit_month").parquet(folder)
    return spark.read.schema(schemas.SAMPLE).parquet(folder).select(*schemas.SAMPLE_COLUMNS)


def audit_sample_query(spark, location):
    """The corrected audit draw for 2018-2019, written partitioned by audit month and read back."""
    return _publish_sample(spark, _draw(spark, location))


def audit_sample_as_written_query(spark, location):
    return _draw(spark, location).sample("as_written")


def audit_summary_query(spark, location):
    """Publish the sample, then the summary as the sign that it is complete."""
    draw = _draw(spark, location)
    _publish_sample(spark, draw)
    return _publish_wide(spark, draw.summary("corrected"), "audit_summary")


def audit_summary_as_written_query(spark, location):
    return _draw(spark, location).summary("as_written")


def stratum_rank_query(spark, location):
    return reports.fast_track_stratum_rank(_sources(spark, location))


def balanced_sample_query(spark, location):
    return reports.balanced_sample(_sources(spark, location))


def quota_sample_query(spark, location):
    return reports.quota_sample(_draw(spark, location))


def remaining_quota_query(spark, location):
    return reports.remaining_quota(_draw(spark, location))


def fill_to_target_query(spark, location):
    return reports.fill_to_target(_draw(spark, location))


def top_up_query(spark, location):
    return reports.top_up(_draw(spark, location), "corrected")


def top_up_as_written_query(spark, location):
    return reports.top_up(_draw(spark, location), "as_written")


def cap_check_query(spark, location):
    return reports.cap_check(_draw(spark, location).sample())


def under_quota_users_query(spark, location):
    src = _sources(spark, location)
    return reports.under_quota_users(src, AuditDraw(src), SHORTFALL_MONTH)


def shortfall_report_query(spark, location):
    return reports.shortfall_report(_draw(spark, location))


def stage_fill_rates_query(spark, location):
    return reports.stage_fill_rates(_draw(spark, location))


def claim_type_coverage_query(spark, location):
    return reports.claim_type_coverage(_draw(spark, location))


def progress_report_query(spark, location):
    return reports.progress_report(_draw(spark, location))


def employee_month_activity_query(spark, location):
    return reports.employee_month_activity(_sources(spark, location))


def dual_role_payments_query(spark, location):
    return reports.dual_role_payments(_sources(spark, location))


def unpooled_payouts_query(spark, location):
    return reports.unpooled_payouts(_sources(spark, location))


def approx_claims_per_employee_query(spark, location):
    return reports.approx_claims_per_employee(_sources(spark, location))


def approx_payout_quantiles_query(spark, location):
    return reports.approx_payout_quantiles(_sources(spark, location))


# Follow-up of the draw, and findings beside it -----------------------------------------------------


def case_files_query(spark, location):
    return followup.case_files(_sources(spark, location), audit_sample_query(spark, location))


def draw_chances_query(spark, location):
    return followup.draw_chances(_draw(spark, location))


def audit_sample_by_stage_history_query(spark, location):
    return followup.stage_history(_draw(spark, location).summary())


def overruled_opinions_query(spark, location):
    return findings.overruled_opinions(_sources(spark, location))


def split_payouts_query(spark, location):
    return findings.split_payouts(_sources(spark, location))


def payout_bursts_query(spark, location):
    return findings.payout_bursts(_sources(spark, location))


def dashboard_gaps_query(spark, location):
    return findings.dashboard_gaps(_sources(spark, location))


def approval_rings_query(spark, location):
    return findings.approval_rings(_sources(spark, location))


def payouts_outside_employment_query(spark, location):
    return findings.payouts_outside_employment(_sources(spark, location))


def reversed_refusals_query(spark, location):
    return findings.reversed_refusals(_sources(spark, location))


def audit_error_estimate_query(spark, location):
    """The estimate if auditors found a fault in each drawn case whose claim was reopened."""
    return followup.error_estimate(_draw(spark, location), normalize_key("claim_status") == "REOPENED")


# Publishing ---------------------------------------------------------------------------------------


# Run log ----------------------------------------------------------------------------------------


def run_history_query(spark, location):
    return runlog.run_history(_sources(spark, location).procedure_log)


def audit_period_query(spark, location):
    return runlog.audit_period(_sources(spark, location).procedure_log)


# Quality ------------------------------------------------------------------------------------------


def source_quality_query(spark, location):
    return quality.source_quality(_sources(spark, location))


def orphan_links_query(spark, location):
    return quality.orphan_links(_sources(spark, location))


def duplicate_source_rows_query(spark, location):
    return quality.duplicate_source_rows(_sources(spark, location))


def self_opinions_query(spark, location):
    return quality.self_opinions(_sources(spark, location))


def late_candidates_query(spark, location):
    return quality.late_candidates(_sources(spark, location))


# Workload report ---------------------------------------------------------------------------------


def consolidate_metrics_query(spark, location):
    return workload.stacked_feed(_sources(spark, location).workload_feed)


def pivot_keys_query(spark, location):
    return workload.pivot_keys(_sources(spark, location))


def pivot_key_list_query(spark, location):
    return workload.pivot_key_list(_sources(spark, location))


def _published_matrix(spark, long, index, hidden, name):
    """Publish the wide matrix of a long table and return it with the volumes as a map."""
    try:
        _publish_wide(spark, workload.matrix_wide(long, index, hidden)[0], name)
    except PivotKeyError as clash:  # the map can hold keys that no column can
        logging.getLogger(__name__).warning("%s has no wide form: %s", name, clash)
    return workload.matrix_map(long, index, hidden)


def dynamic_pivot_query(spark, location):
    long = workload.all_metrics(_sources(spark, location).workload_feed)
    return _published_matrix(spark, long, ["aspect"], [], "dynamic_pivot")


def workload_matrix_query(spark, location):
    """Publish the report's two results, the long table and the matrix."""
    long = _publish_wide(spark, workload.all_metrics(_sources(spark, location).workload_feed), "workload_long")
    return _published_matrix(spark, long, ["aspect"], ["category"], "workload_matrix")


def workload_matrix_monthly_query(spark, location):
    long = workload.monthly_metrics(_sources(spark, location).workload_feed)
    return _published_matrix(spark, long, ["report_month", "aspect", "category"], [], "workload_matrix_monthly")


def feed_registered_components_query(spark, location):
    return workload.feed_registered_components(_sources(spark, location).components)


def feed_payment_requests_query(spark, location):
    return workload.feed_payment_requests(_sources(spark, location).payments)


def feed_open_components_query(spark, location):
    return workload.feed_open_components(_sources(spark, location))


def feed_medical_opinions_query(spark, location):
    return workload.feed_medical_opinions(_sources(spark, location).medical_decisions)


def workload_matrix_from_claims_query(spark, location):
    long = workload.claims_feeds(_sources(spark, location))
    return _published_matrix(spark, long, ["aspect"], ["category"], "workload_matrix_from_claims")


def approval_chain_matrix_query(spark, location):
    src = _sources(spark, location)
    _publish_wide(spark, workload.approval_chain_wide(src.payments), "approval_chain_matrix")
    return workload.approval_chain_matrix(src)
