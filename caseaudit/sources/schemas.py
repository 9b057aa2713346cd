"""Declared schemas of the input tables and of the published outputs.

Inputs are read against these schemas: a column that is missing or has another type is an error
(see :func:`caseaudit.sources.tables.read_table`), so a changed upstream report fails loudly
instead of silently feeding NULLs into the audit.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
AMOUNT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Input tables -----------------------------------------------------------------------------

STAFF = _schema(
    ("user_id", _L), ("corporate_key", _S), ("team", _S), ("role", _S), ("in_audit", _B),
    ("email", _S), ("hired_on", _D), ("left_on", _D),
)

CLAIMS = _schema(
    ("claim_id", _L), ("claim_no", _S), ("business_line", _S), ("claim_type", _S),
    ("claim_status", _S), ("event_date", _D), ("reported_at", _TS),
)

CONTRACTS = _schema(
    ("customer_contract_id", _L), ("claim_id", _L), ("contract_no", _S), ("contract_type", _S),
    ("agreement_type", _S), ("start_date", _D),
)

COMPONENTS = _schema(
    ("component_id", _L), ("customer_contract_id", _L), ("component_type", _S),
    ("registration_user_code", _S), ("registered_at", _TS), ("component_status", _S),
)

DASHBOARD = _schema(
    ("component_id", _L), ("decision_date", _D), ("decision_month", _I), ("business_line", _S),
    ("claim_no", _S), ("contract_no", _S), ("contract_type", _S), ("agreement_type", _S),
    ("claim_type", _S), ("claim_status", _S), ("component_status", _S),
    ("component_registrar", _S), ("decided_by", _S), ("refreshed_at", _TS),
)

PAYMENTS = _schema(
    ("payment_request_id", _L), ("component_id", _L), ("decision_date", _D),
    ("decision_month", _I), ("business_line", _S), ("claim_no", _S), ("contract_no", _S),
    ("contract_type", _S), ("agreement_type", _S), ("claim_type", _S), ("claim_status", _S),
    ("component_status", _S), ("payment_status", _S), ("request_amount", AMOUNT),
    ("payout_amount", AMOUNT), ("component_registrar", _S), ("decided_by", _S),
    ("payment_registrar", _S), ("payment_approver", _S), ("loaded_at", _TS),
)

MEDICAL_DECISIONS = _schema(
    ("medical_decision_id", _L), ("component_id", _L), ("medical_opinion_date", _D),
    ("opinion_user_code", _S), ("medical_decision", _S), ("opinion_text", _S),
)

WORKLOAD_FEED = _schema(
    ("feed", _S), ("employee", _S), ("aspect", _S), ("volume", _L), ("category", _S),
    ("report_date", _D),
)

PROCEDURE_LOG = _schema(
    ("log_event_id", _L), ("run_id", _L), ("procedure_name", _S), ("event", _S),
    ("event_time", _TS), ("error_number", _I), ("error_severity", _I), ("error_state", _I),
    ("error_procedure", _S), ("error_line", _I), ("error_message", _S),
)

INPUTS: dict[str, T.StructType] = {
    "staff": STAFF,
    "claims": CLAIMS,
    "contracts": CONTRACTS,
    "components": COMPONENTS,
    "dashboard": DASHBOARD,
    "payments": PAYMENTS,
    "medical_decisions": MEDICAL_DECISIONS,
    "workload_feed": WORKLOAD_FEED,
    "procedure_log": PROCEDURE_LOG,
}

# The case record: one audit candidate or drawn case ------------------------------------------

CASE_RECORD = _schema(
    ("audit_month", _I), ("employee", _S), ("category", _S), ("decision_month", _I),
    ("business_line", _S), ("claim_no", _S), ("contract_no", _S), ("contract_type", _S),
    ("agreement_type", _S), ("claim_type", _S), ("claim_status", _S), ("component_status", _S),
    ("payment_status", _S), ("request_amount", AMOUNT), ("component_registrar", _S),
    ("decided_by", _S), ("payment_registrar", _S), ("payment_approver", _S),
    ("payment_request_id", _L), ("component_id", _L), ("medical_decision_id", _L),
)
CASE_COLUMNS: list[str] = CASE_RECORD.fieldNames()

# Columns that describe a candidate apart from its owner and month (used for identity and keys).
CASE_DETAIL_COLUMNS: list[str] = [c for c in CASE_COLUMNS if c not in ("audit_month", "employee")]

SAMPLE = T.StructType(
    CASE_RECORD.fields + [T.StructField("stage", _S, True), T.StructField("pick_no", _I, True)]
)
SAMPLE_COLUMNS: list[str] = SAMPLE.fieldNames()

STAMP_FIELDS = [T.StructField("id", _S, True), T.StructField("loaded_at", T.TimestampNTZType(), True)]
PUBLISHED_SAMPLE = T.StructType(SAMPLE.fields + STAMP_FIELDS)

SUMMARY_COUNTS = ["fast_track", "refusal", "second_hand", "approval", "medical", "top_up"]
SUMMARY = T.StructType(
    [T.StructField("audit_month", _I, True), T.StructField("employee", _S, True)]
    + [T.StructField(c, _L, True) for c in SUMMARY_COUNTS + ["total"]]
)
SUMMARY_COLUMNS: list[str] = SUMMARY.fieldNames()
PUBLISHED_SUMMARY = T.StructType(SUMMARY.fields + STAMP_FIELDS)

METRIC_RECORD = _schema(("employee", _S), ("aspect", _S), ("volume", _L), ("category", _S))

RUN_RESULT = _schema(
    ("audit_month", _I), ("status", _S), ("max_group_rows", _L), ("sample_rows", _L),
    ("summary_rows", _L),
)

RUN_EVENT = T.StructType(
    [
        T.StructField("log_event_id", _L, True), T.StructField("run_id", _L, True),
        T.StructField("procedure_name", _S, True), T.StructField("event", _S, True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("error_number", _I, True), T.StructField("error_severity", _I, True),
        T.StructField("error_state", _I, True), T.StructField("error_procedure", _S, True),
        T.StructField("error_line", _I, True), T.StructField("error_message", _S, True),
        T.StructField("audit_month", _I, True),
    ]
)
