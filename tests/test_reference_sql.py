"""Every job with a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tests.conftest import compare_with_sql
from tidyledger import jobs
from tidyledger.plans import reference_sql as R

CASES = {
    "stage_lines": (jobs.stage_lines, R.STAGED_LINES),
    "load_staff": (jobs.load_staff, R.NEW_STAFF),
    "load_services": (jobs.load_services, R.NEW_SERVICES),
    "load_patients": (jobs.load_patients, R.NEW_PATIENTS),
    "load_receipts": (jobs.load_receipts, R.NEW_RECEIPTS),
    "load_visits": (jobs.load_visits, R.NEW_VISITS),
    "load_diagnoses": (jobs.load_diagnoses, R.NEW_DIAGNOSES),
    "load_service_details": (jobs.load_service_details, R.NEW_SERVICE_DETAILS),
    "assign_keys": (jobs.assign_keys, R.VISITS_NUMBERED_AFTER_PARAMETER),
    "verify_load": (jobs.verify_load, R.TABLE_ROW_COUNTS_AFTER_LOAD),
    "check_primary_key": (jobs.check_primary_key, R.PRIMARY_KEY_VIOLATIONS),
    "check_not_null": (jobs.check_not_null, R.REQUIRED_COLUMN_NULLS),
    "check_foreign_key": (jobs.check_foreign_key, R.FOREIGN_KEY_ORPHANS),
    "orphan_visits": (jobs.orphan_visits, R.ORPHAN_VISITS),
    "inflated_receipts": (jobs.inflated_receipts, R.INFLATED_RECEIPTS),
    "reconcile_receipts": (jobs.reconcile_receipts, R.RECEIPT_RECONCILIATION),
    "union_roles": (jobs.union_roles, R.ROLE_SPELLINGS),
    "staff_spelling_map": (jobs.staff_spelling_map, R.STAFF_SPELLING_KEYS),
    "dedupe_staff_names": (jobs.dedupe_staff_names, R.NAME_GROUPS),
    "check_unique": (jobs.check_unique, R.NAIVE_NAME_COLLISIONS),
    "lookup_required": (jobs.lookup_required, R.CASHIER_KEYS),
    "lookup_optional": (jobs.lookup_optional, R.PERFORMING_DOCTOR_KEYS),
    "lookup_roles": (jobs.lookup_roles, R.ROLE_KEYS),
    "attach_parent": (jobs.attach_parent, R.LINE_VISITS),
    "merge_insert_only": (jobs.merge_insert_only, R.MERGED_PATIENTS),
    "append_rows": (jobs.append_rows, R.STAFF_AFTER_APPEND),
    "distinct_rows": (jobs.distinct_rows, R.PATIENT_ROWS),
    "new_keys": (jobs.new_keys, R.UNSTORED_PATIENT_IDS),
    "convert_serial_dates": (jobs.convert_serial_dates, R.SERIAL_DATE_CONVERSIONS),
    "parse_payment_time": (jobs.parse_payment_time, R.PAYMENT_TIMES),
    "coerce_fields": (jobs.coerce_fields, R.CUT_TEXT_FIELDS),
    "duplicate_landings": (jobs.duplicate_landings, R.REPEATED_ROWS_PER_FILE),
    "late_lines": (jobs.late_lines, R.LATE_LINES_PER_FILE),
    "serial_date_anomalies": (jobs.serial_date_anomalies, R.SERIAL_DATE_ANOMALY_COUNTS),
    "receipt_header_conflicts": (jobs.receipt_header_conflicts, R.RECEIPT_HEADER_CONFLICTS),
    "dropped_visit_lines": (jobs.dropped_visit_lines, R.DROPPED_VISIT_LINES),
    "patient_conflicts": (jobs.patient_conflicts, R.PATIENT_CONFLICTS),
    "service_conflicts": (jobs.service_conflicts, R.SERVICE_CONFLICTS),
    "collapsed_duplicate_lines": (jobs.collapsed_duplicate_lines, R.COLLAPSED_DUPLICATE_LINES),
    "row_counts": (jobs.row_counts, R.SOURCE_ROW_COUNTS),
    "non_null_profile": (jobs.non_null_profile, R.LANDED_NON_NULL_PROFILE),
    "read_stored_table": (jobs.read_stored_table, R.STORED_PATIENTS),
    "normalize_export": (jobs.normalize_export, R.VALIDATED_LOAD_REPORT),
    "load_clean_lines": (jobs.load_clean_lines, R.CLEAN_LOAD_REPORT),
    "quarantine_bad_lines": (jobs.quarantine_bad_lines, R.QUARANTINE_REASON_COUNTS),
    "rerun_after_stop": (jobs.rerun_after_stop, R.TABLE_ROW_COUNTS),
    "batched_load_by_receipt": (jobs.batched_load_by_receipt, R.BATCHED_LOAD_COUNTS),
    "billing_lines_view": (jobs.billing_lines_view, R.BILLING_LINES),
    "round_trip_diff": (jobs.round_trip_diff, R.ROUND_TRIP_DIFFERENCES),
    "department_revenue": (jobs.department_revenue, R.DEPARTMENT_REVENUE),
    "staff_activity": (jobs.staff_activity, R.STAFF_ACTIVITY),
    "merge_misspelt_staff": (jobs.merge_misspelt_staff, R.MISSPELT_STAFF),
    "drop_staging": (jobs.drop_staging, R.STAGING_AND_TABLE_COUNTS),
    "patient_stays": (jobs.patient_stays, R.PATIENT_STAYS),
    "service_history": (jobs.service_history, R.SERVICE_PERIODS),
    "staff_namesakes": (jobs.staff_namesakes, R.STAFF_SPELT_IN_SEVERAL_WAYS),
    "withdraw_exports": (jobs.withdraw_exports, R.ROWS_OF_ONE_FILE),
    "price_deviations": (jobs.price_deviations, R.PRICE_DEVIATIONS),
    "insurance_claims": (jobs.insurance_claims, R.INSURANCE_CLAIMS),
    "bed_occupancy": (jobs.bed_occupancy, R.BED_OCCUPANCY),
    "duplicate_patients": (jobs.duplicate_patients, R.DUPLICATE_PATIENTS),
    "apply_corrections": (jobs.apply_corrections, R.APPLIED_CORRECTIONS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    compare_with_sql(job(spark, sf001), sql, sf001, name)
