"""Key jobs on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.conftest import compare_with_sql
from tests.test_reference_sql import CASES

ODD_CASES = ["load_staff", "load_receipts", "load_visits", "load_service_details", "normalize_export",
             "quarantine_bad_lines", "check_foreign_key", "patient_conflicts", "service_conflicts",
             "duplicate_landings", "reconcile_receipts", "price_deviations", "insurance_claims", "bed_occupancy",
             "duplicate_patients", "apply_corrections"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_tables(spark, data_root, name):
    tables_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(tables_dir):
        pytest.skip("no odd tables in the test data folder")
    job, sql = CASES[name]
    compare_with_sql(job(spark, tables_dir), sql, tables_dir, name)
