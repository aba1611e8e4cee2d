"""Physical plans: everything stays on the JVM, and scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tidyledger import jobs
from tidyledger.plans import loaders, withdrawal
from tidyledger.plans.schema import STAFF_ROLES


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["load_receipts", "load_visits", "load_service_details", "reconcile_receipts",
                                  "shred_json", "quarantine_bad_lines", "staff_spelling_map", "late_lines"])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.union_roles(spark, sf001))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("amount" not in line and "full_name" not in line for line in read_schemas)
    assert all("cashier" in line for line in read_schemas)


def test_staff_lookup_is_broadcast(spark, sf001):
    plan = _plan(jobs.lookup_roles(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["load_visits", "load_service_details", "billing_lines_view", "check_primary_key"])
def test_only_windows_are_over_partition_counts(spark, sf001, name):
    """Key numbering uses one window over one row per partition; no window spans a whole table."""
    blocks = _plan(getattr(jobs, name)(spark, sf001)).split("\n\n")
    windows = [b for b in blocks if b.lstrip().startswith("(") and b.split("\n", 1)[0].strip().endswith(" Window")]
    assert windows, name
    for block in windows:
        assert "Input [2]: [_part" in block, block


def test_staff_names_get_a_key_once_per_spelling(spark, monkeypatch):
    found = []
    monkeypatch.setattr(loaders, "assign_keys", lambda df, *_: found.append(df) or df.withColumn("staff_id", F.lit(8)))
    lines = spark.createDataFrame([("Ann", "ann", "Bea", "Bea")] * 500, list(STAFF_ROLES))
    staff = spark.createDataFrame([(7, "BEA")], "staff_id bigint, staff_name string")
    assert [tuple(r) for r in loaders.load_staff(lines, staff).collect()] == [(8, "Ann")]
    assert "LeftAnti" not in _plan(found[0])  # it would move below the distinct spellings, with the key of every name


def test_payment_times_are_parsed_once(spark, sf001):
    assert "RLIKE" not in _plan(jobs.staff_namesakes(spark, sf001))


def test_withdrawn_staff_names_get_a_key_once_per_spelling(spark, sf001, monkeypatch):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def lower(name):
        worked_out.add(1)
        return name.lower()

    monkeypatch.setattr(withdrawal, "name_key", lambda name, _: lower(name))
    jobs.withdraw_exports(spark, sf001)
    assert 0 < worked_out.value < jobs.landed_lines(spark, sf001).count()


def test_quarantine_writes_the_lines_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs, "write_staging", None)
    assert jobs.quarantine_bad_lines(spark, sf001).count() == 7


def test_repeated_rows_are_found_without_moving_them(spark, sf001):
    moved = [b for b in _plan(jobs.duplicate_landings(spark, sf001)).split("\n\n") if ") Exchange" in b]
    assert moved and all("full_name" not in b for b in moved)


def test_exports_are_parsed_once(spark, sf001):
    assert "from_json" not in _plan(jobs.rejected_exports(spark, sf001))


def test_empty_tables_cost_no_scan(spark):
    assert "ExistingRDD" not in _plan(jobs.empty_table(spark, "visits"))
    assert jobs.empty_table(spark, "visits").count() == 0


def test_a_load_pools_the_spellings_once(spark, sf001, monkeypatch):
    pooled, union_roles = [], loaders.union_roles
    monkeypatch.setattr(loaders, "union_roles", lambda *args: pooled.append(args) or union_roles(*args))
    new, _ = loaders.plain_load(jobs.staged_lines(spark, sf001), jobs.initial_state(spark, sf001))
    assert new["receipts"].count() and len(pooled) == 1


def test_validated_load_scans_no_empty_table(spark, sf001, monkeypatch):
    seen, plain_load = {}, loaders.plain_load
    monkeypatch.setattr(loaders, "plain_load", lambda lines, stored, *args: seen.update(stored) or plain_load(lines, stored, *args))
    jobs.normalize_export(spark, sf001)
    assert "Scan parquet" not in _plan(seen["visits"]) and "Scan parquet" in _plan(seen["patients"])


def test_load_with_writes_scans_no_empty_table(spark, sf001, monkeypatch):
    seen, load_visits = [], loaders.load_visits
    monkeypatch.setattr(loaders, "load_visits", lambda lines, names, visits: seen.append(_plan(visits)) or load_visits(lines, names, visits))
    jobs.rerun_after_stop(spark, sf001, stopped_after=5)
    first, again = seen
    assert "Scan parquet" not in first and "Scan parquet" in again


@pytest.mark.parametrize("name", ["orphan_visits", "inflated_receipts", "reconcile_receipts"])
def test_reports_write_only_the_line_columns_they_need(spark, sf001, monkeypatch, name):
    written, write_staging = [], jobs.write_staging
    monkeypatch.setattr(jobs, "write_staging", lambda lines, path: written.append(lines) or write_staging(lines, path))
    assert getattr(jobs, name)(spark, sf001).columns
    assert len(written) == 1 and "receptionist" in written[0].columns
    assert not {"full_name", "service_name", "diagnosis"} & set(written[0].columns)
