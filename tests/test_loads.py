"""Whole loads on a small hand-made export: expected tables, replays, reruns and batches."""

from __future__ import annotations

import datetime as dt
import tempfile
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tidyledger.operators.keys import assign_keys
from tidyledger.plans import loaders, reports
from tidyledger.plans.pipeline import plain_load_into, validated_load
from tidyledger.plans.schema import EXPORT_COLUMNS, REPORT_ORDER, STAGED_COLUMNS, TABLES, struct
from tidyledger.session import at_once, freeze, path_exists, scratch
from tidyledger.sources.tables import Warehouse

PAID = "2023-05-01 08:00:00"


def _line(patient, receipt, cashier, ordering, performing, dept, service, amount, waiver, icd):
    """A made-up staged line; fields not listed are NULL."""
    row = dict.fromkeys(EXPORT_COLUMNS)
    row.update(patient_id=patient, receipt_no=receipt, cashier=cashier, ordering_doctor=ordering,
               performing_doctor=performing, receptionist="Dung", department=dept, payer_class="BH",
               service_code=service, amount=amount, collected=amount, waiver=waiver, icd_code=icd,
               quantity=None if service is None else 1.0, paid_at_text=PAID)
    if patient is not None:
        row.update(full_name=f"Patient {patient}")
    if service is not None:
        row.update(service_name=f"Service {service}")
    return row


GOLDEN = [
    _line(1, 100, "An", "Bình", "Chi", "K1", "A", 100.0, None, "J00"),
    _line(1, 100, "An", "Bình", "Chi", "K1", "A", 100.0, 0.0, "J00"),
    _line(1, 100, "An", "Bình", None, "K1", "B", 50.0, 10.0, "J00"),
    _line(2, 101, "An", None, "Chi", "K1", "A", 100.0, None, "I10"),
    _line(2, 102, "Bình", "Bình", None, "K2", None, None, None, None),
    _line(None, 103, "An", "Em", None, "K1", "C", 70.0, None, "E11"),
]


@pytest.fixture(scope="module")
def golden(spark):
    schema = struct(STAGED_COLUMNS)
    rows = [{"source_file": "golden.json", "exported_at": dt.datetime(2023, 6, 1), **r} for r in GOLDEN]
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)


def _empty(spark):
    return {name: spark.createDataFrame([], spec.schema) for name, spec in TABLES.items()}


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-") + "/tables")


def _contents(wh):
    return {t: sorted(tuple(r) for r in wh.read(t).collect()) for t in REPORT_ORDER}


def test_golden_export(spark, golden):
    new, after = loaders.plain_load(golden, _empty(spark))
    staff = sorted((r.staff_id, r.staff_name) for r in new["staff"].collect())
    assert staff == [(1, "An"), (2, "Bình"), (3, "Chi"), (4, "Dung"), (5, "Em")]
    assert sorted(r.patient_id for r in new["patients"].collect()) == [1, 2]
    assert sorted(r.service_code for r in new["services"].collect()) == ["A", "B", "C"]
    assert sorted(r.receipt_no for r in new["receipts"].collect()) == [100, 101, 102, 103]
    visits = sorted((r.visit_id, r.receipt_no, r.performing_doctor_id) for r in new["visits"].collect())
    assert visits == [(1, 100, None), (2, 100, 3), (3, 102, None)]
    diagnoses = sorted((r.diagnosis_id, r.visit_id, r.icd_code) for r in new["diagnoses"].collect())
    assert diagnoses == [(1, 1, "J00"), (2, 2, "J00"), (3, 3, None)]
    details = sorted((r.visit_id, r.service_code, r.amount, r.waiver) for r in new["service_details"].collect())
    assert details == [(1, "A", 100.0, 0.0), (1, "B", 50.0, 10.0), (2, "A", 100.0, 0.0), (2, "B", 50.0, 10.0)]
    assert sum(d[2] for d in details) == 300.0


def test_validated_load_writes_all_or_nothing(spark, golden):
    wh = _warehouse(spark)
    report = validated_load(wh, golden)
    # Visits on receipt 100 are fine, but the orphan check passes: every visit's receipt loads.
    assert report.violations["visits"] == 0
    assert report.written and not any(report.violations.values())
    plain = _warehouse(spark)
    plain_load_into(plain, golden)
    assert _contents(wh) == _contents(plain) and all(_contents(wh).values())
    assert not any(validated_load(wh, golden).new_rows.values())
    broken = golden.withColumn("cashier", F.when(F.col("receipt_no") == 102, F.lit(None)).otherwise(F.col("cashier")))
    wh2 = _warehouse(spark)
    report2 = validated_load(wh2, broken)
    assert report2.violations["visits"] == 1 and not report2.written
    assert all(wh2.read(t).count() == 0 for t in REPORT_ORDER)


def test_replay_adds_nothing_and_keeps_keys(spark, golden):
    wh = _warehouse(spark)
    first = plain_load_into(wh, golden)
    before = _contents(wh)
    again = plain_load_into(wh, golden)
    assert sum(first.values()) > 0
    assert all(v == 0 for v in again.values())
    assert _contents(wh) == before


@pytest.mark.parametrize("stopped_after", [0, 1, 3, 4, 5, 6, 7])
def test_rerun_after_stop_equals_one_load(spark, golden, stopped_after):
    whole = _warehouse(spark)
    plain_load_into(whole, golden)
    wh = _warehouse(spark)
    plain_load_into(wh, golden, stop_after=stopped_after)
    plain_load_into(wh, golden)
    assert _contents(wh) == _contents(whole)


def test_batches_split_by_receipt_equal_one_load(spark, golden):
    even = F.col("receipt_no").isNotNull() & (F.col("receipt_no") % 2 == 0)
    _, after_a = loaders.plain_load(golden.filter(even), _empty(spark))
    _, after_b = loaders.plain_load(golden.filter(~even | F.col("receipt_no").isNull()), after_a)
    _, one = loaders.plain_load(golden, _empty(spark))
    assert {t: after_b[t].count() for t in REPORT_ORDER} == {t: one[t].count() for t in REPORT_ORDER}
    # With keys replaced by what they point to, the visits are the same rows.
    def visits(tables):
        staff = {r.staff_id: r.staff_name for r in tables["staff"].collect()}
        return sorted(str((r.patient_id, r.receipt_no, staff.get(r.ordering_doctor_id),
                           staff.get(r.performing_doctor_id), r.department)) for r in tables["visits"].collect())
    assert visits(after_b) == visits(one)


def test_assign_keys_ignores_order_and_partitioning(spark):
    # Made-up rows with NULLs and repeated first-column values.
    rows = [(i % 7 if i % 5 else None, f"name-{i % 11}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    one = assign_keys(df, "k", ["a", "b", "c"], 10, num_partitions=1)
    many = assign_keys(df.repartition(13).orderBy(F.rand(7)), "k", ["a", "b", "c"], 10, num_partitions=9)
    a = sorted((r.k, r.a, r.b, r.c) for r in one.collect())
    b = sorted((r.k, r.a, r.b, r.c) for r in many.collect())
    assert a == b
    assert [x[0] for x in a] == list(range(11, 511))
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1], r[2]))
    assert [(x[1], x[2], x[3]) for x in a] == ordered


def test_assign_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_keys(df, "k", ["a"], 5).count() == 0


def test_increment_replay_adds_nothing(spark, data_root):
    import os

    from tidyledger import jobs
    from tidyledger.sources.exports import ingest_exports

    tables_dir = os.path.join(data_root, "sf0.001")
    wh = jobs.new_warehouse(spark, tables_dir, "replay")
    plain_load_into(wh, jobs.staged_lines(spark, tables_dir))
    increment, _ = ingest_exports(jobs.export_files(spark, tables_dir))
    first = plain_load_into(wh, increment)
    after_first = _contents(wh)
    again = plain_load_into(wh, increment)
    assert sum(first.values()) > 0
    assert all(v == 0 for v in again.values())
    assert _contents(wh) == after_first


def test_round_trip_names_what_happened_to_each_line(spark, golden):
    # Made-up changes: patient 1 is stored with another address, and "AN", the smaller spelling, is kept for "An".
    lines = golden.withColumn("cashier", F.when(F.col("service_code") == "B", F.lit("AN")).otherwise(F.col("cashier")))
    stored = _empty(spark)
    stored["patients"] = spark.createDataFrame(
        [(1, "Patient 1", None, None, "Elsewhere", None, None, None)], TABLES["patients"].schema)
    new, after = loaders.plain_load(lines, stored)
    flagged = reports.altered_fields(lines, loaders.spelling_map(lines, after["staff"]), after["staff"], stored["patients"])
    found = {(r.receipt_no, r.service_code): (r.staged_lines, r.loaded_lines, r.changes, r.altered)
             for r in reports.round_trip_diff(flagged, new["visits"], new["service_details"], after["services"],
                                               after["receipts"]).collect()}
    assert found == {
        (100, "A"): (2, 2, "collapsed,duplicated,altered", "address,cashier,waiver"),
        (100, "B"): (1, 2, "duplicated,altered", "address"),
        (101, "A"): (1, 0, "lost", ""), (102, None): (1, 0, "lost", ""), (103, "C"): (1, 0, "lost", "")}


def test_independent_tables_are_computed_at_once(spark):
    both, made = Barrier(2, timeout=30), []  # either table waits there until the other is being computed too

    def parent(name):
        both.wait()
        made.append(name)
        return name

    tables = loaders.OnDemand({"receipts": lambda: parent("receipts"), "visits": lambda: parent("visits"),
                               "diagnoses": lambda: tables["visits"] + " with diagnoses"})
    tables.compute()
    assert dict(tables) == {"receipts": "receipts", "visits": "visits", "diagnoses": "visits with diagnoses"}
    assert sorted(made) == ["receipts", "visits"]


def test_steps_run_at_once_leave_no_working_copy(spark):
    with scratch(spark):
        frozen = at_once(lambda n=n: freeze(spark.range(n)) for n in (3, 5))
        assert [df.count() for df in frozen] == [3, 5]
        files = [df.inputFiles()[0] for df in frozen]
    assert not any(path_exists(spark, file) for file in files)
