"""Stored tables: strict schema reads, append-only writes, the warehouse."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from tidyledger import jobs
from tidyledger.plans.schema import PATIENTS, STAFF
from tidyledger.sources.tables import SchemaMismatch, Warehouse, append_rows, read_table


def test_read_stored_table_keeps_declared_order(spark, sf001):
    df = jobs.read_stored_table(spark, sf001)
    assert df.columns == PATIENTS.column_names
    assert df.count() == spark.read.parquet(f"{sf001}/patient_registry.parquet").count()


def test_wrong_type_or_missing_column_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([("x", "name")], "staff_id string, staff_name string").write.parquet(f"{root}/typed")
    spark.createDataFrame([(1,)], "staff_id bigint").write.parquet(f"{root}/missing")
    with pytest.raises(SchemaMismatch, match="staff_id"):
        read_table(spark, f"{root}/typed", STAFF.schema)
    with pytest.raises(SchemaMismatch, match="staff_name"):
        read_table(spark, f"{root}/missing", STAFF.schema)


def test_mixed_files_are_caught(spark):
    root = tempfile.mkdtemp(prefix="mixed-") + "/staff"
    spark.createDataFrame([(1, "A")], STAFF.schema).write.parquet(root)
    spark.createDataFrame([(2, 5)], "staff_id bigint, staff_name int").write.mode("append").parquet(root)
    with pytest.raises(Exception):
        read_table(spark, root, STAFF.schema).collect()


def test_append_writes_new_files_only(spark):
    root = tempfile.mkdtemp(prefix="append-") + "/staff"
    spark.createDataFrame([(1, "A"), (2, "B")], STAFF.schema).write.parquet(root)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*.parquet")}
    append_rows(spark.createDataFrame([(3, "C")], STAFF.schema), root, STAFF.column_names)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*.parquet")}
    assert all(after[p] == t for p, t in before.items())
    assert len(after) > len(before)
    assert sorted(tuple(r) for r in read_table(spark, root, STAFF.schema).collect()) == [(1, "A"), (2, "B"), (3, "C")]


def test_warehouse_reads_base_and_appended(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    spark.createDataFrame([(7, "Base")], STAFF.schema).write.parquet(f"{root}/registry")
    wh = Warehouse(spark, f"{root}/tables", base={"staff": f"{root}/registry"})
    assert wh.read("visits").count() == 0
    wh.append("staff", spark.createDataFrame([(8, "New")], STAFF.schema))
    assert sorted(tuple(r) for r in wh.read("staff").collect()) == [(7, "Base"), (8, "New")]
    wh.reset()
    assert sorted(tuple(r) for r in wh.read("staff").collect()) == [(7, "Base")]
