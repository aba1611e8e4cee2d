"""Merging staff rows that misspelt names created into the stored staff they mean."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyledger.functions.text import DEFAULT_COLLATION, name_key
from tidyledger.operators.relational import bounded_broadcast
from tidyledger.plans.schema import DIAGNOSES, RECEIPTS, SERVICE_DETAILS, VISITS
from tidyledger.session import freeze

VISIT_ROLES = ["ordering_doctor_id", "performing_doctor_id", "receptionist_id"]


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Names without combining marks, and with a plain D for the crossed one. Spark can't decompose characters."""
    return names.map(lambda name: None if name is None else "".join(
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).translate({0x110: "D", 0x111: "d"}))


def misspelt_staff(new_staff: DataFrame, registry: DataFrame) -> DataFrame:
    """(staff_id, staff_name, kept_id, kept_name): new staff whose name, but for outer spaces, is that of
    exactly one stored row, or that name typed without accents."""
    name = F.trim("staff_name")
    stored = registry.select(F.col("staff_id").alias("kept_id"), F.col("staff_name").alias("kept_name"),
                             F.explode(F.array(name, without_accents(name))).alias("_form"))
    stored = stored.select("kept_id", "kept_name", name_key("_form", DEFAULT_COLLATION).alias("_key"))
    fits = new_staff.withColumn("_key", name_key(name, DEFAULT_COLLATION)).join(stored, "_key")
    return (fits.groupBy("staff_id", "staff_name").agg(
        F.count_distinct("kept_id").alias("_n"), F.min("kept_id").alias("kept_id"), F.min("kept_name").alias("kept_name"))
        .filter("_n = 1").drop("_n"))


def merged_tables(tables: Mapping[str, DataFrame], merged: DataFrame) -> dict[str, DataFrame]:
    """The tables that refer to staff, with ``kept_id`` in place of ``staff_id``.

    Receipts that become equal are one. Visits that become equal but for their key are one under the
    smallest key, which takes over their diagnoses and billed lines; of these, equal ones are one too.
    """
    kept = bounded_broadcast(merged.select("staff_id", "kept_id"))

    def repointed(df: DataFrame, roles: list[str]) -> DataFrame:
        for role in roles:
            df = df.join(kept.select(F.col("staff_id").alias(role), F.col("kept_id").alias("_kept")), role, "left").withColumn(
                role, F.coalesce("_kept", role)).drop("_kept")
        return df

    receipts = repointed(tables["receipts"], ["cashier_id"]).select(*RECEIPTS.column_names).distinct()
    equal = Window.partitionBy(*VISITS.value_columns)
    visits = freeze(repointed(tables["visits"], VISIT_ROLES).withColumn("_first", F.min("visit_id").over(equal)))
    joined = bounded_broadcast(visits.filter("visit_id <> _first").select("visit_id", "_first"))

    def taken_over(df: DataFrame, key: str, values: list[str]) -> DataFrame:
        moved = df.join(joined, "visit_id", "left").withColumn("visit_id", F.coalesce("_first", "visit_id"))
        return moved.groupBy(*values).agg(F.min(key).alias(key)).select(key, *values)

    return {"staff": tables["staff"].join(kept, "staff_id", "left_anti"), "receipts": receipts,
            "visits": visits.filter("visit_id = _first").select(*VISITS.column_names),
            "diagnoses": taken_over(tables["diagnoses"], "diagnosis_id", DIAGNOSES.value_columns),
            "service_details": taken_over(tables["service_details"], "detail_id", SERVICE_DETAILS.value_columns)}


def merge_report(merged: DataFrame, receipts: DataFrame, visits: DataFrame) -> DataFrame:
    """The merged rows with the receipts and visits that named them before."""
    taken = receipts.groupBy(F.col("cashier_id").alias("staff_id")).agg(F.count(F.lit(1)).alias("receipts"))
    named = (visits.select(F.explode(F.array_distinct(F.array(*VISIT_ROLES))).alias("staff_id"))
             .groupBy("staff_id").agg(F.count(F.lit(1)).alias("visits")))
    return merged.join(taken, "staff_id", "left").join(named, "staff_id", "left").fillna(0, ["receipts", "visits"])
