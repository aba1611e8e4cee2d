"""Constraint checks over the seven loaded tables, and the quarantine that keeps loads clean."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.dates import parse_payment_time
from tidyledger.operators import quality
from tidyledger.operators.relational import bounded_broadcast
from tidyledger.plans.reports import RECEIPT_HEADER, patient_rows, service_variants
from tidyledger.plans.schema import LOAD_ORDER, REPORT_ORDER, SERVICES, TABLES
from tidyledger.session import at_once, freeze


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([quality.check_primary_key(tables[t], TABLES[t].key, t) for t in REPORT_ORDER])


def not_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([quality.check_not_null(tables[t], TABLES[t].required, t) for t in REPORT_ORDER])


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([
        quality.check_foreign_key(tables[spec.name], ref.column, tables[ref.parent], ref.parent_key, spec.name, ref.parent)
        for spec in LOAD_ORDER for ref in spec.references
    ])


QUARANTINE_REASONS = ["paid_at", "no_cashier", "no_name", "patient_conflict", "service_conflict", "receipt_conflict"]


def flag_lines(lines: DataFrame, patients: DataFrame, services: DataFrame) -> DataFrame:
    """Add ``reasons`` (array of the reasons a line would break the load; empty when clean).

    Line-level rules are column expressions. Key-level rules are decided once per distinct key
    (patient, service code, receipt); only keys that break one join back to the lines.
    """
    variants = patient_rows(lines).join(patients.select("patient_id"), "patient_id", "left_anti")
    bad_patients = (variants.groupBy("patient_id")
                    .agg((F.count(F.lit(1)) >= 2).alias("_patient_conflict"), F.max(F.isnull("full_name")).alias("_unnamed"))
                    .filter("_patient_conflict or _unnamed"))

    # A code of the catalog breaks the load only on lines that differ from the catalog's row.
    version = F.struct(*SERVICES.column_names[1:])
    catalog = services.groupBy("service_code").agg(F.collect_set(version).alias("_catalog"))
    bad_services = (service_variants(lines).select("service_code", version.alias("_version"))
                    .join(catalog, "service_code", "left")
                    .groupBy("service_code").agg(
                        F.count(F.lit(1)).alias("_n"), F.first("_catalog").alias("_catalog"),
                        F.max(~F.coalesce(F.array_contains("_catalog", F.col("_version")), F.lit(True))).alias("_differs"))
                    .filter("_differs or (_catalog is null and _n >= 2)")
                    .select("service_code", "_catalog", F.lit(True).alias("_service_conflict")))

    bad_receipts = (lines.filter(F.col("receipt_no").isNotNull()).select("receipt_no", *RECEIPT_HEADER).distinct()
                    .groupBy("receipt_no").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2")
                    .select("receipt_no", F.lit(True).alias("_receipt_conflict")))

    bad = at_once(lambda keys=keys: bounded_broadcast(freeze(keys)) for keys in (bad_patients, bad_services, bad_receipts))
    df = lines.join(bad[0], "patient_id", "left").join(bad[1], "service_code", "left").join(bad[2], "receipt_no", "left")
    has_receipt = F.col("receipt_no").isNotNull()
    rules = {
        "paid_at": has_receipt & parse_payment_time("paid_at_text").isNull(),
        "no_cashier": has_receipt & F.col("cashier").isNull(),
        "no_name": F.col("_unnamed") & F.col("full_name").isNull(),
        "patient_conflict": F.col("_patient_conflict"),
        "service_conflict": F.col("_service_conflict")
        & ~F.coalesce(F.array_contains("_catalog", version), F.lit(False)),
        "receipt_conflict": F.col("_receipt_conflict"),
    }
    # ``filter`` with a lambda would have every rule interpreted instead of compiled, which parses payment times slowly.
    reasons = F.array_except(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), F.array(F.lit(None).cast("string")))
    return df.select(*lines.columns, reasons.alias("reasons"))


def quarantine_counts(flagged: DataFrame) -> DataFrame:
    """(reason, lines) per reason, repeats counted, plus 'clean' for lines with none."""
    one = flagged.agg(*[F.count(F.when(F.array_contains("reasons", r), F.lit(1))).alias(r) for r in QUARANTINE_REASONS],
                      F.count(F.when(F.size("reasons") == 0, F.lit(1))).alias("clean"))
    names = [*QUARANTINE_REASONS, "clean"]
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("reason"), F.col(n).cast("long").alias("lines")) for n in names])).alias("_r")).select("_r.*")

