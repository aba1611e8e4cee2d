"""What a landed export file alone brought into the billing tables, so that it can be taken back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.dates import parse_payment_time
from tidyledger.functions.text import DEFAULT_COLLATION, name_key
from tidyledger.plans.loaders import DIAGNOSIS_FIELDS, VISIT_MATCH, resolve_roles
from tidyledger.plans.schema import PATIENTS, RECEIPTS, REPORT_ORDER, SERVICES, STAFF_ROLES, VISITS


def _with_owner(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct ``cols`` with their ``owner``: the file (as a struct) that alone holds them, or NULL."""
    files = rows.groupBy(*cols).agg(F.min("_file").alias("_low"), F.max("_file").alias("_high"))
    return files.select(*cols, F.when(F.col("_low") == F.col("_high"), F.col("_low")).alias("owner"))


def rows_of_one_file(lines: DataFrame, names: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, source_file, row): every loaded row that would be missing had the file not landed.

    ``names`` maps spellings to staff keys. ``row`` is the row as JSON, without surrogate keys. A diagnosis or
    billed line goes with the file that alone holds it and with the file that alone brought its visit.
    """
    lines = lines.withColumn("_file", F.struct("source_file"))
    patients = _with_owner(lines.filter("patient_id is not null"), PATIENTS.column_names).join(
        stored["patients"], "patient_id", "left_anti")
    spelt = lines.select("_file", F.explode(F.array(*STAFF_ROLES)).alias("staff_name")).dropna(subset=["staff_name"])
    spelt = spelt.groupBy("staff_name").agg(F.min("_file").alias("_low"), F.max("_file").alias("_high"))
    # Stored names are in the groups too, as an anti-join would work out the key of every name on every line.
    staff = (spelt.withColumn("_new", F.lit(True))
             .unionByName(stored["staff"].select("staff_name", F.lit(False).alias("_new")), allowMissingColumns=True)
             .groupBy(name_key("staff_name", DEFAULT_COLLATION).alias("_key"))
             .agg(F.min("staff_name").alias("staff_name"), F.min("_low").alias("_low"), F.max("_high").alias("_high"),
                  F.min("_new").alias("_new")).filter("_new")
             .select("staff_name", F.when(F.col("_low") == F.col("_high"), F.col("_low")).alias("owner")))
    old = stored["services"].select(F.struct(*SERVICES.column_names).alias("_row")).distinct()
    services = (_with_owner(lines.filter("service_code is not null"), SERVICES.column_names)
                .withColumn("_row", F.struct(*SERVICES.column_names)).join(old, "_row", "left_anti").drop("_row"))
    cashiers = names.select(F.col("spelling").alias("cashier"), F.col("staff_id").alias("cashier_id"))
    receipts = _with_owner(lines.filter("receipt_no is not null").join(cashiers, "cashier")
                           .withColumn("paid_at", parse_payment_time("paid_at_text")), RECEIPTS.column_names)
    visits = _with_owner(resolve_roles(lines.dropna(subset=VISIT_MATCH), names), VISITS.value_columns)

    def of_visits(rows: DataFrame, cols: list[str]) -> DataFrame:
        held = _with_owner(rows.dropna(subset=VISIT_MATCH), [*VISIT_MATCH, *cols]).withColumnRenamed("owner", "_line_owner")
        owners = F.array_distinct(F.array_compact(F.array("owner", "_line_owner")))
        return visits.join(held, VISIT_MATCH).withColumn("owner", F.explode(owners)).drop("_line_owner")

    diagnoses = of_visits(lines, DIAGNOSIS_FIELDS)
    details = of_visits(lines.filter("service_code is not null").fillna(0.0, ["waiver"]),
                        ["service_code", "quantity", "amount", "collected", "waiver"])
    found = {"patients": patients, "staff": staff, "services": services, "receipts": receipts, "visits": visits,
             "diagnoses": diagnoses, "service_details": details}

    def row(df: DataFrame) -> Column:
        return F.to_json(F.struct(*[c for c in df.columns if c != "owner"]))

    return reduce(DataFrame.unionByName, [
        df.filter("owner is not null").select(F.lit(t).alias("table_name"), "owner.source_file", row(df).alias("row"))
        for t, df in found.items()])


def rows_per_file(lines: DataFrame, going: DataFrame) -> DataFrame:
    """For each landed file: its lines, and how many rows of each table would go with it."""
    marked = going.select("source_file", "table_name").unionByName(lines.select("source_file", F.lit("lines").alias("table_name")))
    return marked.groupBy("source_file").agg(*[
        F.count(F.when(F.col("table_name") == t, F.lit(1))).alias(t) for t in ["lines", *REPORT_ORDER]])
