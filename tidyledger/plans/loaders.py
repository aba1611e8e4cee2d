"""The seven loaders of the billing model and the plain load that chains them.

Each loader returns only the rows to append to its table, computed against the table's current
contents. Lines are staged lines (the 35 export columns, serial dates already timestamps).

Behaviour kept on purpose, because it is what the load has always done:

* Staff are identified by name alone, under name equality (namesakes merge).
* A NULL ordering doctor or receptionist drops the visit; a receipt without a cashier is not
  loaded although its visits are, which leaves a dangling reference for the checks to report.
* Visits are distinct on seven columns but diagnoses and billed lines find their visit by
  (patient_id, receipt_no) only: when a receipt has several visits, every line is copied to
  each, so loaded totals can exceed what was billed.
* Billed lines are compared as sets: identical lines, and lines that differ only by a missing
  versus zero waiver, become one stored line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.dates import parse_payment_time
from tidyledger.functions.text import DEFAULT_COLLATION, name_key
from tidyledger.operators.keys import assign_keys, max_key
from tidyledger.operators.relational import (
    attach_parent,
    bounded_broadcast,
    default_null,
    except_existing,
    merge_insert_only,
    new_keys,
    require_values,
    scope_to_batch,
    union_roles,
)
from tidyledger.plans.schema import (
    DIAGNOSES,
    PATIENTS,
    RECEIPTS,
    SERVICE_DETAILS,
    SERVICES,
    STAFF,
    STAFF_ROLES,
    VISITS,
)
from tidyledger.session import at_once, freeze

VISIT_MATCH = ["patient_id", "receipt_no"]
DIAGNOSIS_FIELDS = ["diagnosis", "icd_code", "secondary_diagnosis", "secondary_icd_code", "disposition"]
DETAIL_FIELDS = ["service_code", "receipt_no", "quantity", "amount", "collected", "waiver"]
#: The line columns that these tables are made of. Staff are numbered over the names of all four roles.
LINE_COLUMNS = {
    "receipts": ["receipt_no", "paid_at_text", "admitted_at", "discharged_at", *STAFF_ROLES],
    "visits": [*VISIT_MATCH, "department", "payer_class", *STAFF_ROLES],
    "service_details": ["patient_id", *DETAIL_FIELDS],
}


def load_staff(lines: DataFrame, staff: DataFrame, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """New staff rows: names pooled from the four roles, grouped by name equality, minus stored
    names. Each new group keeps its code-point-smallest spelling and is numbered after the
    largest stored ``staff_id`` in code-point order of that spelling."""
    return new_staff(union_roles(lines, STAFF_ROLES, "spelling"), staff, collation)


def new_staff(spellings: DataFrame, staff: DataFrame, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """The rows of ``load_staff``, from the distinct spellings of the lines."""
    spellings = spellings.select(F.col("spelling").alias("staff_name"), F.lit(True).alias("_new"))
    # An anti-join would move below the distinct spellings and work out the key of every name on every line.
    fresh = (spellings.unionByName(staff.select("staff_name", F.lit(False).alias("_new")))
             .groupBy(name_key("staff_name", collation).alias("_k"))
             .agg(F.min("staff_name").alias("staff_name"), F.min("_new").alias("_new"))
             .filter("_new").select("staff_name"))
    return assign_keys(fresh, "staff_id", ["staff_name"], max_key(staff, "staff_id")).select(*STAFF.column_names)


def spelling_map(lines: DataFrame, staff: DataFrame, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """(spelling, staff_id): every distinct staff spelling of the lines with the key it loads under.

    Built from distinct spellings only, so its size follows the number of spellings, not lines.
    Lines are then resolved by an exact-text join against it.
    """
    return spelling_keys(union_roles(lines, STAFF_ROLES, "spelling"), staff, collation)


def spelling_keys(spellings: DataFrame, staff: DataFrame, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """The rows of ``spelling_map``, from the distinct spellings of the lines."""
    keys = staff.select(name_key("staff_name", collation).alias("_k"), "staff_id")
    return spellings.join(keys, name_key(spellings["spelling"], collation) == keys["_k"], "left").select(
        "spelling", "staff_id")


def _resolve(df: DataFrame, names: DataFrame, role: str, alias: str, how: str) -> DataFrame:
    m = names.select(F.col("spelling").alias(role), F.col("staff_id").alias(alias))
    return df.join(m, role, how)


def load_services(lines: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct service rows with a code, minus rows equal in all eight columns to a stored one.
    A changed price for a stored code stays in the result (a key violation for the checks)."""
    rows = require_values(lines, ["service_code"]).select(*SERVICES.column_names)
    return except_existing(rows, services)


def load_patients(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct patient rows with an id whose id is not stored; stored patients are never updated."""
    rows = require_values(lines, ["patient_id"]).select(*PATIENTS.column_names)
    return merge_insert_only(rows, patients, "patient_id")


def load_receipts(lines: DataFrame, names: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipt rows: cashier replaced by its staff key, payment text parsed, new numbers only."""
    base = require_values(lines, ["receipt_no", "cashier"]).select(
        "receipt_no", "paid_at_text", "cashier", "admitted_at", "discharged_at").distinct()
    base = _resolve(base, names, "cashier", "cashier_id", "inner")
    rows = base.select("receipt_no", parse_payment_time("paid_at_text").alias("paid_at"), "cashier_id",
                       "admitted_at", "discharged_at").distinct()
    return new_keys(rows, receipts, "receipt_no").select(*RECEIPTS.column_names)


def resolve_roles(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Ordering doctor and receptionist are required (inner), the performing doctor optional (left)."""
    df = require_values(lines, ["ordering_doctor", "receptionist"])
    df = _resolve(df, names, "ordering_doctor", "ordering_doctor_id", "inner")
    df = _resolve(df, names, "performing_doctor", "performing_doctor_id", "left")
    return _resolve(df, names, "receptionist", "receptionist_id", "inner")


def load_visits(lines: DataFrame, names: DataFrame, visits: DataFrame) -> DataFrame:
    """Visit rows distinct on seven columns, minus stored visits, keyed after the stored maximum."""
    base = require_values(lines, VISIT_MATCH).select(
        "patient_id", "receipt_no", *[r for r in STAFF_ROLES if r != "cashier"], "department", "payer_class",
    ).distinct()
    rows = resolve_roles(base, names).select(*VISITS.value_columns)
    # A new visit can only equal a stored visit of the same (patient, receipt).
    stored = visits.join(base.select(*VISIT_MATCH).distinct(), VISIT_MATCH, "left_semi")
    fresh = except_existing(rows, stored.select(*VISITS.value_columns))
    return assign_keys(fresh, "visit_id", VISITS.value_columns, max_key(visits, "visit_id")).select(
        *VISITS.column_names)


def load_diagnoses(lines: DataFrame, visits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows per visit, matched by (patient_id, receipt_no); blank diagnoses load too."""
    base = require_values(lines, VISIT_MATCH).select(*VISIT_MATCH, *DIAGNOSIS_FIELDS).distinct()
    rows = attach_parent(base, visits, VISIT_MATCH, "visit_id").select(*DIAGNOSES.value_columns)
    stored = scope_to_batch(diagnoses, visits, lines, "visit_id", VISIT_MATCH)
    fresh = except_existing(rows, stored.select(*DIAGNOSES.value_columns))
    return assign_keys(fresh, "diagnosis_id", DIAGNOSES.value_columns, max_key(diagnoses, "diagnosis_id")).select(
        *DIAGNOSES.column_names)


def billed_lines(lines: DataFrame) -> DataFrame:
    """Distinct billed lines with a service code, a missing waiver read as 0."""
    return require_values(lines, [*VISIT_MATCH, "service_code"]).select(
        "patient_id", "receipt_no", "service_code", "quantity", "amount", "collected",
        default_null("waiver", 0.0).alias("waiver"),
    ).distinct()


def service_detail_rows(lines: DataFrame, visits: DataFrame, details: DataFrame) -> DataFrame:
    """Billed lines per visit, matched by (patient_id, receipt_no), compared as a set, not yet numbered."""
    rows = attach_parent(billed_lines(lines), visits, VISIT_MATCH, "visit_id").select(
        *SERVICE_DETAILS.value_columns)
    stored = scope_to_batch(details, visits, lines, "visit_id", VISIT_MATCH)
    return except_existing(rows, stored.select(*SERVICE_DETAILS.value_columns))


def load_service_details(lines: DataFrame, visits: DataFrame, details: DataFrame) -> DataFrame:
    """The rows of ``service_detail_rows``, keyed after the stored maximum."""
    fresh = service_detail_rows(lines, visits, details)
    return assign_keys(fresh, "detail_id", SERVICE_DETAILS.value_columns, max_key(details, "detail_id")).select(
        *SERVICE_DETAILS.column_names)


class OnDemand(Mapping[str, DataFrame]):
    """Tables that are each computed when first asked for, and then kept, whichever threads ask."""

    def __init__(self, make: Mapping[str, Callable[[], DataFrame]]):
        self._make = make
        self._made: dict[str, DataFrame] = {}
        self._busy = {name: Lock() for name in make}

    def __getitem__(self, name: str) -> DataFrame:
        with self._busy[name]:
            if name not in self._made:
                self._made[name] = self._make[name]()
            return self._made[name]

    def compute(self, *names: str) -> None:
        """Compute these tables, or else all, at the same time; one that builds on another waits for it."""
        at_once(partial(self.__getitem__, name) for name in names or self)

    def __iter__(self) -> Iterator[str]:
        return iter(self._make)

    def __len__(self) -> int:
        return len(self._make)


def plain_load(lines: DataFrame, stored: Mapping[str, DataFrame],
               collation: str | None = DEFAULT_COLLATION) -> tuple[Mapping[str, DataFrame], Mapping[str, DataFrame]]:
    """What the seven loaders add, each seeing the rows the earlier ones added.

    Returns (new rows per table, table contents afterwards). No table is written: the tables
    afterwards are the stored rows plus the new rows. Each is computed only when asked for, with those
    it builds on, and only once: new rows are frozen, so every later read sees the same rows and keys.
    """
    staff = OnDemand({
        "spellings": lambda: freeze(union_roles(lines, STAFF_ROLES, "spelling")),
        "names": lambda: bounded_broadcast(freeze(spelling_keys(staff["spellings"], after["staff"], collation))),
    })
    new = OnDemand({
        "staff": lambda: new_staff(staff["spellings"], stored["staff"], collation),
        "services": lambda: freeze(load_services(lines, stored["services"])),
        "patients": lambda: freeze(load_patients(lines, stored["patients"])),
        "receipts": lambda: freeze(load_receipts(lines, staff["names"], stored["receipts"])),
        "visits": lambda: load_visits(lines, staff["names"], stored["visits"]),
        "diagnoses": lambda: load_diagnoses(lines, after["visits"], stored["diagnoses"]),
        "service_details": lambda: load_service_details(lines, after["visits"], stored["service_details"]),
    })
    after = OnDemand({t: lambda t=t: stored[t].unionByName(new[t]) for t in new})
    return new, after
