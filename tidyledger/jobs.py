"""Jobs: each takes ``(spark, tables_dir)``, reads the billing tables found in ``tables_dir``
(``charge_lines``, ``export_files``, ``staff_registry``, ``service_catalog``,
``patient_registry``; one Parquet dataset each) and returns a DataFrame.

Jobs that store tables write under a fresh folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.functions.text import DEFAULT_COLLATION
from tidyledger.operators import quality, relational
from tidyledger.operators.keys import assign_keys as _assign_keys
from tidyledger.operators.relational import bounded_broadcast, spread_evenly
from tidyledger.operators.relational import union_roles as _union_roles
from tidyledger.plans import billing, checks, histories, loaders, people, reports, staff_merge, withdrawal
from tidyledger.plans.pipeline import plain_load_into, validated_load
from tidyledger.plans.schema import (
    EXPORT_FILE_SCHEMA,
    LANDED_SCHEMA,
    LOAD_ORDER,
    PATIENTS,
    REPORT_ORDER,
    STAFF,
    STAFF_ROLES,
    TABLES,
    VISITS,
)
from tidyledger.plans.staging import stage_lines as _stage_lines
from tidyledger.plans.staging import write_staging
from tidyledger.session import at_once, finished, freeze, output_path, path_exists, scratch, scratch_path
from tidyledger.sources import exports
from tidyledger.sources.tables import Warehouse, read_table
from tidyledger.sources.tables import append_rows as _append_rows

REGISTRIES = {"staff": "staff_registry", "services": "service_catalog", "patients": "patient_registry"}
PROFILED = ["patient_id", "service_code", "receipt_no", *STAFF_ROLES]


# ---------------------------------------------------------------- inputs

def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed export lines, read with their declared schema."""
    return read_table(spark, _path(tables_dir, "charge_lines"), LANDED_SCHEMA)


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines as a lazy projection of the landed lines (column-pruned by Catalyst)."""
    return _stage_lines(landed_lines(spark, tables_dir))


def registry(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stored registry (staff, services or patients) read with its declared schema."""
    return read_table(spark, _path(tables_dir, REGISTRIES[table]), TABLES[table].schema)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """An empty table with the declared schema of ``table``. Its plan shows that it is empty, so joins with it cost nothing."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES[table].schema]).where(F.lit(False))


def initial_state(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Stored staff, services and patients from the registries; the other four tables empty."""
    return {t.name: registry(spark, tables_dir, t.name) if t.name in REGISTRIES else empty_table(spark, t.name)
            for t in LOAD_ORDER}


def new_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A warehouse whose staff, services and patients start from the registries' files."""
    base = {t: _path(tables_dir, r) for t, r in REGISTRIES.items()}
    return Warehouse(spark, output_path(spark, label), base=base)


def _materialized_staging(spark: SparkSession, tables_dir: str, label: str, *columns: str) -> DataFrame:
    return write_staging(staged_lines(spark, tables_dir).select(*columns or "*"), scratch_path(spark, label))


def _report(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that returns a finished report of a few rows and leaves no working copy behind."""
    @wraps(job)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs) -> DataFrame:
        with scratch(spark):
            return finished(job(spark, tables_dir, *args, **kwargs))
    return run


# ---------------------------------------------------------------- staging and loaders

def stage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staged lines once and return the written table."""
    return write_staging(staged_lines(spark, tables_dir), output_path(spark, "staged"))


def load_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New staff rows: spellings of the four roles grouped by name equality, minus stored names, keyed
    after the stored maximum."""
    return loaders.load_staff(staged_lines(spark, tables_dir), registry(spark, tables_dir, "staff"))


def load_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service rows of the staged lines that differ in any column from every stored catalog row."""
    return loaders.load_services(staged_lines(spark, tables_dir), registry(spark, tables_dir, "services"))


def load_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient rows of the staged lines whose id is not stored; stored patients are never updated."""
    return loaders.load_patients(staged_lines(spark, tables_dir), registry(spark, tables_dir, "patients"))


def _staff_names(spark: SparkSession, tables_dir: str, lines: DataFrame) -> DataFrame:
    staff = registry(spark, tables_dir, "staff")
    spellings = freeze(_union_roles(lines, STAFF_ROLES, "spelling"))
    all_staff = staff.unionByName(freeze(loaders.new_staff(spellings, staff)))
    return freeze(loaders.spelling_keys(spellings, all_staff))


def load_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt rows with the cashier resolved to a staff key and the payment text parsed; receipts without
    a cashier are left out."""
    lines = staged_lines(spark, tables_dir)
    names = _staff_names(spark, tables_dir, lines)
    return loaders.load_receipts(lines, bounded_broadcast(names), empty_table(spark, "receipts"))


def _new_visits(spark: SparkSession, tables_dir: str, lines: DataFrame) -> DataFrame:
    names = _staff_names(spark, tables_dir, lines)
    return loaders.load_visits(lines, bounded_broadcast(names), empty_table(spark, "visits"))


def load_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit rows with three staff roles resolved to keys, numbered by a dense surrogate key."""
    return _new_visits(spark, tables_dir, staged_lines(spark, tables_dir))


def load_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis rows per visit matched by (patient, receipt), numbered by a dense surrogate key."""
    lines = staged_lines(spark, tables_dir)
    return loaders.load_diagnoses(lines, _new_visits(spark, tables_dir, lines), empty_table(spark, "diagnoses"))


def load_service_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed lines per visit with missing waivers read as 0, identical lines collapsed, numbered by a
    dense surrogate key."""
    lines = staged_lines(spark, tables_dir)
    return loaders.load_service_details(lines, _new_visits(spark, tables_dir, lines),
                                        empty_table(spark, "service_details"))


def assign_keys(spark: SparkSession, tables_dir: str, start: int = 1_000_000_000_000) -> DataFrame:
    """Renumber the new visits after a given stored maximum."""
    rows = load_visits(spark, tables_dir).drop("visit_id")
    return _assign_keys(rows, "visit_id", VISITS.value_columns, start).select(*VISITS.column_names)


def union_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staff name spellings used in any of the four staff roles, compared exactly."""
    return _union_roles(staged_lines(spark, tables_dir), STAFF_ROLES, "staff_name")


# ---------------------------------------------------------------- whole loads

def _plain_load(spark: SparkSession, tables_dir: str, lines: DataFrame):
    return loaders.plain_load(lines, initial_state(spark, tables_dir), DEFAULT_COLLATION)


@_report
def normalize_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged lines into the seven tables, validating every new row set before any write.

    Written only when no table has a violation; then parents are appended before children.
    """
    lines = _materialized_staging(spark, tables_dir, "staged")
    report = validated_load(new_warehouse(spark, tables_dir, "normalized"), lines)
    return spark.createDataFrame(report.rows(), "table_name string, new_rows bigint, violations bigint, written boolean")


@_report
def verify_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the seven tables after the plain load, and the non-null profile of the lines."""
    lines = _materialized_staging(spark, tables_dir, "staged")
    quality.preview(lines).show(truncate=30)
    new, after = _plain_load(spark, tables_dir, lines)
    new.compute()
    counts = quality.row_counts({name: after[name] for name in REPORT_ORDER}).select(
        F.lit("rows").alias("report"), F.col("table_name").alias("item"), F.col("row_count").alias("value"))
    prof = quality.non_null_profile(lines, PROFILED)
    items = ["total_rows", *PROFILED]
    stacked = prof.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("item"), F.col(i).cast("long").alias("value")) for i in items])).alias("r"))
    return counts.unionByName(stacked.select(F.lit("non_null").alias("report"), "r.item", "r.value"))


# ---------------------------------------------------------------- profiles

def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the five input tables, one labelled row each."""
    names = ["charge_lines", "export_files", "patient_registry", "service_catalog", "staff_registry"]
    return quality.row_counts({n: spark.read.parquet(_path(tables_dir, n)) for n in names})


def non_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total landed lines and the non-NULL counts of the three keys and four staff roles."""
    return quality.non_null_profile(landed_lines(spark, tables_dir), PROFILED).select(
        *[F.col(c).cast("long").alias(c) for c in ["total_rows", *PROFILED]])


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten staged lines for a quick look (the limit is the purpose)."""
    return quality.preview(staged_lines(spark, tables_dir).select(
        "source_file", "exported_at", "patient_id", "receipt_no", "service_code", "amount"))


# ---------------------------------------------------------------- landed-line reports

def convert_serial_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct admission or discharge serial with the timestamp it converts to."""
    return reports.convert_serial_dates(landed_lines(spark, tables_dir))


def parse_payment_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct payment text with its parsed time, and whether it parsed."""
    return reports.parse_payment_times(landed_lines(spark, tables_dir))


def coerce_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text field: how many values are longer than the declared length and get cut on staging."""
    return reports.coerce_fields(landed_lines(spark, tables_dir))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, distinct rows and exact repeats (lines or files landed twice)."""
    return reports.duplicate_landings(landed_lines(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: lines exported two or more months after their payment month."""
    return reports.late_lines(landed_lines(spark, tables_dir))


def serial_date_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of missing, zero, negative and reversed admission and discharge serials."""
    return reports.serial_date_anomalies(landed_lines(spark, tables_dir))


def receipt_header_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose lines disagree on the header, which would give one number two receipts."""
    return reports.receipt_header_conflicts(landed_lines(spark, tables_dir))


def approx_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counts of the main keys and staff roles, from HLL sketches in one scan."""
    cols = ["patient_id", "receipt_no", "service_code", "full_name", *STAFF_ROLES]
    return quality.approx_distinct_profile(landed_lines(spark, tables_dir), cols)


def approx_patients_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lines and estimated distinct patients per facility code."""
    return reports.approx_patients_by_facility(landed_lines(spark, tables_dir))


def new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient ids of the landed lines that are not stored yet."""
    return reports.new_patient_ids(landed_lines(spark, tables_dir), registry(spark, tables_dir, "patients"))


def read_stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored patients read with their declared schema; missing or retyped columns fail."""
    return read_table(spark, _path(tables_dir, "patient_registry"), PATIENTS.schema)


# ---------------------------------------------------------------- staged-line reports

def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patient rows of the staged lines, NULLs equal, conflicting rows of one id kept."""
    return reports.patient_rows(staged_lines(spark, tables_dir))


def dropped_visit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that never reach a visit because the ordering doctor or receptionist is missing."""
    return reports.dropped_visit_lines(staged_lines(spark, tables_dir))


def patient_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose staged rows disagree among themselves (new) or with the stored row (stored)."""
    return reports.patient_conflicts(staged_lines(spark, tables_dir), registry(spark, tables_dir, "patients"))


def service_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service codes whose staged rows disagree with the catalog or among themselves."""
    return reports.service_conflicts(staged_lines(spark, tables_dir), registry(spark, tables_dir, "services"))


def collapsed_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose identical billed lines collapse into one stored line."""
    return reports.collapsed_duplicate_lines(staged_lines(spark, tables_dir))


def staff_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff spelling with the staff key it loads under and whether that key is stored."""
    lines = staged_lines(spark, tables_dir)
    staff = registry(spark, tables_dir, "staff")
    return reports.staff_spelling_map(lines, staff, freeze(loaders.load_staff(lines, staff)))


def dedupe_staff_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of staff spellings under name equality, with the name kept for each."""
    return reports.dedupe_staff_names(staged_lines(spark, tables_dir), registry(spark, tables_dir, "staff"))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that would break the unique-name rule if staff were deduplicated by exact text."""
    return reports.naive_name_collisions(staged_lines(spark, tables_dir), registry(spark, tables_dir, "staff"))


def lookup_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cashier names replaced by stored staff keys; lines with a missing or unknown cashier dropped."""
    lines = staged_lines(spark, tables_dir).select("receipt_no", "cashier")
    staff = bounded_broadcast(registry(spark, tables_dir, "staff"))
    return relational.lookup_required(lines, staff, "cashier", "staff_name", "staff_id", "cashier_id",
                                      DEFAULT_COLLATION)


def lookup_optional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performing doctors' stored staff keys attached, NULL when missing or unknown."""
    lines = staged_lines(spark, tables_dir).select("receipt_no", "service_code", "performing_doctor")
    staff = bounded_broadcast(registry(spark, tables_dir, "staff"))
    return relational.lookup_optional(lines, staff, "performing_doctor", "staff_name", "staff_id",
                                      "performing_doctor_id", DEFAULT_COLLATION)


def lookup_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordering doctor, performing doctor and receptionist resolved to staff keys in one pass."""
    lines = staged_lines(spark, tables_dir)
    names = bounded_broadcast(_staff_names(spark, tables_dir, lines))
    return loaders.resolve_roles(lines, names).select(
        "patient_id", "receipt_no", "ordering_doctor_id", "performing_doctor_id", "receptionist_id")


def attach_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed lines with the key of every visit of their (patient, receipt): a many-to-many match."""
    lines = staged_lines(spark, tables_dir)
    billed = lines.filter(F.col("service_code").isNotNull()).select("patient_id", "receipt_no", "service_code")
    return relational.attach_parent(billed, _new_visits(spark, tables_dir, lines), loaders.VISIT_MATCH, "visit_id")


# ---------------------------------------------------------------- after the plain load

def _loaded(spark: SparkSession, tables_dir: str, *tables: str):
    """Staged lines, written once, with the tables that the plain load makes of them on demand; ``tables`` at once."""
    lines = _materialized_staging(spark, tables_dir, "staged")
    new, after = _plain_load(spark, tables_dir, lines)
    if tables:
        new.compute(*tables)
    return lines, new, after


def _lines_for(spark: SparkSession, tables_dir: str, *tables: str):
    """Staged lines, written once with only the columns that ``tables`` are made of, and these tables on demand."""
    columns = dict.fromkeys(c for t in tables for c in loaders.LINE_COLUMNS[t])
    lines = _materialized_staging(spark, tables_dir, "staged", *columns)
    return lines, _plain_load(spark, tables_dir, lines)[0]


def _unnumbered_details(spark: SparkSession, lines: DataFrame, visits: DataFrame) -> DataFrame:
    return loaders.service_detail_rows(lines, visits, empty_table(spark, "service_details"))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of the loaded tables that are NULL or held by several rows."""
    return checks.primary_key_violations(_loaded(spark, tables_dir, *TABLES)[2])


@_report
def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required column of the loaded tables."""
    return checks.not_null_violations(_loaded(spark, tables_dir, *TABLES)[2])


@_report
def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan counts of the nine references between the loaded tables."""
    return checks.foreign_key_violations(_loaded(spark, tables_dir, *TABLES)[2])


def orphan_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits whose receipt is never loaded because none of its lines has a cashier."""
    return reports.orphan_visits(_lines_for(spark, tables_dir, "visits", "receipts")[1])


def inflated_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with several visits, whose billed lines are copied to each visit."""
    lines, new = _lines_for(spark, tables_dir, "visits", "service_details")
    return reports.inflated_receipts(lines, new["visits"], _unnumbered_details(spark, lines, new["visits"]))


def reconcile_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt: staged billing totals against the loaded service lines."""
    lines, new = _lines_for(spark, tables_dir, "visits", "service_details")
    return reports.reconcile_receipts(lines, _unnumbered_details(spark, lines, new["visits"]))


def billing_lines_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable row per loaded service line with patient, service, receipt and staff names."""
    _, new, _ = _loaded(spark, tables_dir, "services", "patients", "receipts", "visits", "service_details")
    return reports.billing_lines_view(new, initial_state(spark, tables_dir))


def round_trip_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged billed lines lost, collapsed, duplicated or altered by the load, with the altered fields."""
    lines, new, after = _loaded(spark, tables_dir)
    names = loaders.spelling_map(lines, after["staff"])
    flagged = reports.altered_fields(lines, names, after["staff"], registry(spark, tables_dir, "patients"))
    return reports.round_trip_diff(flagged, new["visits"], _unnumbered_details(spark, lines, new["visits"]),
                                   after["services"], after["receipts"])


def merge_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored patients unchanged plus unseen ids, written as the merged patients table."""
    stored = registry(spark, tables_dir, "patients")
    new = loaders.load_patients(staged_lines(spark, tables_dir), stored)
    merged = stored.withColumn("origin", F.lit("stored")).unionByName(new.withColumn("origin", F.lit("new")))
    path = output_path(spark, "patients-merged")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the staff registry into a stored table, append the new staff, read the table back."""
    path = output_path(spark, "staff")
    registry(spark, tables_dir, "staff").write.parquet(path)
    stored = read_table(spark, path, STAFF.schema)
    new = freeze(loaders.load_staff(staged_lines(spark, tables_dir), stored))
    _append_rows(new, path, STAFF.column_names)
    return read_table(spark, path, STAFF.schema)


# ---------------------------------------------------------------- quarantine and clean loads

def _quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged lines with their ``reasons``, written once, clean lines apart from quarantined ones."""
    path = output_path(spark, "quarantine")
    with scratch(spark):
        lines = spread_evenly(staged_lines(spark, tables_dir))  # the flagged lines are the only whole copy written
        flagged = checks.flag_lines(lines, registry(spark, tables_dir, "patients"), registry(spark, tables_dir, "services"))
        flagged.withColumn("clean", F.size("reasons") == 0).write.partitionBy("clean").parquet(path)
    return spark.read.schema(flagged.schema.add("clean", "boolean")).parquet(path)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write quarantined lines with their reasons and clean lines for loading; count per reason."""
    return checks.quarantine_counts(_quarantined(spark, tables_dir))


@_report
def load_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine bad lines, then run the validated load of the clean ones."""
    clean = _quarantined(spark, tables_dir).filter("clean").drop("reasons", "clean")
    report = validated_load(new_warehouse(spark, tables_dir, "clean-load"), clean)
    return spark.createDataFrame([r[:3] for r in report.rows()], "table_name string, new_rows bigint, violations bigint")


@_report
def batched_load_by_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads split by receipt (even numbers first) against one load of everything."""
    lines = _materialized_staging(spark, tables_dir, "staged")
    even = F.col("receipt_no").isNotNull() & (F.col("receipt_no") % 2 == 0)
    _, after_a = loaders.plain_load(lines.filter(even), initial_state(spark, tables_dir))
    _, after_b = loaders.plain_load(lines.filter(~even | F.col("receipt_no").isNull()), after_a)
    _, one = _plain_load(spark, tables_dir, lines)
    two = quality.row_counts({t: after_b[t] for t in REPORT_ORDER}).withColumnRenamed("row_count", "two_batches")
    single = quality.row_counts({t: one[t] for t in REPORT_ORDER}).withColumnRenamed("row_count", "one_batch")
    return two.join(single, "table_name")


@_report
def rerun_after_stop(spark: SparkSession, tables_dir: str, stopped_after: int = 4) -> DataFrame:
    """A plain load that stopped after ``stopped_after`` table appends, completed by a rerun."""
    lines = _materialized_staging(spark, tables_dir, "staged")
    wh = new_warehouse(spark, tables_dir, "rerun")
    plain_load_into(wh, lines, stop_after=stopped_after)
    plain_load_into(wh, lines)
    return quality.row_counts({t: wh.read(t) for t in REPORT_ORDER})


# ---------------------------------------------------------------- export files

def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered export files read with their declared schema."""
    return read_table(spark, _path(tables_dir, "export_files"), EXPORT_FILE_SCHEMA)


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file decoded to text, byte-order mark removed, nothing else changed."""
    return exports.decode_exports(export_files(spark, tables_dir)).select("path", "text")


def repair_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded export with its envelope classified and repaired into one JSON array."""
    return exports.repair_envelope(read_exports(spark, tables_dir)).select("path", "envelope", "text")


def shred_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per object of each export that parses whole."""
    return exports.shred_json(repair_envelope(spark, tables_dir))


def _ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.ingest_exports(export_files(spark, tables_dir))[0]


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export files: lines and file status (rejected files with a reason) written once."""
    return _ingested(spark, tables_dir)


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: byte-order mark, envelope, accepted or not, and record count."""
    files = export_files(spark, tables_dir)
    return exports.file_status(files).select("path", "modified_at", "has_bom", "envelope", "accepted", "records")


def export_unknown_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object keys of parseable exports that match none of the declared export keys."""
    return exports.unknown_keys(repair_envelope(spark, tables_dir))


def except_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt headers of the new exports that the landed lines do not hold yet (NULLs equal)."""
    header = ["receipt_no", "cashier", "paid_at_text"]
    left = _ingested(spark, tables_dir).select(*header).distinct()
    right = staged_lines(spark, tables_dir).select(*header)
    return relational.except_existing(left, right)


def scope_to_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored service lines of the visits a new batch of exports touches."""
    lines = staged_lines(spark, tables_dir)
    visits, batch = at_once([lambda: _new_visits(spark, tables_dir, lines), lambda: _ingested(spark, tables_dir)])
    details = loaders.load_service_details(lines, visits, empty_table(spark, "service_details"))
    return relational.scope_to_batch(details, visits, batch, "visit_id", loaders.VISIT_MATCH)


@_report
def load_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base load of the landed lines, then the export files loaded on top of it."""
    lines = _materialized_staging(spark, tables_dir, "staged")
    wh = new_warehouse(spark, tables_dir, "increment")
    plain_load_into(wh, lines)
    base = freeze(quality.row_counts({t: wh.read(t) for t in REPORT_ORDER}).withColumnRenamed("row_count", "base_rows"))
    added = plain_load_into(wh, _ingested(spark, tables_dir))
    inc = spark.createDataFrame([(t, added[t]) for t in REPORT_ORDER], "table_name string, added_rows bigint")
    return base.join(inc, "table_name")


# ---------------------------------------------------------------- streams

def _export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidyledger.streaming.exports import export_file_stream
    return export_file_stream(spark, f"{tables_dir.rstrip('/')}/export_files*.parquet")


def stream_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export files as a stream until all delivered files are processed."""
    from tidyledger.streaming.exports import read_ingested, stream_exports as _stream
    root = output_path(spark, "stream-ingest")
    _stream(_export_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return read_ingested(spark, f"{root}/out")


@_report
def stream_load_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base load of the landed lines, then export files loaded micro-batch by micro-batch."""
    from tidyledger.streaming.exports import stream_load
    lines = _materialized_staging(spark, tables_dir, "staged")
    wh = new_warehouse(spark, tables_dir, "stream-load")
    plain_load_into(wh, lines)
    base = freeze(quality.row_counts({t: wh.read(t) for t in REPORT_ORDER}).withColumnRenamed("row_count", "base_rows"))
    root = output_path(spark, "stream-load")
    stream_load(_export_stream(spark, tables_dir), wh, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    after = quality.row_counts({t: wh.read(t) for t in REPORT_ORDER}).withColumnRenamed("row_count", "rows")
    return base.join(after, "table_name").select(
        "table_name", "base_rows", (F.col("rows") - F.col("base_rows")).alias("added_rows"))


# ---------------------------------------------------------------- operational reports

def rejected_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export files with the reason and the corrected resend, if it has arrived."""
    return reports.rejected_exports(freeze(exports.file_status(export_files(spark, tables_dir))))


def department_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed lines and amounts per department and payment month."""
    return reports.department_revenue(staged_lines(spark, tables_dir))


def staff_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per staff key, role and payment month after name equality."""
    lines = staged_lines(spark, tables_dir)
    return reports.staff_activity(lines, bounded_broadcast(_staff_names(spark, tables_dir, lines)))


def patient_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients' unbroken stays with their cost and the days since the last one, to follow readmissions."""
    return histories.patient_stays(staged_lines(spark, tables_dir))


def service_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service's dated versions, from the catalog and the billed lines."""
    return histories.service_history(staged_lines(spark, tables_dir), registry(spark, tables_dir, "services"))


def staff_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff keys whose name is spelt in several ways in the same month and department."""
    lines = _materialized_staging(spark, tables_dir, "staged")
    _, after = _plain_load(spark, tables_dir, lines)
    names = freeze(loaders.spelling_map(lines, after["staff"]))
    return histories.staff_namesakes(lines, bounded_broadcast(names), after["staff"])


def withdraw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows that each landed file alone brought into the tables, and count them per file."""
    lines = _materialized_staging(spark, tables_dir, "staged")
    names = bounded_broadcast(_staff_names(spark, tables_dir, lines))
    path = output_path(spark, "withdrawal")
    withdrawal.rows_of_one_file(lines, names, initial_state(spark, tables_dir)).write.partitionBy("table_name").parquet(path)
    return withdrawal.rows_per_file(lines, spark.read.parquet(path))


def unconvertible_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines whose admission or discharge serial no timestamp can hold, so that staging leaves it empty."""
    return reports.unconvertible_dates(landed_lines(spark, tables_dir))


def merge_misspelt_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new staff rows that are misspelt stored names, and write the tables that referred to them anew."""
    path = output_path(spark, "merged-staff")
    with scratch(spark):
        lines = _materialized_staging(spark, tables_dir, "staged")
        new, after = _plain_load(spark, tables_dir, lines)
        new.compute()
        merged = freeze(staff_merge.misspelt_staff(new["staff"], registry(spark, tables_dir, "staff")))
        written = staff_merge.merged_tables(after, merged) | {"report": staff_merge.merge_report(merged, new["receipts"], new["visits"])}
        at_once(lambda name=name, table=table: table.write.parquet(f"{path}/{name}") for name, table in written.items())
    return spark.read.parquet(f"{path}/report").select("staff_id", "staff_name", "kept_id", "kept_name", "receipts", "visits")


def drop_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged lines through two staging tables, drop these, and list what was kept.

    Staging tables have a new name in each run, so those of a stopped run never change a later one.
    """
    wh = new_warehouse(spark, tables_dir, "loaded")
    with scratch(spark):
        lines = _materialized_staging(spark, tables_dir, "staged")
        staging = {"staged_lines": lines, "new_staff": freeze(loaders.load_staff(lines, wh.read("staff")))}
        wh.append("staff", staging["new_staff"])
        plain_load_into(wh, lines)
        tables = staging | wh.tables()
        files = {name: df.inputFiles()[0] for name, df in tables.items()}
        counts = finished(quality.row_counts(tables))
    kept = spark.createDataFrame([(name, path_exists(spark, file)) for name, file in files.items()],
                                 "table_name string, kept boolean")
    return counts.join(kept, "table_name")


# ---------------------------------------------------------------- reviews across receipts and patients

def price_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed lines charged at another price than most lines of the service around that time."""
    return billing.price_deviations(staged_lines(spark, tables_dir))


def services_billed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of services that at least one receipt in a hundred holds, with their lift."""
    return billing.services_billed_together(staged_lines(spark, tables_dir))


def insurance_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims to the health insurance, written with the complete ones apart from those that lack something."""
    claims, path = billing.insurance_claims(staged_lines(spark, tables_dir)), output_path(spark, "claims")
    claims.write.partitionBy("complete").parquet(path)
    return spark.read.schema(claims.schema).parquet(path)


def bed_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, patient days and the peak of every department and day."""
    return billing.bed_occupancy(staged_lines(spark, tables_dir))


def duplicate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of patient ids, stored or new, that were probably given to one person."""
    return people.duplicate_patients(registry(spark, tables_dir, "patients").unionByName(load_patients(spark, tables_dir)))


def research_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing lines without identities: every patient looks like at least four others."""
    return people.research_copy(staged_lines(spark, tables_dir))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write patients and services with their newest exported values, and a log of every value replaced."""
    lines, path = staged_lines(spark, tables_dir), output_path(spark, "corrected")
    with scratch(spark):
        for name in ("patients", "services"):
            spec = TABLES[name]
            rows = freeze(people.corrected(lines, registry(spark, tables_dir, name), spec))
            rows.select(*spec.column_names).write.parquet(f"{path}/{name}")
            people.replaced_values(rows, spec).write.mode("append").parquet(f"{path}/changes")
    return spark.read.parquet(f"{path}/changes")
