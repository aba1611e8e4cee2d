"""Reports over landed and staged lines and over loaded tables: data-quality findings that
explain what a load will reject, drop, duplicate or collapse.

All are grouped aggregates or key joins; multi-level aggregates pre-aggregate before the wider
shuffle so a hot key (one service on a tenth of the lines, one busy cashier) costs counters, not
one task's memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.functions.dates import parse_payment_time, serial_to_timestamp
from tidyledger.functions.text import DEFAULT_COLLATION, code_points, name_key
from tidyledger.operators.quality import approx_distinct, check_unique
from tidyledger.operators.relational import bounded_broadcast, distinct_rows, require_values, union_roles
from tidyledger.plans.loaders import VISIT_MATCH
from tidyledger.plans.schema import LANDED_SCHEMA, PATIENTS, SERVICES, STAFF_ROLES, TEXT_LIMITS
from tidyledger.session import freeze

RECEIPT_HEADER = ["paid_at_text", "cashier", "admitted_at", "discharged_at"]


def _stack(df: DataFrame, label: str, value: str, items: list[tuple[str, Column]], value_type: str) -> DataFrame:
    """One output row per (label, value) expression over a one-row aggregate."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias(label), expr.cast(value_type).alias(value)) for name, expr in items
    ])).alias("_r")).select(f"_r.{label}", f"_r.{value}")


# ---------------------------------------------------------------- landed lines

def convert_serial_dates(landed: DataFrame) -> DataFrame:
    """(serial, converted) for every distinct non-NULL admission or discharge serial."""
    serials = (landed.select(F.explode(F.array("admitted_at", "discharged_at")).alias("serial"))
               .filter(F.col("serial").isNotNull()).distinct())
    return serials.select("serial", serial_to_timestamp("serial").alias("converted"))


def unconvertible_dates(landed: DataFrame) -> DataFrame:
    """(source_file, column_name, serial, lines) for serials beyond what a timestamp can hold."""
    dates = landed.select("source_file", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("serial")) for c in ("admitted_at", "discharged_at")])).alias("_d"))
    lost = dates.select("source_file", "_d.*").filter(F.col("serial").isNotNull() & serial_to_timestamp("serial").isNull())
    return lost.groupBy("source_file", "column_name", "serial").agg(F.count(F.lit(1)).alias("lines"))


def parse_payment_times(landed: DataFrame) -> DataFrame:
    """(paid_at_text, paid_at, parsed) for every distinct non-NULL payment text."""
    texts = landed.select("paid_at_text").filter(F.col("paid_at_text").isNotNull()).distinct()
    return texts.select("paid_at_text", parse_payment_time("paid_at_text").alias("paid_at")).withColumn(
        "parsed", F.col("paid_at").isNotNull())


def coerce_fields(landed: DataFrame) -> DataFrame:
    """Per text field: declared length, values longer than it (cut on staging), longest value."""
    aggs = []
    for col, n in TEXT_LIMITS.items():
        aggs += [F.count(F.when(code_points(col) > n, F.lit(1))).alias(f"{col}__cut"),
                 F.max(code_points(col)).alias(f"{col}__max")]
    one = landed.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(n).cast("int").alias("max_length"),
                 F.col(f"{col}__cut").cast("long").alias("values_cut"), F.col(f"{col}__max").cast("int").alias("longest"))
        for col, n in TEXT_LIMITS.items()
    ])).alias("_r")).select("_r.*")


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows over all columns, and the repeats between them.

    Rows are grouped by a SHA-256 digest of all values, so that a task holds digests instead of whole rows.
    Text stands after its length and numbers end with a colon, so that different rows never run together.
    """
    def value(name: str, kind: T.DataType) -> Column:
        c = F.col(name)
        if kind == T.StringType():
            return F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit(":"))
        if kind == T.DoubleType():
            c = c + F.lit(0.0)  # 0.0 for -0.0, as they are equal
        return F.concat(F.coalesce(c.cast("string"), F.lit("")), F.lit(":"))

    digest = F.unhex(F.sha2(F.concat(*[value(f.name, f.dataType) for f in LANDED_SCHEMA.fields]), 256))
    groups = landed.groupBy("source_file", digest.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_file = groups.groupBy("source_file").agg(F.sum("_n").cast("long").alias("total_rows"),
                                                 F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    return per_file.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def late_lines(landed: DataFrame) -> DataFrame:
    """Per source file: lines, dated lines, lines two or more months after their payment month."""
    paid = parse_payment_time("paid_at_text")
    lag = (F.year("exported_at") * 12 + F.month("exported_at")) - (F.year(paid) * 12 + F.month(paid))
    df = landed.select("source_file", lag.alias("lag"))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count("lag").cast("long").alias("dated"),
        F.count(F.when(F.col("lag") >= 2, F.lit(1))).cast("long").alias("late"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def serial_date_anomalies(landed: DataFrame) -> DataFrame:
    a, d = F.col("admitted_at"), F.col("discharged_at")
    checks = [
        ("no_admission", a.isNull()),
        ("zero_admission", a == 0),
        ("no_discharge", d.isNull() & a.isNotNull()),
        ("discharge_before_admission", a.isNotNull() & d.isNotNull() & (d < a)),
        ("negative_serial", (a < 0) | (d < 0)),
    ]
    one = landed.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks])
    return _stack(one, "anomaly", "lines", [(name, F.col(name)) for name, _ in checks], "long")


def receipt_header_conflicts(landed: DataFrame) -> DataFrame:
    """Receipts whose lines carry two or more distinct headers (NULLs equal)."""
    lines = require_values(landed, ["receipt_no"])
    per_header = lines.groupBy("receipt_no", *RECEIPT_HEADER).agg(F.count(F.lit(1)).alias("_n"))
    headers = per_header.groupBy("receipt_no").agg(F.count(F.lit(1)).cast("long").alias("headers"),
                                                   F.sum("_n").cast("long").alias("lines"))
    files = (lines.select("receipt_no", "source_file").distinct()
             .groupBy("receipt_no").agg(F.count("source_file").cast("long").alias("files")))
    return headers.filter("headers >= 2").join(files, "receipt_no")


def approx_patients_by_facility(landed: DataFrame) -> DataFrame:
    """Per facility code (NULL its own group): exact line count and estimated distinct patients."""
    return landed.groupBy("facility_code").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        approx_distinct("patient_id").alias("approx_patients"))


def new_patient_ids(landed: DataFrame, patients: DataFrame) -> DataFrame:
    ids = landed.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    return ids.join(patients.select("patient_id"), "patient_id", "left_anti")


# ---------------------------------------------------------------- staged lines

def dropped_visit_lines(lines: DataFrame) -> DataFrame:
    """Lines that never reach a visit, by which required role is missing, plus the kept ones."""
    o, r = F.col("ordering_doctor").isNull(), F.col("receptionist").isNull()
    reason = (F.when(o & ~r, F.lit("no_ordering_doctor")).when(~o & r, F.lit("no_receptionist"))
              .when(o & r, F.lit("neither")).otherwise(F.lit("kept")))
    df = require_values(lines, VISIT_MATCH).select(reason.alias("reason"), "receipt_no")
    got = df.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("lines"),
                                   F.count_distinct("receipt_no").cast("long").alias("receipts"))
    spark = lines.sparkSession
    reasons = spark.createDataFrame([(x,) for x in ["no_ordering_doctor", "no_receptionist", "neither", "kept"]],
                                    "reason string")
    # ``got`` has at most one row per reason (four rows), so broadcasting it is always safe.
    return reasons.join(F.broadcast(got), "reason", "left").select(
        "reason", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"))


def patient_rows(lines: DataFrame) -> DataFrame:
    return distinct_rows(require_values(lines, ["patient_id"]), PATIENTS.column_names)


def patient_conflicts(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """'new': an unstored id with two or more distinct rows; 'stored': a stored id shown with
    other attributes (variants counts only the differing rows)."""
    rows = patient_rows(lines)
    stored = patients.select(*PATIENTS.column_names)
    new = (rows.join(stored.select("patient_id"), "patient_id", "left_anti")
           .groupBy("patient_id").agg(F.count(F.lit(1)).cast("long").alias("variants"))
           .filter("variants >= 2").withColumn("kind", F.lit("new")))
    r, s = rows.alias("r"), stored.alias("s")
    others = [c for c in PATIENTS.column_names if c != "patient_id"]
    joined = r.join(s, F.col("r.patient_id") == F.col("s.patient_id"))
    cond = F.lit(False)
    for c in others:
        cond = cond | ~F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}"))
    changed = (joined.filter(cond).groupBy(F.col("r.patient_id").alias("patient_id"))
               .agg(F.count(F.lit(1)).cast("long").alias("variants")).withColumn("kind", F.lit("stored")))
    return new.unionByName(changed).select("patient_id", "kind", "variants")


def service_variants(lines: DataFrame) -> DataFrame:
    """Distinct service rows of the lines with the number of lines carrying each."""
    return (require_values(lines, ["service_code"]).groupBy(*SERVICES.column_names)
            .agg(F.count(F.lit(1)).alias("_lines")))


def service_conflicts(lines: DataFrame, services: DataFrame) -> DataFrame:
    """'catalog': a stored code shown with other attributes; 'new': an unstored code with two or
    more distinct rows. Lines counts the lines behind the counted variants."""
    variants = service_variants(lines)
    stored = services.select(*SERVICES.column_names)
    new = (variants.join(stored.select("service_code"), "service_code", "left_anti")
           .groupBy("service_code").agg(F.count(F.lit(1)).cast("long").alias("variants"),
                                        F.sum("_lines").cast("long").alias("lines"))
           .filter("variants >= 2").withColumn("kind", F.lit("new")))
    v, s = variants.alias("v"), stored.alias("s")
    cond = F.lit(False)
    for c in SERVICES.column_names[1:]:
        cond = cond | ~F.col(f"v.{c}").eqNullSafe(F.col(f"s.{c}"))
    changed = (v.join(s, F.col("v.service_code") == F.col("s.service_code")).filter(cond)
               .groupBy(F.col("v.service_code").alias("service_code"))
               .agg(F.count(F.lit(1)).cast("long").alias("variants"), F.sum("v._lines").cast("long").alias("lines"))
               .withColumn("kind", F.lit("catalog")))
    return new.unionByName(changed).select("service_code", "kind", "variants", "lines")


def collapsed_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Receipts whose billed lines collapse on load: identical lines, or lines differing only by
    a missing versus zero waiver, become one stored line."""
    base = require_values(lines, ["receipt_no", "service_code"]).select(
        "receipt_no", "patient_id", "service_code", "quantity", "amount", "collected",
        F.coalesce(F.col("waiver"), F.lit(0.0)).alias("waiver"))
    groups = base.groupBy(*base.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = groups.groupBy("receipt_no").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"),
        F.sum((F.col("_n") - 1) * F.col("amount")).cast("double").alias("collapsed_amount"),
    ).withColumn("collapsed", F.col("lines") - F.col("distinct_lines"))
    return per.filter("collapsed > 0").select("receipt_no", "lines", "distinct_lines", "collapsed",
                                              F.coalesce("collapsed_amount", F.lit(0.0)).alias("collapsed_amount"))


def staff_spelling_map(lines: DataFrame, registry: DataFrame, new_staff: DataFrame,
                       collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """(spelling, staff_id, stored) for every distinct staff spelling of the lines."""
    staff = (registry.select("staff_id", "staff_name", F.lit(True).alias("stored"))
             .unionByName(new_staff.select("staff_id", "staff_name", F.lit(False).alias("stored"))))
    keys = bounded_broadcast(staff.select(name_key("staff_name", collation).alias("_k"), "staff_id", "stored"))
    spellings = union_roles(lines, STAFF_ROLES, "spelling")
    return spellings.join(keys, name_key(spellings["spelling"], collation) == keys["_k"], "left").select(
        "spelling", "staff_id", "stored")


def dedupe_staff_names(lines: DataFrame, registry: DataFrame, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """Spelling groups under name equality: kept name, distinct spellings, registry membership."""
    names = (union_roles(lines, STAFF_ROLES, "name").select("name", F.lit(None).cast("string").alias("_reg"))
             .unionByName(registry.select(F.col("staff_name").alias("name"), F.col("staff_name").alias("_reg"))))
    groups = names.groupBy(name_key("name", collation).alias("_k")).agg(
        F.min("_reg").alias("_reg"), F.min("name").alias("_min"), F.count_distinct("name").cast("long").alias("spellings"))
    return groups.select(F.coalesce("_reg", "_min").alias("staff_name"), "spellings",
                         F.col("_reg").isNotNull().alias("in_registry"))


def naive_name_collisions(lines: DataFrame, registry: DataFrame, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """Names that would break the unique-name rule if staff were deduplicated by exact text:
    registry names plus spellings not exactly in the registry, grouped under name equality."""
    reg = registry.select(F.col("staff_name").alias("name"))
    spellings = union_roles(lines, STAFF_ROLES, "name").join(reg, "name", "left_anti")
    naive = reg.unionByName(spellings)
    return check_unique(naive, "name", collation).select(F.col("name").alias("staff_name"),
                                                         F.col("values").alias("names"))


# ---------------------------------------------------------------- loaded tables

def orphan_visits(new: Mapping[str, DataFrame]) -> DataFrame:
    """Visits whose receipt is never loaded (all its lines lack a cashier)."""
    return new["visits"].join(new["receipts"].select("receipt_no"), "receipt_no", "left_anti").select(
        "visit_id", "receipt_no", "patient_id")


def inflated_receipts(lines: DataFrame, visits: DataFrame, details: DataFrame) -> DataFrame:
    """Receipts with several visits: their billed lines are copied to each visit."""
    visits = (visits.groupBy("receipt_no").agg(F.count(F.lit(1)).cast("long").alias("visits"))
              .filter("visits >= 2"))
    details = details.groupBy("receipt_no").agg(
        F.count(F.lit(1)).cast("long").alias("detail_rows"), F.sum("amount").alias("detail_amount"))
    billed = (billed_lines_for_receipts(lines).groupBy("receipt_no")
              .agg(F.sum("amount").alias("line_amount")))
    return (visits.join(details, "receipt_no", "left").join(billed, "receipt_no", "left")
            .select("receipt_no", "visits",
                    F.coalesce("detail_rows", F.lit(0)).cast("long").alias("detail_rows"),
                    F.coalesce("detail_amount", F.lit(0.0)).cast("double").alias("detail_amount"),
                    F.coalesce("line_amount", F.lit(0.0)).cast("double").alias("line_amount")))


def billed_lines_for_receipts(lines: DataFrame) -> DataFrame:
    """Distinct (receipt, patient, service, quantity, amount, collected, waiver-or-0) billed lines."""
    return require_values(lines, ["receipt_no", "service_code"]).select(
        "receipt_no", "patient_id", "service_code", "quantity", "amount", "collected",
        F.coalesce(F.col("waiver"), F.lit(0.0)).alias("waiver")).distinct()


def reconcile_receipts(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Per receipt: staged billing totals against the loaded service lines."""
    staged = require_values(lines, ["receipt_no"]).groupBy("receipt_no").agg(
        F.count(F.when(F.col("service_code").isNotNull(), F.lit(1))).cast("long").alias("staged_lines"),
        F.sum(F.when(F.col("service_code").isNotNull(), F.col("amount"))).alias("staged_amount"),
        F.sum(F.when(F.col("service_code").isNotNull(), F.col("collected"))).alias("staged_collected"),
        F.sum(F.when(F.col("service_code").isNotNull(), F.coalesce(F.col("waiver"), F.lit(0.0)))).alias("staged_waiver"),
    )
    details = details.groupBy("receipt_no").agg(
        F.count(F.lit(1)).cast("long").alias("detail_rows"), F.sum("amount").alias("detail_amount"))
    df = staged.join(details, "receipt_no", "left").select(
        "receipt_no", "staged_lines",
        *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in ["staged_amount", "staged_collected", "staged_waiver"]],
        F.coalesce("detail_rows", F.lit(0)).cast("long").alias("detail_rows"),
        F.coalesce("detail_amount", F.lit(0.0)).cast("double").alias("detail_amount"),
    )
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("staged_amount"))
    return df.withColumn("balanced", F.abs(F.col("detail_amount") - F.col("staged_amount")) <= tol)


def billing_lines_view(new: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]) -> DataFrame:
    """One readable row per loaded service line, names joined back from the other tables.

    Visits are enriched first (patient name, receipt payment time and cashier, ordering doctor);
    a line's receipt is its visit's receipt, so the large lines table is shuffled once, on
    visit_id, and the service names (one row per code) join by a checked broadcast.
    """
    details, visits = new["service_details"], new["visits"]
    patient_names = (stored["patients"].select("patient_id", F.col("full_name").alias("_stored_name"))
                     .join(new["patients"].groupBy("patient_id").agg(F.min("full_name").alias("_new_name")),
                           "patient_id", "full_outer")
                     .select("patient_id", F.coalesce("_stored_name", "_new_name").alias("full_name")))
    service_names = (stored["services"].select("service_code", F.col("service_name").alias("_s"))
                     .join(new["services"].groupBy("service_code").agg(F.min("service_name").alias("_n")),
                           "service_code", "full_outer")
                     .select("service_code", F.coalesce("_s", "_n").alias("service_name")))
    staff = bounded_broadcast(stored["staff"].unionByName(new["staff"]))
    receipts = new["receipts"].groupBy("receipt_no").agg(F.min("paid_at").alias("paid_at"),
                                                         F.min("cashier_id").alias("_cashier_id"))
    cashiers = staff.select(F.col("staff_id").alias("_cashier_id"), F.col("staff_name").alias("cashier_name"))
    doctors = staff.select(F.col("staff_id").alias("ordering_doctor_id"),
                           F.col("staff_name").alias("ordering_doctor_name"))
    enriched = (visits.select("visit_id", "patient_id", "receipt_no", "department", "payer_class", "ordering_doctor_id")
                .join(patient_names, "patient_id", "left")
                .join(receipts, "receipt_no", "left")
                .join(cashiers, "_cashier_id", "left")
                .join(doctors, "ordering_doctor_id", "left")
                .drop("receipt_no", "_cashier_id", "ordering_doctor_id"))
    df = details.join(enriched, "visit_id", "left").join(bounded_broadcast(freeze(service_names)), "service_code", "left")
    return df.select("detail_id", "visit_id", "receipt_no", "service_code", "quantity", "amount", "collected",
                     "waiver", "patient_id", "department", "payer_class", "full_name", "service_name", "paid_at",
                     "cashier_name", "ordering_doctor_name")


def altered_fields(lines: DataFrame, names: DataFrame, staff: DataFrame, patients: DataFrame) -> DataFrame:
    """The lines with a boolean column ``_<field>`` for each field that the loaded tables hold otherwise.

    Names become the staff row's spelling, stored patients keep their attributes, payment text that is no
    time and the header of a receipt without cashier are not stored, and a missing waiver becomes 0.
    Only respelt names, patients shown otherwise and receipts without cashier join the lines.
    """
    respelt = (names.join(staff, "staff_id").filter("spelling <> staff_name").select("spelling").distinct())
    respelt = bounded_broadcast(freeze(respelt))
    attributes = PATIENTS.column_names[1:]
    kept = patients.groupBy("patient_id").agg(F.min(F.struct(*attributes)).alias("_kept"))
    shown_otherwise = (patient_rows(lines).join(kept, "patient_id")
                       .filter(~F.struct(*attributes).eqNullSafe(F.col("_kept"))).select("patient_id", "_kept").distinct())
    unpaid = (lines.filter("receipt_no is not null").groupBy("receipt_no").agg(F.count("cashier").alias("_n"))
              .filter("_n = 0").select("receipt_no", F.lit(True).alias("_headless")))
    df = (lines.join(bounded_broadcast(freeze(shown_otherwise)), "patient_id", "left")
          .join(bounded_broadcast(freeze(unpaid)), "receipt_no", "left"))
    for role in STAFF_ROLES:
        df = df.join(respelt.select(F.col("spelling").alias(role), F.lit(True).alias(f"_{role}")), role, "left")
    headless = F.col("_headless").isNotNull()
    return df.withColumns({
        **{f"_{c}": F.col("_kept").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_kept.{c}")) for c in attributes},
        "_paid_at_text": F.col("paid_at_text").isNotNull() & (headless | parse_payment_time("paid_at_text").isNull()),
        "_admitted_at": F.col("admitted_at").isNotNull() & headless,
        "_discharged_at": F.col("discharged_at").isNotNull() & headless,
        "_waiver": F.col("waiver").isNull()})


ALTERABLE = [*PATIENTS.column_names[1:], *STAFF_ROLES, "paid_at_text", "admitted_at", "discharged_at", "waiver"]


def round_trip_diff(flagged: DataFrame, visits: DataFrame, details: DataFrame, services: DataFrame,
                    receipts: DataFrame) -> DataFrame:
    """Every distinct staged billed line that the loaded tables, joined back, do not hold once and unchanged.

    ``flagged`` are lines from ``altered_fields``. ``changes`` lists what happened: 'lost' (no visit or no
    code), 'collapsed' (several equal lines stored as one), 'duplicated' (copied to several visits),
    'several_services' and 'several_receipts' (the code or receipt is stored in several versions, such as
    with another price, so the line comes back once for each) and 'altered'; ``altered`` names the
    fields. Missing waivers count as 0 when lines are compared.
    """
    def versions(table: DataFrame, key: str, flag: str) -> DataFrame:
        found = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        return bounded_broadcast(freeze(found.select(key, F.lit(True).alias(flag))))

    key = ["patient_id", "receipt_no", "service_code", "quantity", "amount", "collected", "waiver"]
    staged = (flagged.withColumn("waiver", F.coalesce("waiver", F.lit(0.0))).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("staged_lines"), *[F.max(f"_{c}").alias(f"_{c}") for c in ALTERABLE]))
    loaded = (details.join(visits.select("visit_id", "patient_id"), "visit_id")
              .groupBy(*key).agg(F.count(F.lit(1)).alias("loaded_lines"))
              .select(*[F.col(c).alias(f"_l_{c}") for c in key], "loaded_lines"))
    df = staged.join(loaded, [staged[c].eqNullSafe(loaded[f"_l_{c}"]) for c in key], "left")
    df = (df.withColumn("loaded_lines", F.coalesce("loaded_lines", F.lit(0)))
          .join(versions(services, "service_code", "_services"), "service_code", "left")
          .join(versions(receipts, "receipt_no", "_receipts"), "receipt_no", "left"))
    found = F.col("loaded_lines") > 0

    def listed(flags: dict[str, Column]) -> Column:
        return F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags.items()])

    df = df.withColumn("altered", listed({c: found & F.col(f"_{c}") for c in ALTERABLE}))
    changes = listed({"lost": ~found, "collapsed": found & (F.col("staged_lines") > 1),
                      "duplicated": F.col("loaded_lines") > 1, "several_services": found & F.col("_services"),
                      "several_receipts": found & F.col("_receipts"), "altered": F.col("altered") != ""})
    return df.select(*key, "staged_lines", "loaded_lines", changes.alias("changes"), "altered").filter("changes <> ''")


# ---------------------------------------------------------------- operational reports

def rejected_exports(status: DataFrame, resent_suffix: str = "_resent") -> DataFrame:
    """Rejected export files with their reason, and the accepted file delivered later under the
    same name plus ``resent_suffix`` (the corrected resend), NULL while none has arrived."""
    rejected = status.filter(~F.col("accepted")).select("path", "modified_at", "envelope", "reason")
    stem = F.regexp_replace("path", r"(\.[^./]*)$", "")
    accepted = status.filter("accepted").select(F.col("path").alias("corrected_by"),
                                                F.col("modified_at").alias("_at"))
    expected = rejected.withColumn("_resent_path", F.concat(stem, F.lit(resent_suffix),
                                                            F.regexp_extract("path", r"(\.[^./]*)$", 1)))
    joined = expected.join(accepted, (F.col("_resent_path") == F.col("corrected_by"))
                           & (F.col("_at") >= F.col("modified_at")), "left")
    return joined.select("path", "modified_at", "envelope", "reason", "corrected_by")


def department_revenue(lines: DataFrame) -> DataFrame:
    """Per department and payment month (NULL when the payment time does not parse): billed lines
    with a service code, and their amount, collected and waived sums (a missing waiver as 0)."""
    billed = require_values(lines, ["service_code"]).select(
        "department", F.date_trunc("month", parse_payment_time("paid_at_text")).cast("date").alias("month"),
        "amount", "collected", F.coalesce(F.col("waiver"), F.lit(0.0)).alias("waiver"))
    return billed.groupBy("department", "month").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum("collected"), F.lit(0.0)).alias("collected"),
        F.coalesce(F.sum("waiver"), F.lit(0.0)).alias("waived"))


def staff_activity(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Lines per staff key, role and payment month, every spelling resolved by name equality.

    ``names`` maps each spelling to its staff key (see ``loaders.spelling_map``); a staff key that
    gathers many spellings, or namesakes, shows up as one busy row.
    """
    month = F.date_trunc("month", parse_payment_time("paid_at_text")).cast("date")
    roles = lines.select(month.alias("month"), F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).alias("spelling")) for r in STAFF_ROLES])).alias("_r"))
    named = roles.select("month", "_r.role", "_r.spelling").filter(F.col("spelling").isNotNull())
    keyed = named.join(names.select("spelling", "staff_id"), "spelling")
    return keyed.groupBy("staff_id", "role", "month").agg(F.count(F.lit(1)).cast("long").alias("lines"))
