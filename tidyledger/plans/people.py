"""Patients and services as the exports describe them: corrections, duplicate registrations, and a copy without identities."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.dates import parse_payment_time
from tidyledger.operators.relational import bounded_broadcast, require_values
from tidyledger.plans.schema import TEXT_LIMITS, TableSpec
from tidyledger.plans.staff_merge import without_accents
from tidyledger.session import freeze


def corrected(lines: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """The stored rows and the newly described keys, each with its corrected columns beside the stored ones (``_old_<column>``).

    A column's newest value is the known one that was paid last, then exported last, then greatest. It
    replaces the stored value, unless that only goes on where staging cuts text. New keys come in if all
    required columns are known. ``_stored`` tells the stored rows.
    """
    key, values = spec.key, [c for c in spec.column_names if c != spec.key]
    newest = (require_values(lines, [key]).withColumn("_paid_at", parse_payment_time("paid_at_text")).groupBy(key)
              .agg(*[F.max(F.when(F.col(c).isNotNull(), F.struct("_paid_at", "exported_at", c)))[c].alias(f"_new_{c}") for c in values]))
    old = stored.select(key, F.lit(True).alias("_stored"), *[F.col(c).alias(f"_old_{c}") for c in values])

    def value(c: str) -> Column:
        kept = F.col(f"_old_{c}")
        if c in TEXT_LIMITS:
            return F.when(F.substring(kept, 1, TEXT_LIMITS[c]) == F.col(f"_new_{c}"), kept).otherwise(F.coalesce(f"_new_{c}", kept))
        return F.coalesce(f"_new_{c}", kept)

    both = old.join(newest, key, "full_outer").select(
        key, *[value(c).alias(c) for c in values], *[f"_old_{c}" for c in values], F.coalesce("_stored", F.lit(False)).alias("_stored"))
    known = F.lit(True)
    for c in spec.required:
        known = known & F.col(c).isNotNull()
    return both.filter(F.col("_stored") | known)


def replaced_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row for each value of a stored row that ``corrected`` replaced."""
    changes = F.array(*[
        F.when(F.col("_stored") & ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").cast("string").alias("old_value"),
                        F.col(c).cast("string").alias("new_value"))) for c in spec.column_names if c != spec.key])
    return (rows.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("string").alias("row_key"),
                        F.explode(F.array_compact(changes)).alias("change"))
            .select("table_name", "row_key", "change.*"))


def duplicate_patients(patients: DataFrame) -> DataFrame:
    """Pairs of patient ids that were probably given to one person.

    Two rows match if they share a card number, or a name and year of birth while nothing that both know
    (sex, phone, card) speaks against it. Names compare without case, accents and spaces, numbers by
    their letters and digits. Only rows with an equal card, or equal name and year, ever meet.
    """
    def bare(c: str) -> Column:
        return F.nullif(F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", ""), F.lit(""))

    name = F.nullif(F.replace(F.lower(without_accents("full_name")), F.lit(" "), F.lit("")), F.lit(""))
    rows = freeze(patients.select("patient_id", name.alias("name"), "birth_year", "sex", bare("phone").alias("phone"),
                                  bare("card_no").alias("card")).filter("patient_id is not null").distinct())
    a, b = rows.alias("a"), rows.alias("b")

    def pairs(on: str) -> DataFrame:
        same = [F.coalesce(F.expr(f"a.{c} = b.{c}"), F.lit(False)).alias(f"same_{c}") for c in ("card", "phone", "name")]
        return a.join(b, F.expr(f"{on} and a.patient_id < b.patient_id")).select(
            F.col("a.patient_id").alias("patient_id"), F.col("b.patient_id").alias("other_id"), *same)

    by_name = "a.name = b.name and a.birth_year = b.birth_year" + "".join(
        f" and coalesce(a.{c} = b.{c}, true)" for c in ("sex", "phone", "card"))
    return (pairs("a.card = b.card").unionByName(pairs(by_name)).groupBy("patient_id", "other_id")
            .agg(*[F.max(f"same_{c}").alias(f"same_{c}") for c in ("card", "phone", "name")]))


def _settled(descriptions: DataFrame, least: int) -> DataFrame:
    """(birth_year, sex, facility_code, level): how closely each kind of patient may be described.

    Patients of one year, sex and facility are settled together, so only these kinds are counted, not patients.
    """
    decade = F.floor(F.col("birth_year") / 10)
    open_kinds, done = descriptions.withColumn("decade", decade), []
    for level, shared in enumerate((["birth_year", "sex", "facility_code"], ["decade", "sex", "facility_code"], ["decade", "sex"]), 1):
        counted = freeze(open_kinds.withColumn("_n", F.sum("patients").over(Window.partitionBy(*shared))))
        done.append(counted.filter(F.col("_n") >= least).withColumn("level", F.lit(level)))
        open_kinds = counted.filter(F.col("_n") < least).drop("_n")
    rest = open_kinds.agg(F.sum("patients")).first()[0] or 0
    if rest >= least:
        done.append(open_kinds.withColumn("_n", F.lit(rest)).withColumn("level", F.lit(4)))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("birth_year", "sex", "facility_code", "level")


def research_copy(lines: DataFrame, secret: str | None = None, least: int = 5) -> DataFrame:
    """The billing lines with patients described so loosely that at least ``least`` share each description.

    Descriptions lose detail step by step: year of birth, sex and facility; decade instead of year; no
    facility; nothing. Patients whom even that leaves in a smaller group are left out. ``pseudonym`` is a
    keyed digest of the patient id. Without ``secret`` a random key is used and forgotten, so no later copy
    can be linked to this one.
    """
    secret = secret or token_hex(32)
    known = require_values(lines, ["patient_id"])
    kind = ["birth_year", "sex", "facility_code"]
    patients = freeze(known.groupBy("patient_id").agg(*[F.min(c).alias(c) for c in kind]))
    levels = bounded_broadcast(freeze(_settled(patients.groupBy(*kind).agg(F.count(F.lit(1)).alias("patients")), least)))
    p, k = patients.alias("p"), levels.alias("k")
    level, first = F.col("level"), F.floor(F.col("p.birth_year") / 10) * 10
    described = p.join(k, F.expr(" and ".join(f"p.{c} <=> k.{c}" for c in kind))).select(
        "p.patient_id",
        F.when(level == 1, F.col("p.birth_year")).when(level <= 3, first).cast("int").alias("born_from"),
        F.when(level == 1, F.col("p.birth_year")).when(level <= 3, first + 9).cast("int").alias("born_to"),
        F.when(level <= 3, F.col("p.sex")).alias("sex"), F.when(level <= 2, F.col("p.facility_code")).alias("facility_code"))
    inner = F.sha2(F.concat(F.lit(secret), F.lit(":"), F.col("patient_id").cast("string")), 256)
    return (known.drop("sex", "facility_code").join(described, "patient_id")
            .select(F.sha2(F.concat(F.lit(secret), inner), 256).alias("pseudonym"), "born_from", "born_to", "sex", "facility_code",
                    F.trunc(parse_payment_time("paid_at_text").cast("date"), "month").alias("paid_month"),
                    "department", "icd_code", "service_code", "quantity", "amount"))
