"""What the billed lines tell over time: patients' stays, services' dated versions, staff spelt in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.dates import SERIAL_EPOCH, parse_payment_time
from tidyledger.operators.relational import require_values
from tidyledger.plans.schema import SERVICES, STAFF_ROLES
from tidyledger.session import freeze

VERSION = SERVICES.column_names[1:]


def patient_stays(lines: DataFrame) -> DataFrame:
    """Each patient's billed admissions joined into unbroken stays, with receipts, cost and days since the last stay.

    A line covers the time from admission to discharge, or only the instant of admission if the
    discharge is unknown or earlier; times that overlap or touch form one stay. An empty serial date
    (1899-12-30) is an unknown time. Identical lines of a stay cost once. Times are reduced to one per
    patient and admission before they are put in order.
    """
    def known(c: str) -> Column:
        return F.when(F.col(c) != F.lit(SERIAL_EPOCH).cast("timestamp_ntz"), F.col(c))

    covered = require_values(lines.withColumn("_from", known("admitted_at")), ["patient_id", "_from"]).withColumn(
        "_to", F.greatest("_from", known("discharged_at")))
    earlier = Window.partitionBy("patient_id").orderBy("_from")
    times = (covered.groupBy("patient_id", "_from").agg(F.max("_to").alias("_to"))
             .withColumn("_reached", F.max("_to").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("stay_start", F.last(F.when(F.col("_reached").isNull() | (F.col("_from") > F.col("_reached")),
                                                     F.col("_from")), ignorenulls=True).over(earlier)))
    stays = times.groupBy("patient_id", "stay_start").agg(F.max("_to").alias("stay_end")).withColumn(
        "_last_end", F.lag("stay_end").over(Window.partitionBy("patient_id").orderBy("stay_start")))

    billed = F.col("service_code").isNotNull()
    cost = (covered.join(times.select("patient_id", "_from", "stay_start"), ["patient_id", "_from"])
            .select("patient_id", "stay_start", "receipt_no", "service_code",
                    *[F.when(billed, F.col(c)).alias(c) for c in ("quantity", "amount", "collected")],
                    F.when(billed, F.coalesce("waiver", F.lit(0.0))).alias("waiver")).distinct()
            .groupBy("patient_id", "stay_start", "receipt_no").agg(F.sum("amount").alias("amount"))
            .groupBy("patient_id", "stay_start").agg(F.count("receipt_no").alias("receipts"), F.sum("amount").alias("amount")))
    return stays.join(cost, ["patient_id", "stay_start"]).select(
        "patient_id", "stay_start", "stay_end", "receipts", F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.timestamp_diff("DAY", F.col("_last_end"), F.col("stay_start")).alias("days_since_last"))


def service_history(lines: DataFrame, services: DataFrame) -> DataFrame:
    """Dated periods in which a service kept its name, unit, fees and prices, starting with the catalog's version.

    Versions are put in order of payment. A day's lines of a service become a few runs first, and only
    the runs are put in order for the whole service, so that a service on very many lines stays in many tasks.
    """
    same = F.struct(*VERSION)
    dated = (require_values(lines.withColumn("_at", parse_payment_time("paid_at_text")), ["service_code", "_at"])
             .groupBy("service_code", "_at", *VERSION).agg(F.count(F.lit(1)).alias("lines")))
    stored = services.select("service_code", F.lit(None).cast("timestamp_ntz").alias("_at"), *VERSION,
                             F.lit(0).cast("bigint").alias("lines"))
    daily = dated.unionByName(stored).withColumn("_day", F.to_date("_at"))
    in_day = Window.partitionBy("service_code", "_day").orderBy(*[F.col(c).asc_nulls_first() for c in ["_at", *VERSION]])
    daily = (daily.withColumn("_new", (~same.eqNullSafe(F.lag(same).over(in_day))).cast("int"))
             .withColumn("_run", F.sum("_new").over(in_day))
             .groupBy("service_code", "_day", "_run", *VERSION).agg(F.min("_at").alias("_at"), F.sum("lines").alias("lines")))
    whole = Window.partitionBy("service_code").orderBy(F.col("_day").asc_nulls_first(), "_run")
    periods = (daily.withColumn("_new", (~same.eqNullSafe(F.lag(same).over(whole))).cast("int"))
               .withColumn("period", F.sum("_new").over(whole).cast("int"))
               .groupBy("service_code", "period", *VERSION)
               .agg(F.when(~F.max(F.isnull("_day")), F.min("_at")).alias("valid_from"), F.sum("lines").alias("lines")))
    following = F.lead("valid_from").over(Window.partitionBy("service_code").orderBy("period"))
    return periods.withColumn("valid_until", following).select(
        "service_code", "period", *VERSION, "valid_from", "valid_until", "lines")


def staff_namesakes(lines: DataFrame, names: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff whose name is spelt in several ways in one payment month and department: two people, perhaps.

    ``names`` maps spellings to staff keys. Lines are counted per month, department and spelling
    before anything is joined.
    """
    dated = lines.select(F.date_trunc("month", parse_payment_time("paid_at_text")).alias("month"), "department",
                         F.array_distinct(F.array(*STAFF_ROLES)).alias("_spellings"))
    # Counts are written before rows without a month are dropped, so that a line's payment text is parsed only once.
    cells = freeze(dated.select("month", "department", F.explode("_spellings").alias("spelling"))
                   .groupBy("month", "department", "spelling").agg(F.count(F.lit(1)).alias("lines")))
    keyed = cells.dropna().join(names, "spelling")
    cell = ["month", "department", "staff_id"]
    shared = keyed.groupBy(*cell).agg(F.count_distinct("spelling").alias("_n")).filter("_n >= 2").select(*cell)
    return (keyed.join(shared, cell).groupBy("staff_id", "spelling")
            .agg(F.count(F.lit(1)).alias("shared_cells"), F.sum("lines").alias("lines"))
            .join(staff, "staff_id").select("staff_id", "staff_name", "spelling", "shared_cells", "lines"))
