"""What was billed, seen across receipts: unusual prices, services that go together, insurance claims, and full beds."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.dates import SERIAL_EPOCH, parse_payment_time
from tidyledger.operators.keys import assign_keys
from tidyledger.operators.relational import require_values

#: What makes two billed lines of a receipt the same line.
LINE = ["receipt_no", "patient_id", "service_code", "quantity", "amount", "collected", "waiver"]
#: Lines in order that one task compares with their neighbours.
STRETCH = 10_000
MICROS_PER_DAY = 86_400_000_000


def _waiver() -> Column:
    return F.coalesce("waiver", F.lit(0.0))


def price_deviations(lines: DataFrame, neighbours: int = 10) -> DataFrame:
    """Billed lines whose unit price differs from what most lines of the service cost around that time.

    Equal lines of a receipt are one. The lines of a service stand in order of payment; a price is usual
    where more than half of a line, the ``neighbours`` before it and as many after it have it. So refunds
    and single mistakes show up, and a lasting change of price does not.

    All lines are numbered in one distributed order and compared in stretches of bounded size, each with
    the few lines before and after it. A service on very many lines thus spreads over many tasks.
    """
    unit_price = F.floor(F.abs(F.col("amount") / F.col("quantity")) + 0.5)
    billed = (require_values(lines, ["receipt_no", "service_code", "amount"]).filter("quantity <> 0")
              .select(*LINE[:-1], _waiver().alias("waiver"), parse_payment_time("paid_at_text").alias("paid_at"))
              .filter("paid_at is not null").groupBy(*LINE).agg(F.min("paid_at").alias("paid_at"))
              .withColumn("unit_price", unit_price))
    order = ["service_code", "paid_at", "receipt_no", "unit_price"]
    placed = assign_keys(billed, "_place", [*order, *[c for c in LINE if c not in order]])
    near = F.array_distinct(F.transform(F.array(F.lit(-neighbours), F.lit(0), F.lit(neighbours)),
                                        lambda step: F.floor((F.col("_place") + step) / STRETCH)))
    around = Window.partitionBy("_stretch", "service_code").orderBy("_place").rowsBetween(-neighbours, neighbours)
    judged = (placed.withColumn("_stretch", F.explode(near))
              .withColumn("_prices", F.array_sort(F.collect_list("unit_price").over(around)))
              .filter(F.col("_stretch") == F.floor(F.col("_place") / STRETCH)))
    # A price that more than half of the lines have stands in the middle.
    middle = F.get("_prices", F.floor(F.size("_prices") / 2).cast("int"))
    return (judged.withColumn("usual_price", middle)
            .filter("usual_price <> unit_price and 2 * size(filter(_prices, p -> p = usual_price)) > size(_prices)")
            .select("receipt_no", "patient_id", "service_code", "paid_at", "quantity", "amount", "unit_price", "usual_price"))


def services_billed_together(lines: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sets of two or more services that at least ``least_percent`` of all receipts hold, with their lift.

    Lift is how often the services meet on a receipt, divided by how often chance would have them meet.
    """
    receipts = (require_values(lines, ["receipt_no", "service_code"]).groupBy("receipt_no")
                .agg(F.collect_set("service_code").alias("items")))
    total = receipts.count()
    # A little less than asked for, as the share is rounded there; the exact rule follows.
    mined = FPGrowth(itemsCol="items", minSupport=0.999 * least_percent / 100).fit(receipts).freqItemsets
    mined = mined.filter(F.col("freq") * 100 >= F.lit(total) * least_percent)
    single = mined.filter("size(items) = 1").select(F.col("items")[0].alias("service_code"), (F.col("freq") / total).alias("_share"))
    sets = mined.filter("size(items) > 1").select(F.array_sort("items").alias("services"), F.col("freq").alias("receipts"))
    chance = (sets.select("services", "receipts", F.explode("services").alias("service_code")).join(single, "service_code")
              .groupBy("services", "receipts").agg(F.product("_share").alias("_chance")))
    return chance.select("services", "receipts", (F.col("receipts") / total / F.col("_chance")).alias("lift"))


def insurance_claims(lines: DataFrame, payer: str = "BHYT") -> DataFrame:
    """One claim for each receipt whose payer class begins with ``payer``; ``complete`` if card, facility and ICD code are known.

    Equal billed lines of a receipt count once, so a file that landed twice claims nothing twice. Lines
    become one row for each distinct billed line first, so a long receipt costs counters.
    """
    insured = require_values(lines, ["receipt_no"]).filter(F.upper(F.ltrim("payer_class")).startswith(payer))
    billed = F.col("service_code").isNotNull()
    facts = {"card_no": F.when(F.trim("card_no") != "", F.col("card_no")), "facility_code": F.col("facility_code"),
             "icd_code": F.when(F.trim("icd_code") != "", F.col("icd_code")), "paid_at": parse_payment_time("paid_at_text")}
    values = {c: F.when(billed, _waiver() if c == "waiver" else F.col(c)) for c in LINE[1:]}
    per_line = (insured.select("receipt_no", *[v.alias(f"_{c}") for c, v in values.items()], *[v.alias(c) for c, v in facts.items()])
                .groupBy("receipt_no", *[f"_{c}" for c in values]).agg(*[F.min(c).alias(c) for c in facts]))
    claims = per_line.groupBy("receipt_no").agg(
        *[F.min(c).alias(c) for c in facts],
        *[F.coalesce(F.sum(f"_{c}"), F.lit(0.0)).alias(c) for c in ("amount", "collected")])
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in ("card_no", "facility_code", "icd_code")])
    return claims.select("receipt_no", *facts, "amount", "collected", (F.col("amount") - F.col("collected")).alias("claimed"),
                         complete.alias("complete"))


def bed_occupancy(lines: DataFrame) -> DataFrame:
    """Patients, patient days and the peak of each department on each day that it held anyone.

    A line places its patient in its department from admission until just before discharge; an empty
    serial date (1899-12-30) is unknown. Overlapping times of a patient in a department are joined first,
    so a patient counts once at any moment. Arrivals and departures are then added up within each
    department and day, which keeps even the largest department spread over its days.
    """
    unknown = F.lit(SERIAL_EPOCH).cast("timestamp_ntz")
    place = ["department", "patient_id"]
    times = (require_values(lines, [*place, "admitted_at", "discharged_at"])
             .filter((F.col("admitted_at") != unknown) & (F.col("discharged_at") != unknown)
                     & (F.col("discharged_at") > F.col("admitted_at")))
             .groupBy(*place, F.col("admitted_at").alias("_from")).agg(F.max("discharged_at").alias("_to")))
    earlier = Window.partitionBy(*place).orderBy("_from")
    reached = F.max("_to").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    stays = (times.withColumn("_reached", reached)
             .withColumn("_start", F.last(F.when(F.col("_reached").isNull() | (F.col("_from") > F.col("_reached")), F.col("_from")),
                                          ignorenulls=True).over(earlier))
             .groupBy(*place, "_start").agg(F.max("_to").alias("_end")))

    def midnight(day: Column | str) -> Column:
        return F.col(day).cast("timestamp_ntz") if isinstance(day, str) else day.cast("timestamp_ntz")

    last = F.to_date(F.col("_end") - F.expr("interval 1 microsecond"))
    days = (stays.withColumn("day", F.explode(F.sequence(F.to_date("_start"), last)))
            .withColumn("_from", F.greatest("_start", midnight("day")))
            .withColumn("_to", F.least("_end", midnight(F.date_add("day", 1)))))
    held = days.groupBy("department", "day").agg(
        F.count_distinct("patient_id").alias("patients"),
        (F.sum(F.timestamp_diff("MICROSECOND", F.col("_from"), F.col("_to"))) / MICROS_PER_DAY).alias("patient_days"))
    moves = (days.select("department", "day", F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("_to").alias("at"), F.lit(-1).alias("change")))).alias("m"))
        .groupBy("department", "day", "m.at").agg(F.sum("m.change").alias("change"))
        .withColumn("there", F.sum("change").over(Window.partitionBy("department", "day").orderBy("at"))))
    peak = moves.groupBy("department", "day").agg(F.max("there").alias("peak"), F.min_by("at", F.struct(-F.col("there"), "at")).alias("peak_at"))
    return held.join(peak, ["department", "day"]).select("department", "day", "patients", "patient_days", "peak", "peak_at")
