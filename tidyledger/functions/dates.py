"""Date and time expressions: spreadsheet serial dates and typed payment times.

Both produce ``timestamp_ntz`` values (no time zone), rounded to the 1/300 s tick of the
source system's DATETIME type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates, as zone-free text (a Python datetime literal would be
# read in a time zone).
SERIAL_EPOCH = "1899-12-30 00:00:00"
MILLIS_PER_DAY = 86_400_000
UNIX_EPOCH = "1970-01-01 00:00:00"
UNIX_EPOCH_SERIAL = 25_569
# Serials between these convert: 2^63 microseconds around 1970-01-01, all that a timestamp can hold.
SERIAL_MIN_DAYS = -106_726_422.0
SERIAL_MAX_DAYS = 106_777_560.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_ticks(ms: Column) -> Column:
    """Round whole milliseconds to the nearest 1/300 s tick and back to milliseconds.

    ``tick = floor((3 ms + 5) / 10)``, then ``floor((10 tick + 1) / 3)``: .000, .003 or .007 endings.
    """
    tick = F.floor((F.lit(3) * ms + F.lit(5)) / F.lit(10))
    return F.floor((F.lit(10) * tick + F.lit(1)) / F.lit(3))


def serial_to_timestamp(c: Column | str) -> Column:
    """Spreadsheet serial date (days since 1899-12-30, fraction = time of day) to timestamp_ntz.

    Days and milliseconds are truncated toward zero separately, in double arithmetic in the
    order days -> ms -> s -> min -> h, then milliseconds are rounded to ticks. NULL stays NULL.
    """
    s = _col(c)
    # No timestamp can hold the others (or NaN, or infinities); ``unconvertible_dates`` lists them.
    s = F.when((s > F.lit(SERIAL_MIN_DAYS)) & (s < F.lit(SERIAL_MAX_DAYS)), s)
    days = s.cast("long")
    ms = ((((s - days) * F.lit(1000.0)) * F.lit(60.0)) * F.lit(60.0) * F.lit(24.0)).cast("long")
    total_ms = (days - UNIX_EPOCH_SERIAL) * F.lit(MILLIS_PER_DAY) + round_to_ticks(ms)
    return F.timestamp_add("MILLISECOND", total_ms, F.lit(UNIX_EPOCH).cast("timestamp_ntz"))


# Accepted payment time forms; the whole text must match (\z: no trailing line break either).
ISO_FORM = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,3})?)?\z"
MONTH_FIRST_FORM = r"^\d{1,2}/\d{1,2}/\d{4}(?: \d{1,2}:\d{2}(?::\d{2})?)?\z"
_SEPARATORS = r"[-/ T:.]"


def parse_payment_time(c: Column | str, day_first: bool = False) -> Column:
    """Parse typed payment text to timestamp_ntz with explicit forms; NULL when it fits none.

    Forms: ``yyyy-MM-dd`` alone or followed by a space or ``T`` and ``HH:mm:ss`` with an optional
    ``.f``, ``.ff`` or ``.fff`` fraction; or month-first ``M/d/yyyy`` alone or followed by a space and
    ``H:mm`` or ``H:mm:ss``. The date and time must exist; milliseconds are rounded to ticks.
    ``day_first=True`` reads the slashed form as ``d/M/yyyy`` instead, for sources that type it so.

    Each form is checked by one anchored pattern; the matched text is then split on its
    separators once, so the cost per value is two pattern tests and one split.
    """
    text = F.col(c) if isinstance(c, str) else c
    is_iso = text.rlike(ISO_FORM)
    is_us = ~is_iso & text.rlike(MONTH_FIRST_FORM)
    parts = F.split(text, _SEPARATORS)

    def part(i: int) -> Column:
        return F.coalesce(F.get(parts, i).try_cast("int"), F.lit(0))

    first, second_part = (1, 0) if day_first else (0, 1)
    year = F.when(is_iso, part(0)).otherwise(part(2))
    month = F.when(is_iso, part(1)).otherwise(part(first))
    day = F.when(is_iso, part(2)).otherwise(part(second_part))
    hour, minute, second = part(3), part(4), part(5)
    fraction = F.when(is_iso, F.get(parts, 6))
    millis = F.coalesce(F.rpad(fraction, 3, "0").try_cast("int"), F.lit(0))
    # make_timestamp_ntz would roll second 60 into the next minute, so it is excluded here.
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    base = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))
    parsed = F.timestamp_add("MILLISECOND", round_to_ticks(millis), base)
    return F.when((is_iso | is_us) & in_range, parsed).otherwise(F.lit(None).cast("timestamp_ntz"))


def register_sql_functions(spark) -> None:
    """Make the conversions callable from SQL as temporary functions:
    ``serial_to_timestamp(double)`` and ``parse_payment_time(string)``.

    They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), inlined into the plan like
    any built-in expression, not Python UDFs.
    """
    ms = "CAST((((s - CAST(s AS BIGINT)) * 1000.0) * 60.0) * 60.0 * 24.0 AS BIGINT)"
    representable = f"s > {SERIAL_MIN_DAYS} AND s < {SERIAL_MAX_DAYS}"
    ticks = f"FLOOR((10 * FLOOR((3 * {ms} + 5) / 10) + 1) / 3)"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION serial_to_timestamp(s DOUBLE) RETURNS TIMESTAMP_NTZ RETURN "
        f"CASE WHEN {representable} THEN timestampadd(MILLISECOND, (CAST(s AS BIGINT) - {UNIX_EPOCH_SERIAL}) * {MILLIS_PER_DAY} + {ticks}, "
        f"CAST('{UNIX_EPOCH}' AS TIMESTAMP_NTZ)) END"
    )
    parts = "split(t, '[-/ T:.]')"

    def part(i: int) -> str:
        return f"coalesce(TRY_CAST(get({parts}, {i}) AS INT), 0)"

    iso = f"t RLIKE '{ISO_FORM.replace(chr(92), chr(92) * 2)}'"
    us = f"(NOT {iso} AND t RLIKE '{MONTH_FIRST_FORM.replace(chr(92), chr(92) * 2)}')"
    millis = f"coalesce(TRY_CAST(rpad(CASE WHEN {iso} THEN get({parts}, 6) END, 3, '0') AS INT), 0)"
    ms_ticks = f"FLOOR((10 * FLOOR((3 * {millis} + 5) / 10) + 1) / 3)"
    base = (f"try_make_timestamp_ntz(CASE WHEN {iso} THEN {part(0)} ELSE {part(2)} END, "
            f"CASE WHEN {iso} THEN {part(1)} ELSE {part(0)} END, CASE WHEN {iso} THEN {part(2)} ELSE {part(1)} END, "
            f"{part(3)}, {part(4)}, CAST({part(5)} AS DECIMAL(8,6)))")
    in_range = f"{part(3)} <= 23 AND {part(4)} <= 59 AND {part(5)} <= 59"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION parse_payment_time(t STRING) RETURNS TIMESTAMP_NTZ RETURN "
        f"CASE WHEN ({iso} OR {us}) AND {in_range} THEN timestampadd(MILLISECOND, {ms_ticks}, {base}) END"
    )
