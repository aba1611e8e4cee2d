"""Property tests: the date conversions against a plain-Python statement of their rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.reference_ingest import serial
from tidyledger.functions import parse_payment_time, serial_to_timestamp

_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,3}))?)?")
_US = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?")


def _ticks(ms: int) -> int:
    return math.floor((10 * math.floor((3 * ms + 5) / 10) + 1) / 3)


def payment_time(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if m and text.isascii():
        y, mo, d, h, mi, s, f = m.groups()
        ms = int((f or "").ljust(3, "0")) if f else 0
    else:
        m = _US.fullmatch(text)
        if not m or not text.isascii():
            return None
        mo, d, y, h, mi, s = m.groups()
        ms = 0
    h, mi, s = int(h or 0), int(mi or 0), int(s or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    try:
        base = dt.datetime(int(y), int(mo), int(d), h, mi, s)
    except ValueError:
        return None
    return base + dt.timedelta(milliseconds=_ticks(ms))


digits = st.integers(0, 99).map(str)
texts = st.one_of(
    st.builds(lambda y, mo, d, sep, h, mi, s, f: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{f}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from([" ", "T", "_"]),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
              st.sampled_from(["", ".5", ".05", ".999", ".1234", "."])),
    st.builds(lambda mo, d, y, rest: f"{mo}/{d}/{y}{rest}", digits, digits, st.integers(1900, 2100).map(str),
              st.sampled_from(["", " 7:05", " 23:59:59", " 24:00", " 7:5", " 07:05:09"])),
    st.text(alphabet="0123456789-/: T.", max_size=22),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=60))
def test_payment_time_matches_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.p for r in df.select(parse_payment_time("t").alias("p")).collect()]
    assert got == [payment_time(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-693_593, max_value=2_958_465.99, allow_nan=False), min_size=1, max_size=60))
def test_serial_dates_match_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r.t for r in df.select(serial_to_timestamp("s").alias("t")).collect()]
    assert got == [serial(v) for v in values]
