"""Column expressions: serial dates, payment times, text cutting and name equality."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from tidyledger.functions import cut_text, name_key, parse_payment_time, serial_to_timestamp

SERIALS = [
    (0.0, dt.datetime(1899, 12, 30)),
    (2.5, dt.datetime(1900, 1, 1, 12)),
    (60.0, dt.datetime(1900, 2, 28)),
    (44927.5, dt.datetime(2023, 1, 1, 12)),
    (44927.3333333333, dt.datetime(2023, 1, 1, 8)),
    (44927.999999999, dt.datetime(2023, 1, 2)),
    (44927.00000006, dt.datetime(2023, 1, 1, 0, 0, 0, 7000)),
    (-1.25, dt.datetime(1899, 12, 28, 18)),
    (None, None),
]

PAYMENT_TEXTS = [
    ("2023-01-02 03:04:05", dt.datetime(2023, 1, 2, 3, 4, 5)),
    ("2023-01-02", dt.datetime(2023, 1, 2)),
    ("2023-01-02T03:04:05.999", dt.datetime(2023, 1, 2, 3, 4, 6)),
    ("2023-01-02T03:04:05.5", dt.datetime(2023, 1, 2, 3, 4, 5, 500000)),
    ("2023-01-02T03:04:05.001", dt.datetime(2023, 1, 2, 3, 4, 5)),
    ("2023-01-02 03:04:05.002", dt.datetime(2023, 1, 2, 3, 4, 5, 3000)),
    ("1/2/2023", dt.datetime(2023, 1, 2)),
    ("01/02/2023 3:04", dt.datetime(2023, 1, 2, 3, 4)),
    ("12/31/2024 23:59:59", dt.datetime(2024, 12, 31, 23, 59, 59)),
    ("2023-03-12 02:30:00", dt.datetime(2023, 3, 12, 2, 30)),
    ("31/12/2024 25:61", None),
    ("2023-02-30", None),
    ("2023-01-02 24:00:00", None),
    ("2023-01-02 03:04:60", None),
    ("2023-01-02 3:04:05", None),
    ("2023-01-02T03:04", None),
    ("2023-01-02\n", None),
    (" 2023-01-02", None),
    ("", None),
    ("   ", None),
    ("not a date", None),
    (None, None),
]


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Ho_Chi_Minh"])
def session_zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_serial_dates(spark, session_zone):
    df = spark.createDataFrame([(s,) for s, _ in SERIALS], "s double")
    got = [r.t for r in df.select(serial_to_timestamp("s").alias("t")).collect()]
    assert got == [e for _, e in SERIALS]


def test_payment_times(spark, session_zone):
    df = spark.createDataFrame([(s,) for s, _ in PAYMENT_TEXTS], "s string")
    got = [r.t for r in df.select(parse_payment_time("s").alias("t")).collect()]
    assert got == [e for _, e in PAYMENT_TEXTS]


def test_cut_text_counts_code_points(spark):
    decomposed = unicodedata.normalize("NFD", "Lê")
    df = spark.createDataFrame([("đ" * 300,), (decomposed,), (None,)], "s string")
    got = [r.c for r in df.select(cut_text("s", 255).alias("c")).collect()]
    assert got[0] == "đ" * 255 and got[1] == decomposed and got[2] is None
    assert [r.c for r in df.select(cut_text("s", 2).alias("c")).collect()][1] == decomposed[:2]


def test_name_equality(spark):
    names = ["Lê", "LÊ ", unicodedata.normalize("NFD", "Lê"), "lê  ", "Le", " Lê"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    groups = df.groupBy(name_key("n").alias("k")).agg(F.collect_set("n").alias("names")).collect()
    sizes = sorted(len(g.names) for g in groups)
    assert sizes == [1, 1, 4]
    lone = sorted(g.names[0] for g in groups if len(g.names) == 1)
    assert lone == [" Lê", "Le"]


def test_day_first_option(spark):
    df = spark.createDataFrame([("01/02/2023",), ("13/02/2023 8:05",), ("02/13/2023",)], "s string")
    got = [r.t for r in df.select(parse_payment_time("s", day_first=True).alias("t")).collect()]
    assert got == [dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 13, 8, 5), None]


def test_sql_functions_match_columns(spark, session_zone):
    from tidyledger.functions import register_sql_functions
    register_sql_functions(spark)
    df = spark.createDataFrame([(s, t) for (s, _), (t, _) in zip(SERIALS * 3, PAYMENT_TEXTS)], "s double, t string")
    df.createOrReplaceTempView("conversions")
    got = spark.sql("SELECT serial_to_timestamp(s) AS a, parse_payment_time(t) AS b FROM conversions").collect()
    want = df.select(serial_to_timestamp("s").alias("a"), parse_payment_time("t").alias("b")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_dedupe_text_and_check_unique(spark):
    from tidyledger.operators.quality import check_unique
    from tidyledger.operators.relational import dedupe_text
    # Made-up spellings of two names, one with a decomposed accent.
    names = ["Lê", "LÊ ", unicodedata.normalize("NFD", "Lê"), "Le", "Le", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    kept = {r.n: r.kept for r in dedupe_text(df, "n").collect()}
    smallest = min(["Lê", "LÊ ", unicodedata.normalize("NFD", "Lê")])
    assert kept == {"Lê": smallest, "LÊ ": smallest, unicodedata.normalize("NFD", "Lê"): smallest, "Le": "Le"}
    assert [tuple(r) for r in check_unique(df, "n").collect()] == [(smallest, 3)]


def test_unrepresentable_input_gives_null_not_failure(spark, session_zone):
    from tidyledger.functions import register_sql_functions
    serials = spark.createDataFrame([(1e300,), (-1e12,), (float("nan"),), (float("inf"),), (2_958_465.5,),
                                     (-693_593.0,), (2_958_466.0,), (106_777_559.9,), (-106_726_421.9,)], "s double")
    got = [r.t for r in serials.select(serial_to_timestamp("s").cast("string").alias("t")).collect()]
    assert got[:7] == [None, None, None, None, "9999-12-31 12:00:00", "0001-01-01 00:00:00", "+10000-01-01 00:00:00"]
    assert got[7].startswith("+294247-") and got[8].startswith("-290308-")
    # Made-up junk payment texts that split into non-numeric parts.
    texts = spark.createDataFrame([("a:b:c:d:e:f:g",), ("1/2/3 x:y",), ("9999999999/1/2023",)], "t string")
    assert [r.p for r in texts.select(parse_payment_time("t").alias("p")).collect()] == [None, None, None]
    register_sql_functions(spark)
    serials.createOrReplaceTempView("junk_serials")
    assert [r.t for r in spark.sql("SELECT string(serial_to_timestamp(s)) AS t FROM junk_serials").collect()] == got
