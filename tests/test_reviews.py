"""Reviews across receipts and patients, worked by hand or counted in plain Python on made-up lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidyledger.plans import billing, people
from tidyledger.plans.schema import STAGED_COLUMNS, struct


def staged(spark, rows: list[dict]):
    names = [c for c, _ in STAGED_COLUMNS]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], struct(STAGED_COLUMNS))


def test_prices_against_their_neighbours(spark, monkeypatch):
    # A price of 100 becomes 120 for good; one line of each time is charged otherwise, and one is refunded.
    monkeypatch.setattr(billing, "STRETCH", 7)
    prices = [100] * 15 + [90] + [100] * 15 + [120] * 15 + [100] + [120] * 15
    rows = [{"receipt_no": i, "service_code": "A", "quantity": 2.0 * (-1) ** (i == 3), "amount": 2.0 * p * (-1) ** (i == 3),
             "paid_at_text": f"2024-01-01 10:{i:02d}:00"} for i, p in enumerate(prices[:60])]
    rows += [rows[15], rows[0] | {"service_code": "B", "amount": 5.0}, rows[0] | {"quantity": 0.0}]
    found = sorted((r.receipt_no, r.unit_price, r.usual_price) for r in billing.price_deviations(staged(spark, rows)).collect())
    assert found == [(15, 90, 100), (46, 100, 120)]


def test_frequent_sets(spark):
    baskets = [set("abc")] * 3 + [set("ab")] * 2 + [set("cd"), set("d"), set("abcd"), {"e"}, {"f"}]
    rows = [{"receipt_no": i, "service_code": c} for i, basket in enumerate(baskets) for c in [*basket, *basket]]
    found = {tuple(r.services): (r.receipts, pytest.approx(r.lift)) for r in
             billing.services_billed_together(staged(spark, [*rows, {"receipt_no": 99}]), least_percent=20).collect()}
    held = Counter(s for b in baskets for n in range(1, 5) for s in combinations(sorted(b), n))
    expected = {}
    for s, n in held.items():
        if len(s) > 1 and n >= 2:
            chance = 1.0
            for c in s:
                chance *= held[c,] / 10
            expected[s] = (n, n / 10 / chance)
    assert found == expected and len(expected) == 5


def test_occupancy_of_a_day(spark):
    def stay(patient, start, end):
        return {"patient_id": patient, "department": "X", "admitted_at": dt.datetime.fromisoformat(start),
                "discharged_at": dt.datetime.fromisoformat(end)}
    rows = [stay(1, "2024-01-01 12:00", "2024-01-02 12:00"), stay(1, "2024-01-01 18:00", "2024-01-03 00:00"),
            stay(2, "2024-01-02 06:00", "2024-01-02 12:00"), stay(3, "2024-01-02 12:00", "2024-01-02 18:00"),
            stay(4, "1899-12-30 00:00", "2024-01-02 18:00"), stay(5, "2024-01-02 18:00", "2024-01-02 18:00")]
    found = sorted(tuple(r) for r in billing.bed_occupancy(staged(spark, [*rows, rows[0]])).collect())
    assert found == [("X", dt.date(2024, 1, 1), 1, 0.5, 1, dt.datetime(2024, 1, 1, 12)),
                     ("X", dt.date(2024, 1, 2), 3, 1.5, 2, dt.datetime(2024, 1, 2, 6))]


def test_research_copy_hides_everyone_among_five(spark):
    kinds = [(1990, "F", 1)] * 5 + [(1991, "F", 1)] * 3 + [(1992, "F", 1)] * 2 + [(1993, "F", 2)] * 4 + [(1994, "F", 3)] * 1
    kinds += [(None, None, 1)] * 2 + [(1980, "M", 1)] * 3
    rows = [{"patient_id": i, "birth_year": y, "sex": s, "facility_code": f, "amount": float(i), "paid_at_text": "2024-03-09"}
            for i, (y, s, f) in enumerate(kinds)]
    lines = staged(spark, [*rows, rows[0], {"amount": 1.0}])
    copy = people.research_copy(lines, secret="made up for the test").collect()
    shown = {r.amount: (r.born_from, r.born_to, r.sex, r.facility_code) for r in copy}
    assert len(copy) == len(rows) + 1 and copy[0].paid_month == dt.date(2024, 3, 1)
    assert [shown[float(i)] for i in range(20)] == (
        [(1990, 1990, "F", 1)] * 5 + [(1990, 1999, "F", 1)] * 5 + [(1990, 1999, "F", None)] * 5 + [(None, None, None, None)] * 5)
    assert len({r.pseudonym for r in copy}) == 20
    again = people.research_copy(lines.filter("patient_id <> 19"), secret="made up for the test")
    assert {r.pseudonym for r in again.collect()} < {r.pseudonym for r in copy}
    assert again.filter(F.isnull("born_from")).count() == 0  # four patients left at the end are left out
    assert people.research_copy(lines.limit(0)).collect() == []
