"""Jobs without reference SQL: estimates against exact counts, previews against the staged lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidyledger import jobs


def test_approx_profile_within_three_percent(spark, sf001):
    landed = jobs.landed_lines(spark, sf001)
    got = {r.column_name: r.approx_distinct for r in jobs.approx_profile(spark, sf001).collect()}
    assert set(got) == {"patient_id", "receipt_no", "service_code", "full_name", "cashier", "ordering_doctor",
                        "performing_doctor", "receptionist"}
    exact = landed.agg(*[F.count_distinct(c).alias(c) for c in got]).first().asDict()
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.03 * exact[c], (c, est, exact[c])


def test_approx_patients_by_facility_within_three_percent(spark, sf001):
    landed = jobs.landed_lines(spark, sf001)
    exact = {(r.facility_code): (r.lines, r.patients) for r in landed.groupBy("facility_code").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("patient_id").alias("patients")).collect()}
    got = {r.facility_code: (r.lines, r.approx_patients) for r in jobs.approx_patients_by_facility(spark, sf001).collect()}
    assert set(got) == set(exact) and None in got
    for k, (lines, est) in got.items():
        assert lines == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.03 * exact[k][1], (k, est, exact[k][1])


def test_preview_rows_come_from_staged_lines(spark, sf001):
    cols = ["source_file", "exported_at", "patient_id", "receipt_no", "service_code", "amount"]
    rows = Counter(tuple(r) for r in jobs.preview(spark, sf001).collect())
    staged = Counter(tuple(r) for r in jobs.staged_lines(spark, sf001).select(*cols).collect())
    assert sum(rows.values()) == 10
    assert all(staged[r] >= n for r, n in rows.items())
