"""Export ingest against a plain-Python statement of the rules: the delivered files and
made-up edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests import reference_ingest as ref
from tests.conftest import assert_same_rows
from tidyledger import jobs
from tidyledger.plans.schema import EXPORT_FIELDS, EXPORT_FILE_SCHEMA
from tidyledger.sources import exports


def _files(tables_dir: str) -> list[tuple[str, bytes]]:
    t = pq.read_table(f"{tables_dir}/export_files.parquet", columns=["path", "payload"]).to_pylist()
    return [(r["path"], r["payload"]) for r in t]


def _record(**over):
    """A made-up export record; keys are the export's field names."""
    base = {key: None for key, _, _, _ in EXPORT_FIELDS}
    base.update({"Mã BN": 1, "Họ và tên": "Test Patient", "Số biên lai": 100, "Ngày vào": 44927.5,
                 "Mã DV": "KB001", "Số tiền": 100.0})
    base.update(over)
    return base


def _utf16(text: str, bom: bool = True) -> bytes:
    return (b"\xff\xfe" if bom else b"") + text.encode("utf-16-le")


# Made-up export documents covering each envelope and value rule.
EDGE_DOCS = {
    "plain.json": _utf16(json.dumps([_record(), _record(**{"Mã BN": 2})], ensure_ascii=False)),
    "no_bom.json": _utf16(json.dumps([_record()], ensure_ascii=False), bom=False),
    "bracketless.json": _utf16(" \r\n" + json.dumps(_record(), ensure_ascii=False) + ",\t"
                               + json.dumps(_record(**{"Mã BN": 3}), ensure_ascii=False) + "\n"),
    "empty.json": _utf16("[]"),
    "blank.json": _utf16("  \r\n"),
    "one_bracket.json": _utf16(json.dumps([_record()], ensure_ascii=False)[:-1]),
    "trailing.json": _utf16(json.dumps([_record()], ensure_ascii=False) + "[]"),
    "no_comma.json": _utf16("[" + json.dumps(_record()) + " " + json.dumps(_record()) + "]"),
    "quoted_int.json": _utf16(json.dumps([_record(**{"Năm sinh": "1980", "Mã BN": "7"})], ensure_ascii=False)),
    "text_in_int.json": _utf16(json.dumps([_record(**{"Năm sinh": "abc"})], ensure_ascii=False)),
    "float_in_int.json": _utf16(json.dumps([_record(**{"Năm sinh": 1980.5})], ensure_ascii=False)),
    "quoted_double.json": _utf16(json.dumps([_record(**{"Số tiền": "100.5"})], ensure_ascii=False)),
    "int_overflow.json": _utf16(json.dumps([_record(**{"Năm sinh": 2**40})], ensure_ascii=False)),
    "escaped_slash.json": _utf16(json.dumps([_record(**{"Miễn/giảm": 5.0})], ensure_ascii=False).replace("/", "\\/")),
    "wrong_case_key.json": _utf16(json.dumps([{**_record(), "mã dv": "X"}], ensure_ascii=False)),
    "long_code.json": _utf16(json.dumps([_record(**{"Mã DV": "C" * 60, "Địa chỉ": "đ" * 300})], ensure_ascii=False)),
    "not_objects.json": _utf16("[1, 2]"),
    "null_element.json": _utf16("[null]"),
    "single_quotes.json": _utf16("[{'Mã BN': 1}]"),
}


@pytest.fixture(scope="module")
def edge_files(spark):
    rows = [(p, dt.datetime(2025, 1, 1, 0, i), b) for i, (p, b) in enumerate(EDGE_DOCS.items())]
    return spark.createDataFrame(rows, EXPORT_FILE_SCHEMA)


def test_ingest_matches_reference_on_delivered_files(spark, sf001):
    expected, _ = ref.ingest(_files(sf001))
    assert_same_rows([tuple(r) for r in jobs.ingest_exports(spark, sf001).collect()], expected, "ingest")


def test_audit_matches_reference_on_delivered_files(spark, sf001):
    _, status = ref.ingest(_files(sf001))
    got = {r.path: r for r in jobs.export_file_audit(spark, sf001).collect()}
    assert set(got) == set(status)
    for path, s in status.items():
        r = got[path]
        assert (r.has_bom, r.envelope, r.accepted, r.records) == (s["has_bom"], s["envelope"], s["accepted"],
                                                                  s["records"]), path


def test_repair_envelope_matches_reference(spark, sf001):
    _, status = ref.ingest(_files(sf001))
    got = {r.path: (r.envelope, r.text) for r in jobs.repair_envelope(spark, sf001).collect()}
    assert got == {p: (s["envelope"], s["text"]) for p, s in status.items()}


def test_unknown_keys_match_reference(spark, sf001):
    assert_same_rows([tuple(r) for r in jobs.export_unknown_keys(spark, sf001).collect()],
                     ref.unknown_keys(_files(sf001)), "unknown keys")


def test_edge_documents(spark, edge_files):
    lines, status = exports.ingest_exports(edge_files)
    expected, exp_status = ref.ingest(list(EDGE_DOCS.items()))
    assert_same_rows([tuple(r) for r in lines.collect()], expected, "edge lines")
    got = {r.path: (r.envelope, r.accepted, r.records) for r in status.collect()}
    assert got == {p: (s["envelope"], s["accepted"], s["records"]) for p, s in exp_status.items()}
    accepted = {p for p, (_, ok, _) in got.items() if ok}
    assert accepted == {"plain.json", "no_bom.json", "bracketless.json", "empty.json", "blank.json",
                        "quoted_int.json", "escaped_slash.json", "wrong_case_key.json", "long_code.json"}


def test_edge_values(spark, edge_files):
    lines, _ = exports.ingest_exports(edge_files)
    by_path = {r.path: r for r in lines.collect()}
    assert by_path["quoted_int.json"].birth_year == 1980 and by_path["quoted_int.json"].patient_id == 7
    assert by_path["escaped_slash.json"].waiver == 5.0
    assert by_path["wrong_case_key.json"].service_code == "KB001"
    assert len(by_path["long_code.json"].service_code) == 50 and len(by_path["long_code.json"].address) == 255
    assert by_path["plain.json"].admitted_at == dt.datetime(2023, 1, 1, 12, 0)


def test_shred_ordinals(spark, edge_files):
    docs = exports.repair_envelope(exports.decode_exports(edge_files))
    rows = exports.shred_json(docs).filter("path = 'bracketless.json'").orderBy("ordinal").collect()
    assert [(r.ordinal, r.patient_id) for r in rows] == [(0, 1), (1, 3)]


def test_read_exports_keeps_text(spark, sf001):
    got = {r.path: r.text for r in jobs.read_exports(spark, sf001).collect()}
    assert got == {p: ref.decode(b) for p, b in _files(sf001)}


def test_rejected_exports_point_at_resends(spark, sf001):
    _, status = ref.ingest(_files(sf001))
    rows = {r.path: r for r in jobs.rejected_exports(spark, sf001).collect()}
    assert set(rows) == {p for p, s in status.items() if not s["accepted"]}
    for path, r in rows.items():
        resent = path.replace(".json", "_resent.json")
        assert r.corrected_by == (resent if status.get(resent, {}).get("accepted") else None)
        assert r.reason


def _staged_triples(tables_dir: str) -> set:
    t = pq.read_table(f"{tables_dir}/charge_lines.parquet", columns=["receipt_no", "cashier", "paid_at_text"])
    return {(r["receipt_no"], None if r["cashier"] is None else r["cashier"][:255],
             None if r["paid_at_text"] is None else r["paid_at_text"][:255]) for r in t.to_pylist()}


def test_except_existing_matches_brute_force(spark, sf001):
    lines, _ = ref.ingest(_files(sf001))
    cols = [c for _, c, _, _ in EXPORT_FIELDS]
    left = {(r[1 + cols.index("receipt_no")], r[1 + cols.index("cashier")], r[1 + cols.index("paid_at_text")])
            for r in lines}
    expected = left - _staged_triples(sf001)
    got = [tuple(r) for r in jobs.except_existing(spark, sf001).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_scope_to_batch_matches_brute_force(spark, sf001):
    lines, _ = ref.ingest(_files(sf001))
    cols = [c for _, c, _, _ in EXPORT_FIELDS]
    pairs = {(r[1 + cols.index("patient_id")], r[1 + cols.index("receipt_no")]) for r in lines}
    pairs = {p for p in pairs if None not in p}
    visits = {r.visit_id: (r.patient_id, r.receipt_no) for r in jobs.load_visits(spark, sf001).collect()}
    details = [tuple(r) for r in jobs.load_service_details(spark, sf001).collect()]
    expected = [d for d in details if visits[d[1]] in pairs]
    got = [tuple(r) for r in jobs.scope_to_batch(spark, sf001).collect()]
    assert_same_rows(got, expected, "scope_to_batch")
    assert expected


def test_shred_json_matches_reference(spark, sf001):
    expected = []
    for path, payload in _files(sf001):
        _, text = ref.envelope(ref.decode(payload))
        for i, row in enumerate(ref.parse(text) or []):
            expected.append((path, i, *row))
    assert_same_rows([tuple(r) for r in jobs.shred_json(spark, sf001).collect()], expected, "shred_json")


def test_unknown_keys_on_edge_documents(spark, edge_files):
    docs = exports.repair_envelope(exports.decode_exports(edge_files))
    got = [tuple(r) for r in exports.unknown_keys(docs).collect()]
    assert_same_rows(got, ref.unknown_keys(list(EDGE_DOCS.items())), "edge unknown keys")
    assert ("wrong_case_key.json", "mã dv", 1) in got
