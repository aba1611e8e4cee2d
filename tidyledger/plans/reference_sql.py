"""Reference SQL (DuckDB dialect) stating what the billing jobs return, used to test them.

Each constant is one query over views named after the input tables (``charge_lines``,
``export_files``, ``staff_registry``, ``service_catalog``, ``patient_registry``). The SQL is
written independently of the Spark code, straight from the rules in the job docstrings, so a
disagreement points at a bug on one side.
"""

from __future__ import annotations

from tidyledger.plans.schema import EXPORT_FIELDS, PATIENTS, SERVICES


def _serial(x: str) -> str:
    """Serial date to timestamp: truncated days and milliseconds, milliseconds rounded to ticks."""
    ms = f"trunc(({x} - trunc({x})) * 1000 * 60 * 60 * 24)::BIGINT"
    ms2 = f"floor((10 * floor((3 * {ms} + 5) / 10) + 1) / 3)::BIGINT"
    ts = f"TIMESTAMP '1899-12-30' + to_milliseconds(trunc({x})::BIGINT * 86400000 + {ms2})"
    return f"(CASE WHEN {x} > -106726422 AND {x} < 106777560 THEN {ts} END)"


def _paid(t: str) -> str:
    """Payment text to timestamp by the accepted forms; NULL when it fits none."""
    iso = r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,3}))?)?"
    us = r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"

    def g(p: str, i: int) -> str:
        return f"coalesce(nullif(regexp_extract({t}, '^{p}$', {i}), '')::INT, 0)"

    frac = f"coalesce(nullif(rpad(regexp_extract({t}, '^{iso}$', 7), 3, '0'), '')::INT, 0)"
    ticks = f"floor((10 * floor((3 * {frac} + 5) / 10) + 1) / 3)::BIGINT"
    iso_ts = (f"(try(make_timestamp({g(iso, 1)}, {g(iso, 2)}, {g(iso, 3)}, {g(iso, 4)}, {g(iso, 5)}, {g(iso, 6)}))"
              f" + to_milliseconds({ticks}))")
    us_ts = f"try(make_timestamp({g(us, 3)}, {g(us, 1)}, {g(us, 2)}, {g(us, 4)}, {g(us, 5)}, {g(us, 6)}))"
    iso_ok = f"(regexp_full_match({t}, '{iso}') AND {g(iso, 4)} <= 23 AND {g(iso, 5)} <= 59 AND {g(iso, 6)} <= 59)"
    us_ok = f"(regexp_full_match({t}, '{us}') AND {g(us, 4)} <= 23 AND {g(us, 5)} <= 59 AND {g(us, 6)} <= 59)"
    return f"(CASE WHEN {iso_ok} THEN {iso_ts} WHEN {us_ok} THEN {us_ts} END)"


def _key(x: str) -> str:
    """Name equality: NFC form, case and trailing spaces ignored."""
    return f"lower(rtrim(nfc_normalize({x}), ' '))"


def _staged_columns() -> str:
    cols = ["source_file", "exported_at"]
    for _, c, typ, n in EXPORT_FIELDS:
        if c in ("admitted_at", "discharged_at"):
            cols.append(f"{_serial(c)} AS {c}")
        elif typ == "string":
            cols.append(f"substring({c}, 1, {n}) AS {c}")
        else:
            cols.append(c)
    return ",\n  ".join(cols)


STAGED = f"staged AS (SELECT\n  {_staged_columns()}\nFROM charge_lines)"

def _staff_ctes(staged: str) -> str:
    return f"""{staged},
spellings AS (
  SELECT DISTINCT name FROM (
    SELECT cashier AS name FROM staged UNION ALL SELECT ordering_doctor FROM staged
    UNION ALL SELECT performing_doctor FROM staged UNION ALL SELECT receptionist FROM staged)
  WHERE name IS NOT NULL),
new_groups AS (
  SELECT {_key('name')} AS k, min(name) AS staff_name FROM spellings
  WHERE {_key('name')} NOT IN (SELECT {_key('staff_name')} FROM staff_registry)
  GROUP BY 1),
new_staff AS (
  SELECT (SELECT coalesce(max(staff_id), 0) FROM staff_registry) + row_number() OVER (ORDER BY staff_name) AS staff_id,
         staff_name FROM new_groups),
all_staff AS (
  SELECT staff_id, staff_name, true AS stored FROM staff_registry
  UNION ALL SELECT staff_id, staff_name, false FROM new_staff),
spell_map AS (
  SELECT s.name AS spelling, a.staff_id, a.stored FROM spellings s
  JOIN all_staff a ON {_key('s.name')} = {_key('a.staff_name')})"""


def _load_ctes(staged: str) -> str:
    return f"""{_staff_ctes(staged)},
new_services AS (
  SELECT DISTINCT service_code, service_name, unit, fee_type, fee_group, base_price, purchase_price, sale_price
  FROM staged WHERE service_code IS NOT NULL
  EXCEPT SELECT service_code, service_name, unit, fee_type, fee_group, base_price, purchase_price, sale_price
  FROM service_catalog),
new_patients AS (
  SELECT DISTINCT patient_id, full_name, birth_year, sex, address, phone, card_no, facility_code
  FROM staged WHERE patient_id IS NOT NULL
    AND patient_id NOT IN (SELECT patient_id FROM patient_registry)),
new_receipts AS (
  SELECT DISTINCT t.receipt_no, {_paid('t.paid_at_text')} AS paid_at, m.staff_id AS cashier_id,
         t.admitted_at, t.discharged_at
  FROM staged t JOIN spell_map m ON t.cashier = m.spelling WHERE t.receipt_no IS NOT NULL),
visit_rows AS (
  SELECT DISTINCT t.patient_id, t.receipt_no, o.staff_id AS ordering_doctor_id, p.staff_id AS performing_doctor_id,
         r.staff_id AS receptionist_id, t.department, t.payer_class
  FROM staged t JOIN spell_map o ON t.ordering_doctor = o.spelling
  LEFT JOIN spell_map p ON t.performing_doctor = p.spelling
  JOIN spell_map r ON t.receptionist = r.spelling
  WHERE t.patient_id IS NOT NULL AND t.receipt_no IS NOT NULL),
new_visits AS (
  SELECT row_number() OVER (ORDER BY patient_id NULLS FIRST, receipt_no NULLS FIRST, ordering_doctor_id NULLS FIRST,
         performing_doctor_id NULLS FIRST, receptionist_id NULLS FIRST, department NULLS FIRST,
         payer_class NULLS FIRST) AS visit_id, * FROM visit_rows),
diagnosis_rows AS (
  SELECT DISTINCT v.visit_id, t.diagnosis, t.icd_code, t.secondary_diagnosis, t.secondary_icd_code, t.disposition
  FROM staged t JOIN new_visits v ON t.patient_id = v.patient_id AND t.receipt_no = v.receipt_no),
new_diagnoses AS (
  SELECT row_number() OVER (ORDER BY visit_id NULLS FIRST, diagnosis NULLS FIRST, icd_code NULLS FIRST,
         secondary_diagnosis NULLS FIRST, secondary_icd_code NULLS FIRST, disposition NULLS FIRST) AS diagnosis_id, *
  FROM diagnosis_rows),
detail_rows AS (
  SELECT DISTINCT v.visit_id, t.service_code, t.receipt_no, t.quantity, t.amount, t.collected,
         coalesce(t.waiver, 0) AS waiver
  FROM staged t JOIN new_visits v ON t.patient_id = v.patient_id AND t.receipt_no = v.receipt_no
  WHERE t.service_code IS NOT NULL),
new_details AS (
  SELECT row_number() OVER (ORDER BY visit_id NULLS FIRST, service_code NULLS FIRST, receipt_no NULLS FIRST,
         quantity NULLS FIRST, amount NULLS FIRST, collected NULLS FIRST, waiver NULLS FIRST) AS detail_id, *
  FROM detail_rows),
t_patients AS (SELECT * FROM patient_registry UNION ALL SELECT * FROM new_patients),
t_staff AS (SELECT staff_id, staff_name FROM all_staff),
t_services AS (SELECT * FROM service_catalog UNION ALL SELECT * FROM new_services),
t_receipts AS (SELECT * FROM new_receipts),
t_visits AS (SELECT * FROM new_visits),
t_diagnoses AS (SELECT * FROM new_diagnoses),
t_details AS (SELECT * FROM new_details)"""


STAFF_CTES = _staff_ctes(STAGED)
LOAD_CTES = _load_ctes(STAGED)

NEW_STAFF = f"WITH {STAFF_CTES}\nSELECT staff_id, staff_name FROM new_staff"
NEW_SERVICES = f"WITH {LOAD_CTES}\nSELECT * FROM new_services"
NEW_PATIENTS = f"WITH {LOAD_CTES}\nSELECT * FROM new_patients"
NEW_RECEIPTS = f"WITH {LOAD_CTES}\nSELECT * FROM new_receipts"
NEW_VISITS = f"WITH {LOAD_CTES}\nSELECT * FROM new_visits"
NEW_DIAGNOSES = f"WITH {LOAD_CTES}\nSELECT * FROM new_diagnoses"
NEW_SERVICE_DETAILS = f"WITH {LOAD_CTES}\nSELECT * FROM new_details"
VISITS_NUMBERED_AFTER_PARAMETER = (f"WITH {LOAD_CTES}\nSELECT visit_id + 1000000000000 AS visit_id, patient_id, receipt_no,"
                                   " ordering_doctor_id, performing_doctor_id, receptionist_id, department, payer_class"
                                   " FROM new_visits")

TABLE_ROW_COUNTS_AFTER_LOAD = f"""WITH {LOAD_CTES}
SELECT 'rows' AS report, 'patients' AS item, count(*) AS value FROM t_patients
UNION ALL SELECT 'rows', 'staff', count(*) FROM t_staff
UNION ALL SELECT 'rows', 'services', count(*) FROM t_services
UNION ALL SELECT 'rows', 'receipts', count(*) FROM t_receipts
UNION ALL SELECT 'rows', 'visits', count(*) FROM t_visits
UNION ALL SELECT 'rows', 'diagnoses', count(*) FROM t_diagnoses
UNION ALL SELECT 'rows', 'service_details', count(*) FROM t_details
UNION ALL SELECT 'non_null', 'total_rows', count(*) FROM staged
UNION ALL SELECT 'non_null', 'patient_id', count(patient_id) FROM staged
UNION ALL SELECT 'non_null', 'service_code', count(service_code) FROM staged
UNION ALL SELECT 'non_null', 'receipt_no', count(receipt_no) FROM staged
UNION ALL SELECT 'non_null', 'cashier', count(cashier) FROM staged
UNION ALL SELECT 'non_null', 'ordering_doctor', count(ordering_doctor) FROM staged
UNION ALL SELECT 'non_null', 'performing_doctor', count(performing_doctor) FROM staged
UNION ALL SELECT 'non_null', 'receptionist', count(receptionist) FROM staged"""

PRIMARY_KEY_VIOLATIONS = f"""WITH {LOAD_CTES}
SELECT * FROM (
  SELECT 'patients' AS table_name, patient_id::VARCHAR AS key_value, count(*) AS holders FROM t_patients GROUP BY 2
  UNION ALL SELECT 'staff', staff_id::VARCHAR, count(*) FROM t_staff GROUP BY 2
  UNION ALL SELECT 'services', service_code, count(*) FROM t_services GROUP BY 2
  UNION ALL SELECT 'receipts', receipt_no::VARCHAR, count(*) FROM t_receipts GROUP BY 2
  UNION ALL SELECT 'visits', visit_id::VARCHAR, count(*) FROM t_visits GROUP BY 2
  UNION ALL SELECT 'diagnoses', diagnosis_id::VARCHAR, count(*) FROM t_diagnoses GROUP BY 2
  UNION ALL SELECT 'service_details', detail_id::VARCHAR, count(*) FROM t_details GROUP BY 2)
WHERE key_value IS NULL OR holders > 1"""

REQUIRED_COLUMN_NULLS = f"""WITH {LOAD_CTES}
SELECT 'patients' AS table_name, 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS null_rows FROM t_patients
UNION ALL SELECT 'staff', 'staff_name', count(*) FILTER (WHERE staff_name IS NULL) FROM t_staff
UNION ALL SELECT 'services', 'service_name', count(*) FILTER (WHERE service_name IS NULL) FROM t_services
UNION ALL SELECT 'receipts', 'paid_at', count(*) FILTER (WHERE paid_at IS NULL) FROM t_receipts
UNION ALL SELECT 'receipts', 'cashier_id', count(*) FILTER (WHERE cashier_id IS NULL) FROM t_receipts
UNION ALL SELECT 'visits', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM t_visits
UNION ALL SELECT 'visits', 'receipt_no', count(*) FILTER (WHERE receipt_no IS NULL) FROM t_visits
UNION ALL SELECT 'diagnoses', 'visit_id', count(*) FILTER (WHERE visit_id IS NULL) FROM t_diagnoses
UNION ALL SELECT 'service_details', 'visit_id', count(*) FILTER (WHERE visit_id IS NULL) FROM t_details
UNION ALL SELECT 'service_details', 'service_code', count(*) FILTER (WHERE service_code IS NULL) FROM t_details
UNION ALL SELECT 'service_details', 'receipt_no', count(*) FILTER (WHERE receipt_no IS NULL) FROM t_details"""


def _orphans(child: str, table: str, col: str, parent_name: str, parent: str, key: str) -> str:
    return (f"SELECT '{child}.{col}' AS child, '{parent_name}' AS parent, count(*) AS orphans FROM {table} c "
            f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")


FOREIGN_KEY_ORPHANS = f"""WITH {LOAD_CTES}
{_orphans('receipts', 't_receipts', 'cashier_id', 'staff', 't_staff', 'staff_id')}
UNION ALL {_orphans('visits', 't_visits', 'patient_id', 'patients', 't_patients', 'patient_id')}
UNION ALL {_orphans('visits', 't_visits', 'receipt_no', 'receipts', 't_receipts', 'receipt_no')}
UNION ALL {_orphans('visits', 't_visits', 'ordering_doctor_id', 'staff', 't_staff', 'staff_id')}
UNION ALL {_orphans('visits', 't_visits', 'performing_doctor_id', 'staff', 't_staff', 'staff_id')}
UNION ALL {_orphans('visits', 't_visits', 'receptionist_id', 'staff', 't_staff', 'staff_id')}
UNION ALL {_orphans('diagnoses', 't_diagnoses', 'visit_id', 'visits', 't_visits', 'visit_id')}
UNION ALL {_orphans('service_details', 't_details', 'visit_id', 'visits', 't_visits', 'visit_id')}
UNION ALL {_orphans('service_details', 't_details', 'service_code', 'services', 't_services', 'service_code')}"""

ORPHAN_VISITS = f"""WITH {LOAD_CTES}
SELECT visit_id, receipt_no, patient_id FROM new_visits
WHERE receipt_no NOT IN (SELECT receipt_no FROM new_receipts)"""

INFLATED_RECEIPTS = f"""WITH {LOAD_CTES},
v AS (SELECT receipt_no, count(*) AS visits FROM new_visits GROUP BY 1 HAVING count(*) >= 2),
d AS (SELECT receipt_no, count(*) AS detail_rows, sum(amount) AS detail_amount FROM new_details GROUP BY 1),
l AS (SELECT receipt_no, sum(amount) AS line_amount FROM (
        SELECT DISTINCT receipt_no, patient_id, service_code, quantity, amount, collected, coalesce(waiver, 0) AS w
        FROM staged WHERE receipt_no IS NOT NULL AND service_code IS NOT NULL) GROUP BY 1)
SELECT v.receipt_no, v.visits, coalesce(d.detail_rows, 0) AS detail_rows,
       coalesce(d.detail_amount, 0)::DOUBLE AS detail_amount, coalesce(l.line_amount, 0)::DOUBLE AS line_amount
FROM v LEFT JOIN d USING (receipt_no) LEFT JOIN l USING (receipt_no)"""

RECEIPT_RECONCILIATION = f"""WITH {LOAD_CTES},
s AS (SELECT receipt_no,
        count(*) FILTER (WHERE service_code IS NOT NULL) AS staged_lines,
        coalesce(sum(amount) FILTER (WHERE service_code IS NOT NULL), 0)::DOUBLE AS staged_amount,
        coalesce(sum(collected) FILTER (WHERE service_code IS NOT NULL), 0)::DOUBLE AS staged_collected,
        coalesce(sum(coalesce(waiver, 0)) FILTER (WHERE service_code IS NOT NULL), 0)::DOUBLE AS staged_waiver
      FROM staged WHERE receipt_no IS NOT NULL GROUP BY 1),
d AS (SELECT receipt_no, count(*) AS detail_rows, sum(amount) AS detail_amount FROM new_details GROUP BY 1)
SELECT s.*, coalesce(d.detail_rows, 0) AS detail_rows, coalesce(d.detail_amount, 0)::DOUBLE AS detail_amount,
       abs(coalesce(d.detail_amount, 0) - s.staged_amount) <= 1e-6 * greatest(1, abs(s.staged_amount)) AS balanced
FROM s LEFT JOIN d USING (receipt_no)"""

ROLE_SPELLINGS = f"WITH {STAFF_CTES}\nSELECT name AS staff_name FROM spellings"
STAFF_SPELLING_KEYS = f"WITH {STAFF_CTES}\nSELECT spelling, staff_id, stored FROM spell_map"

NAME_GROUPS = f"""WITH {STAFF_CTES},
names AS (SELECT name, NULL::VARCHAR AS reg FROM spellings UNION ALL SELECT staff_name, staff_name FROM staff_registry)
SELECT coalesce(min(reg), min(name)) AS staff_name, count(DISTINCT name) AS spellings, min(reg) IS NOT NULL AS in_registry
FROM names GROUP BY {_key('name')}"""

NAIVE_NAME_COLLISIONS = f"""WITH {STAFF_CTES},
naive AS (SELECT staff_name AS name FROM staff_registry
          UNION SELECT name FROM spellings WHERE name NOT IN (SELECT staff_name FROM staff_registry))
SELECT min(name) AS staff_name, count(*) AS names FROM naive GROUP BY {_key('name')} HAVING count(*) >= 2"""

CASHIER_KEYS = f"""WITH {STAGED}
SELECT t.receipt_no, t.cashier, r.staff_id AS cashier_id FROM staged t
JOIN staff_registry r ON {_key('t.cashier')} = {_key('r.staff_name')}"""

PERFORMING_DOCTOR_KEYS = f"""WITH {STAGED}
SELECT t.receipt_no, t.service_code, t.performing_doctor, r.staff_id AS performing_doctor_id FROM staged t
LEFT JOIN staff_registry r ON {_key('t.performing_doctor')} = {_key('r.staff_name')}"""

ROLE_KEYS = f"""WITH {STAFF_CTES}
SELECT t.patient_id, t.receipt_no, o.staff_id AS ordering_doctor_id, p.staff_id AS performing_doctor_id,
       r.staff_id AS receptionist_id
FROM staged t JOIN spell_map o ON t.ordering_doctor = o.spelling
LEFT JOIN spell_map p ON t.performing_doctor = p.spelling
JOIN spell_map r ON t.receptionist = r.spelling"""

LINE_VISITS = f"""WITH {LOAD_CTES}
SELECT t.patient_id, t.receipt_no, t.service_code, v.visit_id FROM staged t
JOIN new_visits v ON t.patient_id = v.patient_id AND t.receipt_no = v.receipt_no
WHERE t.service_code IS NOT NULL"""

MERGED_PATIENTS = f"""WITH {LOAD_CTES}
SELECT *, 'stored' AS origin FROM patient_registry UNION ALL SELECT *, 'new' FROM new_patients"""

STAFF_AFTER_APPEND = f"WITH {STAFF_CTES}\nSELECT staff_id, staff_name FROM all_staff"

PATIENT_ROWS = f"""WITH {STAGED}
SELECT DISTINCT patient_id, full_name, birth_year, sex, address, phone, card_no, facility_code
FROM staged WHERE patient_id IS NOT NULL"""

UNSTORED_PATIENT_IDS = """SELECT DISTINCT patient_id FROM charge_lines
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient_registry)"""

SERIAL_DATE_CONVERSIONS = f"""SELECT serial, {_serial('serial')} AS converted FROM (
  SELECT admitted_at AS serial FROM charge_lines UNION SELECT discharged_at FROM charge_lines)
WHERE serial IS NOT NULL"""

PAYMENT_TIMES = f"""SELECT paid_at_text, {_paid('paid_at_text')} AS paid_at, {_paid('paid_at_text')} IS NOT NULL AS parsed
FROM (SELECT DISTINCT paid_at_text FROM charge_lines WHERE paid_at_text IS NOT NULL)"""

CUT_TEXT_FIELDS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {n} AS max_length, count(*) FILTER (WHERE length({c}) > {n}) AS values_cut, "
    f"max(length({c}))::INT AS longest FROM charge_lines"
    for _, c, typ, n in EXPORT_FIELDS if typ == "string"
)

_ALL_LANDED = "source_file, exported_at, " + ", ".join(c for _, c, _, _ in EXPORT_FIELDS)
REPEATED_ROWS_PER_FILE = f"""SELECT source_file, sum(n) AS total_rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT {_ALL_LANDED}, count(*) AS n FROM charge_lines GROUP BY ALL) GROUP BY source_file"""

LATE_LINES_PER_FILE = f"""SELECT source_file, count(*) AS lines, count(lag) AS dated,
  count(*) FILTER (WHERE lag >= 2) AS late, max(lag)::INT AS max_lag
FROM (SELECT source_file, (year(exported_at) * 12 + month(exported_at)) - (year(p) * 12 + month(p)) AS lag
      FROM (SELECT source_file, exported_at, {_paid('paid_at_text')} AS p FROM charge_lines))
GROUP BY source_file"""

SERIAL_DATE_ANOMALY_COUNTS = """SELECT 'no_admission' AS anomaly, count(*) FILTER (WHERE admitted_at IS NULL) AS lines FROM charge_lines
UNION ALL SELECT 'zero_admission', count(*) FILTER (WHERE admitted_at = 0) FROM charge_lines
UNION ALL SELECT 'no_discharge', count(*) FILTER (WHERE discharged_at IS NULL AND admitted_at IS NOT NULL) FROM charge_lines
UNION ALL SELECT 'discharge_before_admission', count(*) FILTER (WHERE discharged_at < admitted_at) FROM charge_lines
UNION ALL SELECT 'negative_serial', count(*) FILTER (WHERE admitted_at < 0 OR discharged_at < 0) FROM charge_lines"""

RECEIPT_HEADER_CONFLICTS = """SELECT receipt_no, count(DISTINCT (paid_at_text, cashier, admitted_at, discharged_at)) AS headers,
  count(*) AS lines, count(DISTINCT source_file) AS files
FROM charge_lines WHERE receipt_no IS NOT NULL GROUP BY receipt_no
HAVING count(DISTINCT (paid_at_text, cashier, admitted_at, discharged_at)) >= 2"""

DROPPED_VISIT_LINES = f"""WITH {STAGED},
r AS (SELECT * FROM (VALUES ('no_ordering_doctor'), ('no_receptionist'), ('neither'), ('kept')) t(reason)),
c AS (SELECT CASE WHEN ordering_doctor IS NULL AND receptionist IS NOT NULL THEN 'no_ordering_doctor'
                  WHEN ordering_doctor IS NOT NULL AND receptionist IS NULL THEN 'no_receptionist'
                  WHEN ordering_doctor IS NULL AND receptionist IS NULL THEN 'neither' ELSE 'kept' END AS reason,
             receipt_no
      FROM staged WHERE patient_id IS NOT NULL AND receipt_no IS NOT NULL)
SELECT r.reason, count(c.reason) AS lines, count(DISTINCT c.receipt_no) AS receipts
FROM r LEFT JOIN c USING (reason) GROUP BY r.reason"""

PATIENT_CONFLICTS = f"""WITH {STAGED},
p AS (SELECT DISTINCT patient_id, full_name, birth_year, sex, address, phone, card_no, facility_code
      FROM staged WHERE patient_id IS NOT NULL)
SELECT patient_id, 'new' AS kind, count(*) AS variants FROM p
WHERE patient_id NOT IN (SELECT patient_id FROM patient_registry) GROUP BY 1 HAVING count(*) >= 2
UNION ALL
SELECT p.patient_id, 'stored', count(*) FROM p JOIN patient_registry r USING (patient_id)
WHERE (p.full_name, p.birth_year, p.sex, p.address, p.phone, p.card_no, p.facility_code)
  IS DISTINCT FROM (r.full_name, r.birth_year, r.sex, r.address, r.phone, r.card_no, r.facility_code)
GROUP BY 1"""

SERVICE_CONFLICTS = f"""WITH {STAGED},
v AS (SELECT service_code, service_name, unit, fee_type, fee_group, base_price, purchase_price, sale_price,
             count(*) AS n FROM staged WHERE service_code IS NOT NULL GROUP BY ALL)
SELECT service_code, 'new' AS kind, count(*) AS variants, sum(n) AS lines FROM v
WHERE service_code NOT IN (SELECT service_code FROM service_catalog) GROUP BY 1 HAVING count(*) >= 2
UNION ALL
SELECT v.service_code, 'catalog', count(*), sum(v.n) FROM v JOIN service_catalog c USING (service_code)
WHERE (v.service_name, v.unit, v.fee_type, v.fee_group, v.base_price, v.purchase_price, v.sale_price)
  IS DISTINCT FROM (c.service_name, c.unit, c.fee_type, c.fee_group, c.base_price, c.purchase_price, c.sale_price)
GROUP BY 1"""

COLLAPSED_DUPLICATE_LINES = f"""WITH {STAGED},
g AS (SELECT receipt_no, patient_id, service_code, quantity, amount, collected, coalesce(waiver, 0) AS w, count(*) AS n
      FROM staged WHERE receipt_no IS NOT NULL AND service_code IS NOT NULL GROUP BY ALL)
SELECT receipt_no, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS collapsed,
       coalesce(sum((n - 1) * amount), 0)::DOUBLE AS collapsed_amount
FROM g GROUP BY receipt_no HAVING sum(n) - count(*) > 0"""

APPROX_PATIENT_COUNTS_EXACT = """SELECT facility_code, count(*) AS lines, count(DISTINCT patient_id)::DOUBLE AS approx_patients
FROM charge_lines GROUP BY facility_code"""

SOURCE_ROW_COUNTS = """SELECT 'charge_lines' AS table_name, count(*) AS row_count FROM charge_lines
UNION ALL SELECT 'export_files', count(*) FROM export_files
UNION ALL SELECT 'patient_registry', count(*) FROM patient_registry
UNION ALL SELECT 'service_catalog', count(*) FROM service_catalog
UNION ALL SELECT 'staff_registry', count(*) FROM staff_registry"""

LANDED_NON_NULL_PROFILE = """SELECT count(*) AS total_rows, count(patient_id) AS patient_id, count(service_code) AS service_code,
  count(receipt_no) AS receipt_no, count(cashier) AS cashier, count(ordering_doctor) AS ordering_doctor,
  count(performing_doctor) AS performing_doctor, count(receptionist) AS receptionist FROM charge_lines"""

STORED_PATIENTS = """SELECT patient_id, full_name, birth_year, sex, address, phone, card_no, facility_code FROM patient_registry"""

STAGED_LINES = f"WITH {STAGED}\nSELECT * FROM staged"


def _quarantine_ctes(staged: str) -> str:
    return f"""{staged},
pv AS (SELECT DISTINCT patient_id, full_name, birth_year, sex, address, phone, card_no, facility_code
       FROM staged WHERE patient_id IS NOT NULL),
pc AS (SELECT patient_id FROM pv WHERE patient_id NOT IN (SELECT patient_id FROM patient_registry)
       GROUP BY 1 HAVING count(*) >= 2),
sv AS (SELECT DISTINCT service_code, service_name, unit, fee_type, fee_group, base_price, purchase_price, sale_price
       FROM staged WHERE service_code IS NOT NULL),
sc AS (SELECT * FROM sv WHERE service_code IN (SELECT service_code FROM service_catalog)
       EXCEPT SELECT service_code, service_name, unit, fee_type, fee_group, base_price, purchase_price, sale_price
       FROM service_catalog
       UNION SELECT * FROM sv WHERE service_code NOT IN (SELECT service_code FROM service_catalog)
         AND service_code IN (SELECT service_code FROM sv GROUP BY 1 HAVING count(*) >= 2)),
rc AS (SELECT receipt_no FROM (SELECT DISTINCT receipt_no, paid_at_text, cashier, admitted_at, discharged_at
                               FROM staged WHERE receipt_no IS NOT NULL) GROUP BY 1 HAVING count(*) >= 2),
flags AS (SELECT *,
    receipt_no IS NOT NULL AND {_paid('paid_at_text')} IS NULL AS r_paid_at,
    receipt_no IS NOT NULL AND cashier IS NULL AS r_no_cashier,
    patient_id IS NOT NULL AND full_name IS NULL
      AND patient_id NOT IN (SELECT patient_id FROM patient_registry) AS r_no_name,
    coalesce(patient_id IN (SELECT patient_id FROM pc), false) AS r_patient_conflict,
    EXISTS (SELECT 1 FROM sc WHERE sc.service_code = t.service_code
      AND (sc.service_name, sc.unit, sc.fee_type, sc.fee_group, sc.base_price, sc.purchase_price, sc.sale_price)
        IS NOT DISTINCT FROM (t.service_name, t.unit, t.fee_type, t.fee_group, t.base_price, t.purchase_price,
                              t.sale_price)) AS r_service_conflict,
    coalesce(receipt_no IN (SELECT receipt_no FROM rc), false) AS r_receipt_conflict
  FROM staged t)"""


QUARANTINE_REASON_COUNTS = f"""WITH {_quarantine_ctes(STAGED)}
SELECT 'paid_at' AS reason, count(*) FILTER (WHERE r_paid_at) AS lines FROM flags
UNION ALL SELECT 'no_cashier', count(*) FILTER (WHERE r_no_cashier) FROM flags
UNION ALL SELECT 'no_name', count(*) FILTER (WHERE r_no_name) FROM flags
UNION ALL SELECT 'patient_conflict', count(*) FILTER (WHERE r_patient_conflict) FROM flags
UNION ALL SELECT 'service_conflict', count(*) FILTER (WHERE r_service_conflict) FROM flags
UNION ALL SELECT 'receipt_conflict', count(*) FILTER (WHERE r_receipt_conflict) FROM flags
UNION ALL SELECT 'clean', count(*) FILTER (WHERE NOT (r_paid_at OR r_no_cashier OR r_no_name OR r_patient_conflict
                                                      OR r_service_conflict OR r_receipt_conflict)) FROM flags"""


def _in(x: str, table: str, key: str) -> str:
    return f"coalesce({x} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL), false)"


def _orphan(x: str, table: str, key: str) -> str:
    return f"({x} IS NOT NULL AND NOT {_in(x, table, key)})"


def _violations(table: str, new: str, key: str, stored: str | None, required: list[str],
                refs: list[tuple[str, str, str]]) -> str:
    bad = [f"{key} IS NULL", f"count(*) OVER (PARTITION BY {key}) > 1"]
    if stored:
        bad.append(_in(key, stored, key))
    bad += [f"{c} IS NULL" for c in required]
    bad += [_orphan(c, parent, pk) for c, parent, pk in refs]
    return (f"SELECT '{table}' AS table_name, count(*) AS new_rows, count(*) FILTER (WHERE bad) AS violations "
            f"FROM (SELECT {' OR '.join(bad)} AS bad FROM {new})")


def _validated_report(staged: str) -> str:
    return f"""WITH {_load_ctes(staged)},
report AS (
  {_violations('patients', 'new_patients', 'patient_id', 'patient_registry', ['full_name'], [])}
  UNION ALL {_violations('staff', 'new_staff', 'staff_id', 'staff_registry', ['staff_name'], [])}
  UNION ALL {_violations('services', 'new_services', 'service_code', 'service_catalog', ['service_name'], [])}
  UNION ALL {_violations('receipts', 'new_receipts', 'receipt_no', None, ['paid_at', 'cashier_id'],
                         [('cashier_id', 't_staff', 'staff_id')])}
  UNION ALL {_violations('visits', 'new_visits', 'visit_id', None, ['patient_id', 'receipt_no'],
                         [('patient_id', 't_patients', 'patient_id'), ('receipt_no', 't_receipts', 'receipt_no'),
                          ('ordering_doctor_id', 't_staff', 'staff_id'), ('performing_doctor_id', 't_staff', 'staff_id'),
                          ('receptionist_id', 't_staff', 'staff_id')])}
  UNION ALL {_violations('diagnoses', 'new_diagnoses', 'diagnosis_id', None, ['visit_id'],
                         [('visit_id', 't_visits', 'visit_id')])}
  UNION ALL {_violations('service_details', 'new_details', 'detail_id', None,
                         ['visit_id', 'service_code', 'receipt_no'],
                         [('visit_id', 't_visits', 'visit_id'), ('service_code', 't_services', 'service_code')])})"""


VALIDATED_LOAD_REPORT = f"""{_validated_report(STAGED)}
SELECT table_name, new_rows, violations, (SELECT sum(violations) FROM report) = 0 AS written FROM report"""

_CLEAN_STAGED = f"""{_quarantine_ctes(STAGED.replace('staged AS', 'staged_all AS', 1)).replace('FROM staged', 'FROM staged_all')},
staged AS (SELECT * EXCLUDE (r_paid_at, r_no_cashier, r_no_name, r_patient_conflict, r_service_conflict,
                             r_receipt_conflict)
           FROM flags WHERE NOT (r_paid_at OR r_no_cashier OR r_no_name OR r_patient_conflict
                                 OR r_service_conflict OR r_receipt_conflict))"""

CLEAN_LOAD_REPORT = f"""{_validated_report(_CLEAN_STAGED)}
SELECT table_name, new_rows, violations FROM report"""

_TABLE_COUNTS_SELECT = """SELECT 'patients' AS table_name, count(*) AS row_count FROM t_patients
UNION ALL SELECT 'staff', count(*) FROM t_staff
UNION ALL SELECT 'services', count(*) FROM t_services
UNION ALL SELECT 'receipts', count(*) FROM t_receipts
UNION ALL SELECT 'visits', count(*) FROM t_visits
UNION ALL SELECT 'diagnoses', count(*) FROM t_diagnoses
UNION ALL SELECT 'service_details', count(*) FROM t_details"""

TABLE_ROW_COUNTS = f"WITH {LOAD_CTES}\n{_TABLE_COUNTS_SELECT}"

# Two loads split by receipt: only patients can differ from one load, because a new patient id
# stored by the first batch is skipped by the second, even when the second shows other attributes.
BATCHED_LOAD_COUNTS = f"""WITH {LOAD_CTES},
pa AS (SELECT DISTINCT patient_id, full_name, birth_year, sex, address, phone, card_no, facility_code
       FROM staged WHERE patient_id IS NOT NULL AND receipt_no % 2 = 0
         AND patient_id NOT IN (SELECT patient_id FROM patient_registry)),
pb AS (SELECT DISTINCT patient_id, full_name, birth_year, sex, address, phone, card_no, facility_code
       FROM staged WHERE patient_id IS NOT NULL AND (receipt_no IS NULL OR receipt_no % 2 <> 0)
         AND patient_id NOT IN (SELECT patient_id FROM patient_registry)
         AND patient_id NOT IN (SELECT patient_id FROM pa)),
one AS ({_TABLE_COUNTS_SELECT})
SELECT table_name,
       CASE WHEN table_name = 'patients'
            THEN (SELECT count(*) FROM patient_registry) + (SELECT count(*) FROM pa) + (SELECT count(*) FROM pb)
            ELSE row_count END AS two_batches,
       row_count AS one_batch
FROM one"""

BILLING_LINES = f"""WITH {LOAD_CTES},
pn AS (SELECT patient_id, coalesce(min(r.full_name), min(n.full_name)) AS full_name
       FROM (SELECT patient_id FROM patient_registry UNION SELECT patient_id FROM new_patients) ids
       LEFT JOIN patient_registry r USING (patient_id) LEFT JOIN new_patients n USING (patient_id) GROUP BY 1),
sn AS (SELECT service_code, coalesce(min(c.service_name), min(n.service_name)) AS service_name
       FROM (SELECT service_code FROM service_catalog UNION SELECT service_code FROM new_services) codes
       LEFT JOIN service_catalog c USING (service_code) LEFT JOIN new_services n USING (service_code) GROUP BY 1),
rc AS (SELECT receipt_no, min(paid_at) AS paid_at, min(cashier_id) AS cashier_id FROM new_receipts GROUP BY 1)
SELECT d.detail_id, d.visit_id, d.receipt_no, d.service_code, d.quantity, d.amount, d.collected, d.waiver,
       v.patient_id, v.department, v.payer_class, pn.full_name, sn.service_name, rc.paid_at,
       cs.staff_name AS cashier_name, od.staff_name AS ordering_doctor_name
FROM new_details d LEFT JOIN new_visits v USING (visit_id)
LEFT JOIN pn ON pn.patient_id = v.patient_id
LEFT JOIN sn ON sn.service_code = d.service_code
LEFT JOIN rc ON rc.receipt_no = d.receipt_no
LEFT JOIN t_staff cs ON cs.staff_id = rc.cashier_id
LEFT JOIN t_staff od ON od.staff_id = v.ordering_doctor_id"""

_PATIENT_FIELDS = ["full_name", "birth_year", "sex", "address", "phone", "card_no", "facility_code"]
_ROLES = ["cashier", "ordering_doctor", "performing_doctor", "receptionist"]
_HEADLESS = "t.receipt_no IS NOT NULL AND t.receipt_no NOT IN (SELECT receipt_no FROM new_receipts)"
_ALTERED = ({c: f"p.patient_id IS NOT NULL AND t.{c} IS DISTINCT FROM p.{c}" for c in _PATIENT_FIELDS}
            | {c: f"t.{c} IN (SELECT spelling FROM spell_map JOIN all_staff USING (staff_id) WHERE spelling <> staff_name)"
               for c in _ROLES}
            | {"paid_at_text": f"t.paid_at_text IS NOT NULL AND ({_HEADLESS} OR {_paid('t.paid_at_text')} IS NULL)",
               "admitted_at": f"t.admitted_at IS NOT NULL AND {_HEADLESS}",
               "discharged_at": f"t.discharged_at IS NOT NULL AND {_HEADLESS}", "waiver": "t.waiver IS NULL"})
ROUND_TRIP_DIFFERENCES = f"""WITH {LOAD_CTES},
s AS (SELECT t.patient_id, t.receipt_no, t.service_code, t.quantity, t.amount, t.collected, coalesce(t.waiver, 0) AS waiver,
             count(*) AS staged_lines, {', '.join(f"bool_or({rule}) AS a_{c}" for c, rule in _ALTERED.items())}
      FROM staged t LEFT JOIN patient_registry p ON t.patient_id = p.patient_id GROUP BY 1, 2, 3, 4, 5, 6, 7),
l AS (SELECT v.patient_id, d.receipt_no, d.service_code, d.quantity, d.amount, d.collected, d.waiver,
             count(*) AS loaded_lines
      FROM new_details d JOIN new_visits v USING (visit_id) GROUP BY ALL),
j AS (SELECT s.*, coalesce(l.loaded_lines, 0) AS loaded_lines FROM s LEFT JOIN l
      ON s.patient_id IS NOT DISTINCT FROM l.patient_id AND s.receipt_no IS NOT DISTINCT FROM l.receipt_no
     AND s.service_code IS NOT DISTINCT FROM l.service_code AND s.quantity IS NOT DISTINCT FROM l.quantity
     AND s.amount IS NOT DISTINCT FROM l.amount AND s.collected IS NOT DISTINCT FROM l.collected
     AND s.waiver IS NOT DISTINCT FROM l.waiver),
k AS (SELECT *, concat_ws(',', {', '.join(f"CASE WHEN loaded_lines > 0 AND a_{c} THEN '{c}' END" for c in _ALTERED)}) AS altered
      FROM j)
SELECT * FROM (SELECT patient_id, receipt_no, service_code, quantity, amount, collected, waiver, staged_lines, loaded_lines,
       concat_ws(',', CASE WHEN loaded_lines = 0 THEN 'lost' END,
                 CASE WHEN loaded_lines > 0 AND staged_lines > 1 THEN 'collapsed' END,
                 CASE WHEN loaded_lines > 1 THEN 'duplicated' END,
                 CASE WHEN loaded_lines > 0 AND service_code IN
                   (SELECT service_code FROM t_services GROUP BY 1 HAVING count(*) > 1) THEN 'several_services' END,
                 CASE WHEN loaded_lines > 0 AND receipt_no IN
                   (SELECT receipt_no FROM new_receipts GROUP BY 1 HAVING count(*) > 1) THEN 'several_receipts' END,
                 CASE WHEN altered <> '' THEN 'altered' END) AS changes, altered
FROM k) WHERE changes <> ''"""

DEPARTMENT_REVENUE = f"""WITH {STAGED}
SELECT department, date_trunc('month', {_paid('paid_at_text')})::DATE AS month, count(*) AS lines,
       coalesce(sum(amount), 0)::DOUBLE AS amount, coalesce(sum(collected), 0)::DOUBLE AS collected,
       coalesce(sum(coalesce(waiver, 0)), 0)::DOUBLE AS waived
FROM staged WHERE service_code IS NOT NULL GROUP BY 1, 2"""

STAFF_ACTIVITY = f"""WITH {STAFF_CTES},
roles AS (SELECT date_trunc('month', {_paid('paid_at_text')})::DATE AS month, r.role, r.spelling
          FROM staged, LATERAL (VALUES ('cashier', cashier), ('ordering_doctor', ordering_doctor),
                                       ('performing_doctor', performing_doctor), ('receptionist', receptionist))
               r(role, spelling)
          WHERE r.spelling IS NOT NULL)
SELECT m.staff_id, roles.role, roles.month, count(*) AS lines
FROM roles JOIN spell_map m ON roles.spelling = m.spelling GROUP BY 1, 2, 3"""

PATIENT_STAYS = f"""WITH {STAGED},
known AS (SELECT *, admitted_at AS f, greatest(admitted_at, nullif(discharged_at, TIMESTAMP '1899-12-30')) AS t
          FROM staged WHERE patient_id IS NOT NULL AND admitted_at <> TIMESTAMP '1899-12-30'),
marked AS (SELECT *, coalesce(f > max(t) OVER (PARTITION BY patient_id ORDER BY f, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                              true) AS fresh FROM known),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY patient_id ORDER BY f, t ROWS UNBOUNDED PRECEDING) AS n FROM marked),
stays AS (SELECT patient_id, n, min(f) AS stay_start, max(t) AS stay_end, count(DISTINCT receipt_no) AS receipts
          FROM numbered GROUP BY 1, 2),
costs AS (SELECT patient_id, n, sum(amount) AS amount FROM (
            SELECT DISTINCT patient_id, n, receipt_no, service_code, quantity, amount, collected, coalesce(waiver, 0)
            FROM numbered WHERE service_code IS NOT NULL) GROUP BY 1, 2)
SELECT patient_id, stay_start, stay_end, receipts, coalesce(amount, 0)::DOUBLE AS amount,
       date_sub('day', lag(stay_end) OVER (PARTITION BY patient_id ORDER BY n), stay_start) AS days_since_last
FROM stays LEFT JOIN costs USING (patient_id, n)"""

_VERSION = "service_name, unit, fee_type, fee_group, base_price, purchase_price, sale_price"
_VERSION_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _VERSION.split(", "))
SERVICE_PERIODS = f"""WITH {STAGED},
pairs AS (SELECT service_code, {_paid('paid_at_text')} AS paid, {_VERSION}, count(*) AS n FROM staged
          WHERE service_code IS NOT NULL AND {_paid('paid_at_text')} IS NOT NULL GROUP BY ALL
          UNION ALL SELECT service_code, NULL, {_VERSION}, 0 FROM service_catalog),
placed AS (SELECT *, row_number() OVER (PARTITION BY service_code ORDER BY paid NULLS FIRST, {_VERSION_ORDER}) AS i FROM pairs),
marked AS (SELECT a.*, (b.i IS NULL OR ({', '.join('a.' + c for c in _VERSION.split(', '))}) IS DISTINCT FROM
                        ({', '.join('b.' + c for c in _VERSION.split(', '))}))::INT AS fresh
           FROM placed a LEFT JOIN placed b ON a.service_code = b.service_code AND a.i = b.i + 1),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY service_code ORDER BY i)::INT AS period FROM marked),
periods AS (SELECT service_code, period, {_VERSION}, arg_min(struct_pack(paid := paid), i).paid AS valid_from, sum(n) AS lines
            FROM numbered GROUP BY ALL)
SELECT service_code, period, {_VERSION}, valid_from,
       lead(valid_from) OVER (PARTITION BY service_code ORDER BY period) AS valid_until, lines FROM periods"""

STAFF_SPELT_IN_SEVERAL_WAYS = f"""WITH {STAFF_CTES},
rows AS (SELECT row_number() OVER () AS i, date_trunc('month', {_paid('paid_at_text')}) AS month, * FROM staged),
named AS (SELECT DISTINCT i, month, department, r.name AS spelling
          FROM rows, LATERAL (VALUES (cashier), (ordering_doctor), (performing_doctor), (receptionist)) r(name)
          WHERE r.name IS NOT NULL AND month IS NOT NULL AND department IS NOT NULL),
keyed AS (SELECT named.*, m.staff_id FROM named JOIN spell_map m USING (spelling)),
shared AS (SELECT month, department, staff_id FROM keyed GROUP BY ALL HAVING count(DISTINCT spelling) >= 2)
SELECT staff_id, a.staff_name, spelling, count(DISTINCT (month, department)) AS shared_cells, count(DISTINCT i) AS lines
FROM keyed JOIN shared USING (month, department, staff_id) JOIN all_staff a USING (staff_id) GROUP BY 1, 2, 3"""


def _only(table: str, cols: str, source: str) -> str:
    return (f"SELECT '{table}' AS t, min(source_file) AS f FROM {source} GROUP BY {cols}"
            " HAVING count(DISTINCT source_file) = 1")


_VISIT = "patient_id, receipt_no, ordering_doctor_id, performing_doctor_id, receptionist_id, department, payer_class"
_DIAGNOSIS = "diagnosis, icd_code, secondary_diagnosis, secondary_icd_code, disposition"
_BILLED = "service_code, quantity, amount, collected, waiver"


def _through_visits(table: str, cols: str, source: str) -> str:
    """A row is missing without a file if its visit or its line is."""
    return f"""SELECT '{table}', unnest(list_distinct([v.f, l.f])) FROM visit_files v JOIN (
    SELECT patient_id, receipt_no, {cols}, CASE WHEN count(DISTINCT source_file) = 1 THEN min(source_file) END AS f
    FROM {source} GROUP BY ALL) l USING (patient_id, receipt_no)"""


ROWS_OF_ONE_FILE = f"""WITH {LOAD_CTES},
named AS (SELECT source_file, {_key('r.name')} AS k
          FROM staged, LATERAL (VALUES (cashier), (ordering_doctor), (performing_doctor), (receptionist)) r(name)
          WHERE {_key('r.name')} IN (SELECT k FROM new_groups)),
service_lines AS (SELECT s.* FROM staged s WHERE EXISTS (SELECT 1 FROM new_services n WHERE n.service_code = s.service_code
  AND ({', '.join('n.' + c for c in _VERSION.split(', '))}) IS NOT DISTINCT FROM ({', '.join('s.' + c for c in _VERSION.split(', '))}))),
receipt_lines AS (SELECT source_file, receipt_no, {_paid('paid_at_text')} AS paid_at, staff_id, admitted_at, discharged_at
                  FROM staged JOIN spell_map ON cashier = spelling WHERE receipt_no IS NOT NULL),
visit_lines AS (SELECT t.source_file, t.patient_id, t.receipt_no, o.staff_id AS ordering_doctor_id,
                       p.staff_id AS performing_doctor_id, r.staff_id AS receptionist_id, t.department, t.payer_class
                FROM staged t JOIN spell_map o ON t.ordering_doctor = o.spelling
                LEFT JOIN spell_map p ON t.performing_doctor = p.spelling JOIN spell_map r ON t.receptionist = r.spelling
                WHERE t.patient_id IS NOT NULL AND t.receipt_no IS NOT NULL),
visit_files AS (SELECT {_VISIT}, CASE WHEN count(DISTINCT source_file) = 1 THEN min(source_file) END AS f
                FROM visit_lines GROUP BY {_VISIT}),
billed AS (SELECT * REPLACE (coalesce(waiver, 0) AS waiver) FROM staged WHERE service_code IS NOT NULL),
going AS (
  {_only('patients', 'patient_id, full_name, birth_year, sex, address, phone, card_no, facility_code',
         '(SELECT * FROM staged WHERE patient_id IN (SELECT patient_id FROM new_patients))')}
  UNION ALL {_only('staff', 'k', 'named')}
  UNION ALL {_only('services', f'service_code, {_VERSION}', 'service_lines')}
  UNION ALL {_only('receipts', 'receipt_no, paid_at, staff_id, admitted_at, discharged_at', 'receipt_lines')}
  UNION ALL SELECT 'visits', f FROM visit_files
  UNION ALL {_through_visits('diagnoses', _DIAGNOSIS, 'staged')}
  UNION ALL {_through_visits('service_details', _BILLED, 'billed')}
  UNION ALL SELECT 'lines', source_file FROM staged)
SELECT f AS source_file, {', '.join(f"count(*) FILTER (WHERE t = '{t}') AS {t}" for t in
                                    ['lines', 'patients', 'staff', 'services', 'receipts', 'visits', 'diagnoses', 'service_details'])}
FROM going WHERE f IS NOT NULL GROUP BY 1"""

_BARE = "replace(replace(strip_accents(trim(staff_name, ' ')), 'Đ', 'D'), 'đ', 'd')"
MISSPELT_STAFF = f"""WITH {LOAD_CTES},
forms AS (SELECT staff_id AS kept_id, staff_name AS kept_name, {_key("trim(staff_name, ' ')")} AS k FROM staff_registry
          UNION SELECT staff_id, staff_name, {_key(_BARE)} FROM staff_registry),
merged AS (SELECT n.staff_id, n.staff_name, min(kept_id) AS kept_id, min(kept_name) AS kept_name
           FROM new_staff n JOIN forms ON {_key("trim(n.staff_name, ' ')")} = k GROUP BY 1, 2 HAVING count(DISTINCT kept_id) = 1)
SELECT *, (SELECT count(*) FROM new_receipts WHERE cashier_id = merged.staff_id) AS receipts,
       (SELECT count(*) FROM new_visits WHERE ordering_doctor_id = merged.staff_id OR performing_doctor_id = merged.staff_id
                                              OR receptionist_id = merged.staff_id) AS visits
FROM merged"""

STAGING_AND_TABLE_COUNTS = f"""WITH {LOAD_CTES}
SELECT table_name, row_count, true AS kept FROM ({_TABLE_COUNTS_SELECT})
UNION ALL SELECT 'staged_lines', count(*), false FROM staged UNION ALL SELECT 'new_staff', count(*), false FROM new_staff"""

PRICE_DEVIATIONS = f"""WITH {STAGED},
l AS (SELECT receipt_no, patient_id, service_code, quantity, amount, collected, coalesce(waiver, 0) AS waiver,
             min({_paid('paid_at_text')}) AS paid_at, floor(abs(amount / quantity) + 0.5)::BIGINT AS unit_price
      FROM staged WHERE receipt_no IS NOT NULL AND service_code IS NOT NULL AND amount IS NOT NULL AND quantity <> 0
        AND {_paid('paid_at_text')} IS NOT NULL GROUP BY ALL),
n AS (SELECT *, list_sort(list(unit_price) OVER (PARTITION BY service_code ORDER BY paid_at, receipt_no, unit_price
                                                 ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)) AS prices FROM l),
u AS (SELECT *, prices[len(prices) // 2 + 1] AS usual_price FROM n)
SELECT receipt_no, patient_id, service_code, paid_at, quantity, amount, unit_price, usual_price FROM u
WHERE usual_price <> unit_price AND 2 * len(list_filter(prices, lambda p: p = usual_price)) > len(prices)"""

INSURANCE_CLAIMS = f"""WITH {STAGED},
s AS (SELECT * FROM staged WHERE receipt_no IS NOT NULL AND upper(ltrim(payer_class, ' ')) LIKE 'BHYT%'),
b AS (SELECT DISTINCT receipt_no, patient_id, service_code, quantity, amount, collected, coalesce(waiver, 0) AS waiver
      FROM s WHERE service_code IS NOT NULL),
t AS (SELECT receipt_no, sum(amount) AS amount, sum(collected) AS collected FROM b GROUP BY 1),
h AS (SELECT receipt_no, min(card_no) FILTER (trim(card_no, ' ') <> '') AS card_no, min(facility_code) AS facility_code,
             min(icd_code) FILTER (trim(icd_code, ' ') <> '') AS icd_code, min({_paid('paid_at_text')}) AS paid_at FROM s GROUP BY 1)
SELECT receipt_no, card_no, facility_code, icd_code, paid_at, coalesce(amount, 0) AS amount, coalesce(collected, 0) AS collected,
       coalesce(amount, 0) - coalesce(collected, 0) AS claimed,
       card_no IS NOT NULL AND facility_code IS NOT NULL AND icd_code IS NOT NULL AS complete
FROM h LEFT JOIN t USING (receipt_no)"""

# Every moment at which anyone comes is tried as the day's peak.
BED_OCCUPANCY = f"""WITH {STAGED},
s AS (SELECT DISTINCT department, patient_id, admitted_at AS a, discharged_at AS d FROM staged
      WHERE patient_id IS NOT NULL AND department IS NOT NULL AND discharged_at > admitted_at
        AND admitted_at <> TIMESTAMP '1899-12-30' AND discharged_at <> TIMESTAMP '1899-12-30'),
p AS (SELECT department, patient_id, day::DATE AS day, greatest(a, day) AS a, least(d, day + INTERVAL 1 DAY) AS d
      FROM s, unnest(generate_series(date_trunc('day', a), d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS u(day)),
m AS (SELECT DISTINCT department, day, a AS moment FROM p),
n AS (SELECT m.department, m.day, m.moment, count(DISTINCT patient_id) AS there
      FROM m JOIN p ON m.department = p.department AND m.day = p.day AND p.a <= m.moment AND m.moment < p.d GROUP BY ALL),
q AS (SELECT department, day, max(there) AS peak, arg_min(moment, (-there, moment)) AS peak_at FROM n GROUP BY ALL),
r AS (SELECT *, max(d) OVER (PARTITION BY department, patient_id, day ORDER BY a, d
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM p),
t AS (SELECT department, day, count(DISTINCT patient_id) AS patients,
             sum(greatest(0, epoch_us(d) - epoch_us(greatest(a, coalesce(reached, a))))) / 86400000000 AS patient_days
      FROM r GROUP BY ALL)
SELECT department, day, patients, patient_days, peak, peak_at FROM t JOIN q USING (department, day)"""

_BARE_NAME = "replace(lower(replace(replace(strip_accents(full_name), 'Đ', 'D'), 'đ', 'd')), ' ', '')"
DUPLICATE_PATIENTS = f"""WITH {LOAD_CTES},
r AS (SELECT DISTINCT patient_id, nullif({_BARE_NAME}, '') AS name, birth_year, sex,
             nullif(lower(regexp_replace(phone, '[^\\p{{L}}\\p{{Nd}}]', '', 'g')), '') AS phone,
             nullif(lower(regexp_replace(card_no, '[^\\p{{L}}\\p{{Nd}}]', '', 'g')), '') AS card
      FROM (SELECT * FROM patient_registry UNION ALL SELECT * FROM new_patients))
SELECT a.patient_id, b.patient_id AS other_id, bool_or(coalesce(a.card = b.card, false)) AS same_card,
       bool_or(coalesce(a.phone = b.phone, false)) AS same_phone, bool_or(coalesce(a.name = b.name, false)) AS same_name
FROM r a JOIN r b ON a.patient_id < b.patient_id AND (a.card = b.card OR (a.name = b.name AND a.birth_year = b.birth_year
     AND coalesce(a.sex = b.sex, true) AND coalesce(a.phone = b.phone, true) AND coalesce(a.card = b.card, true)))
GROUP BY ALL"""


def _corrections(table: str, stored: str, key: str, columns: dict[str, str]) -> str:
    """Changed values of one table, column by column."""
    def newest(c: str) -> str:
        return (f"(SELECT {key}, {c} FROM staged WHERE {key} IS NOT NULL AND {c} IS NOT NULL QUALIFY row_number() OVER "
                f"(PARTITION BY {key} ORDER BY {_paid('paid_at_text')} DESC NULLS LAST, exported_at DESC, {c} DESC) = 1)")

    def stays(c: str, typ: str) -> str:
        return f"substring(o.{c}, 1, 255) IS DISTINCT FROM n.{c}" if typ == "string" else f"o.{c} IS DISTINCT FROM n.{c}"

    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, o.{key}::VARCHAR AS row_key, '{c}' AS column_name, o.{c}::VARCHAR AS old_value,"
        f" n.{c}::VARCHAR AS new_value FROM {stored} o JOIN {newest(c)} n USING ({key}) WHERE {stays(c, typ)}"
        for c, typ in columns.items() if c != key)


APPLIED_CORRECTIONS = f"""WITH {STAGED}
{_corrections('patients', 'patient_registry', 'patient_id', dict(PATIENTS.columns))}
UNION ALL {_corrections('services', 'service_catalog', 'service_code', dict(SERVICES.columns))}"""
