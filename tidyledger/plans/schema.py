"""Declared schemas of the billing model: the flat export and the seven target tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 35 fields of a billing export, in file order:
# (JSON key as written in the export, column name, Spark type, maximum length in code points).
EXPORT_FIELDS: list[tuple[str, str, str, int | None]] = [
    ("Mã BN", "patient_id", "bigint", None),
    ("Họ và tên", "full_name", "string", 255),
    ("Năm sinh", "birth_year", "int", None),
    ("Phái", "sex", "string", 255),
    ("Địa chỉ", "address", "string", 255),
    ("Điện thoại", "phone", "string", 255),
    ("Số thẻ", "card_no", "string", 255),
    ("Mã KCB", "facility_code", "int", None),
    ("Số biên lai", "receipt_no", "bigint", None),
    ("Ngày thu", "paid_at_text", "string", 255),
    ("Ngày vào", "admitted_at", "double", None),
    ("Ngày ra", "discharged_at", "double", None),
    ("Người thu", "cashier", "string", 255),
    ("Bác sĩ chỉ định", "ordering_doctor", "string", 255),
    ("Bác sĩ thực hiện", "performing_doctor", "string", 255),
    ("Người tiếp nhận", "receptionist", "string", 255),
    ("Mã DV", "service_code", "string", 50),
    ("Tên dịch vụ", "service_name", "string", 255),
    ("ĐVT", "unit", "string", 255),
    ("Loại viện phí", "fee_type", "string", 255),
    ("Nhóm viện phí", "fee_group", "string", 255),
    ("Giá gốc", "base_price", "int", None),
    ("Giá mua", "purchase_price", "int", None),
    ("Giá bán", "sale_price", "int", None),
    ("Số lượng", "quantity", "double", None),
    ("Số tiền", "amount", "double", None),
    ("Thực thu", "collected", "double", None),
    ("Miễn/giảm", "waiver", "double", None),
    ("Khoa phòng chỉ định", "department", "string", 255),
    ("Đối tượng", "payer_class", "string", 255),
    ("Chẩn đoán", "diagnosis", "string", 255),
    ("Mã ICD", "icd_code", "string", 255),
    ("Chẩn đoán kèm theo", "secondary_diagnosis", "string", 255),
    ("Mã ICD kèm theo", "secondary_icd_code", "string", 255),
    ("Xử trí", "disposition", "string", 255),
]

EXPORT_COLUMNS = [f[1] for f in EXPORT_FIELDS]
EXPORT_KEYS = [f[0] for f in EXPORT_FIELDS]
TEXT_LIMITS = {col: n for _, col, typ, n in EXPORT_FIELDS if typ == "string"}
SERIAL_DATE_COLUMNS = ["admitted_at", "discharged_at"]
STAFF_ROLES = ["cashier", "ordering_doctor", "performing_doctor", "receptionist"]

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(c, spark_type(t), True) for c, t in columns])


# Staged lines: landed lines after cutting text and converting serial dates.
STAGED_COLUMNS: list[tuple[str, str]] = [("source_file", "string"), ("exported_at", "timestamp_ntz")] + [
    (col, "timestamp_ntz" if col in SERIAL_DATE_COLUMNS else typ) for _, col, typ, _ in EXPORT_FIELDS
]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    """A target table: ordered columns, primary key, required columns and references."""

    name: str
    columns: list[tuple[str, str]]
    key: str
    required: list[str] = field(default_factory=list)
    references: list[ForeignKey] = field(default_factory=list)
    surrogate: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        """Columns other than a surrogate key: the ones that decide row identity."""
        return [c for c in self.column_names if not (self.surrogate and c == self.key)]

    @property
    def schema(self) -> T.StructType:
        return struct(self.columns)


PATIENTS = TableSpec(
    "patients",
    [("patient_id", "bigint"), ("full_name", "string"), ("birth_year", "int"), ("sex", "string"),
     ("address", "string"), ("phone", "string"), ("card_no", "string"), ("facility_code", "int")],
    key="patient_id",
    required=["full_name"],
)
STAFF = TableSpec("staff", [("staff_id", "bigint"), ("staff_name", "string")], key="staff_id",
                  required=["staff_name"], surrogate=True)
SERVICES = TableSpec(
    "services",
    [("service_code", "string"), ("service_name", "string"), ("unit", "string"), ("fee_type", "string"),
     ("fee_group", "string"), ("base_price", "int"), ("purchase_price", "int"), ("sale_price", "int")],
    key="service_code",
    required=["service_name"],
)
RECEIPTS = TableSpec(
    "receipts",
    [("receipt_no", "bigint"), ("paid_at", "timestamp_ntz"), ("cashier_id", "bigint"),
     ("admitted_at", "timestamp_ntz"), ("discharged_at", "timestamp_ntz")],
    key="receipt_no",
    required=["paid_at", "cashier_id"],
    references=[ForeignKey("cashier_id", "staff", "staff_id")],
)
VISITS = TableSpec(
    "visits",
    [("visit_id", "bigint"), ("patient_id", "bigint"), ("receipt_no", "bigint"),
     ("ordering_doctor_id", "bigint"), ("performing_doctor_id", "bigint"), ("receptionist_id", "bigint"),
     ("department", "string"), ("payer_class", "string")],
    key="visit_id",
    required=["patient_id", "receipt_no"],
    references=[
        ForeignKey("patient_id", "patients", "patient_id"),
        ForeignKey("receipt_no", "receipts", "receipt_no"),
        ForeignKey("ordering_doctor_id", "staff", "staff_id"),
        ForeignKey("performing_doctor_id", "staff", "staff_id"),
        ForeignKey("receptionist_id", "staff", "staff_id"),
    ],
    surrogate=True,
)
DIAGNOSES = TableSpec(
    "diagnoses",
    [("diagnosis_id", "bigint"), ("visit_id", "bigint"), ("diagnosis", "string"), ("icd_code", "string"),
     ("secondary_diagnosis", "string"), ("secondary_icd_code", "string"), ("disposition", "string")],
    key="diagnosis_id",
    required=["visit_id"],
    references=[ForeignKey("visit_id", "visits", "visit_id")],
    surrogate=True,
)
SERVICE_DETAILS = TableSpec(
    "service_details",
    [("detail_id", "bigint"), ("visit_id", "bigint"), ("service_code", "string"), ("receipt_no", "bigint"),
     ("quantity", "double"), ("amount", "double"), ("collected", "double"), ("waiver", "double")],
    key="detail_id",
    required=["visit_id", "service_code", "receipt_no"],
    references=[ForeignKey("visit_id", "visits", "visit_id"), ForeignKey("service_code", "services", "service_code")],
    surrogate=True,
)

# Load order: every table comes after the tables it references.
LOAD_ORDER = [STAFF, SERVICES, PATIENTS, RECEIPTS, VISITS, DIAGNOSES, SERVICE_DETAILS]
TABLES = {t.name: t for t in LOAD_ORDER}
# Order in which reports list the tables.
REPORT_ORDER = ["patients", "staff", "services", "receipts", "visits", "diagnoses", "service_details"]

# Stored tables this model starts from, and their column layout.
STAFF_REGISTRY = STAFF
SERVICE_CATALOG = SERVICES
PATIENT_REGISTRY = PATIENTS

EXPORT_FILE_SCHEMA = struct([("path", "string"), ("modified_at", "timestamp_ntz")]).add("payload", T.BinaryType())
LANDED_SCHEMA = struct([("source_file", "string"), ("exported_at", "timestamp_ntz")]
                       + [(c, t) for _, c, t, _ in EXPORT_FIELDS])
