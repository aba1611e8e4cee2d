"""Raw export files to typed lines.

An export is one UTF-16 little-endian JSON document: an array of flat objects keyed by the
export's field names, sometimes with its outer brackets missing. A JSON array cannot be split,
so each file is read and parsed whole in one task; scale comes from the number of files, and
everything after the read (decode, repair, parse, explode, convert) runs in the same task with
no shuffle.

Parsing uses ``from_json`` on the JVM. Plain JSON readers stop after the first complete value
or drop records silently on these files, so the document is parsed inside a wrapper object
``{"rows": <document>, "end": true}``: only a document that is exactly one JSON value leaves
``end`` set and adds no member of its own. Every field is read as text first and then checked, so that a value that does not
convert rejects its whole file instead of becoming NULL. Numeric fields are read as VARIANT,
which keeps the JSON type of each value, so a quoted number can be told from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.functions.dates import serial_to_timestamp
from tidyledger.functions.text import cut_text, trim_envelope, wrap_text
from tidyledger.operators.relational import spread_evenly
from tidyledger.plans.schema import EXPORT_FIELDS, SERIAL_DATE_COLUMNS
from tidyledger.session import freeze

BOM = "﻿"
BOM_BYTES = b"\xff\xfe"
FILE_COLUMNS = ["path", "modified_at", "has_bom", "envelope", "accepted", "reason", "records"]
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Reasons a file is rejected.
BROKEN_ENVELOPE = "one outer bracket missing"
UNDECODABLE = "not whole UTF-16 characters"
NOT_AN_ARRAY = "not exactly one JSON array of objects"
BAD_VALUE = "a field value does not convert to its type"

_OBJECT_SCHEMA = T.StructType([
    T.StructField(key, T.StringType() if typ == "string" else T.VariantType(), True)
    for key, _, typ, _ in EXPORT_FIELDS
])
_TYPED_DOC = T.StructType([T.StructField("rows", T.ArrayType(_OBJECT_SCHEMA, True), True),
                           T.StructField("end", T.BooleanType(), True)])
_LOOSE_DOC = T.StructType([T.StructField("rows", T.ArrayType(T.StringType(), True), True),
                           T.StructField("end", T.BooleanType(), True)])
# UTF-16LE bytes, one character each: pairs outside the surrogate range, or a high and a low surrogate.
_WHOLE_UTF16LE = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"
_JSON_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_JSON_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Export files under ``path`` (searched recursively) as (path, modified_at, payload) rows,
    one per file, payload the whole file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").alias("payload"),
    )


def has_bom(payload: Column | str) -> Column:
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.substring(p, 1, 2) == F.lit(BOM_BYTES)


def decode_exports(files: DataFrame, payload: str = "payload", encoding: str = "UTF-16LE") -> DataFrame:
    """(path, text): payload decoded (UTF-16 little-endian by default) with one leading byte-order
    mark removed. White space, line breaks and content are kept as they are. A UTF-16LE payload with half
    a character anywhere has NULL text."""
    whole = F.decode(payload, "ISO-8859-1").rlike(_WHOLE_UTF16LE) if encoding.upper() == "UTF-16LE" else F.lit(True)
    raw = F.decode(F.when(whole, F.col(payload)), encoding)
    text = F.when(raw.startswith(BOM), F.expr("substring(_raw, 2)")).otherwise(F.col("_raw"))
    return (files.withColumn("_raw", raw)
            .withColumn("text", text)
            .drop("_raw", payload))


def repair_envelope(docs: DataFrame, text: str = "text") -> DataFrame:
    """Trim spaces, tabs, CR and LF at both ends, then classify the envelope:
    'array' (starts with [ and ends with ]), 'wrapped' (both missing: brackets added) or
    'broken' (one missing: text NULL); 'undecodable' if there is no text. Whether the text is valid JSON is not judged here."""
    t = trim_envelope(F.col(text))
    starts, ends = t.startswith("["), t.endswith("]")
    envelope = (F.when(t.isNull(), F.lit("undecodable"))
                .when(starts & ends, F.lit("array"))
                .when(~starts & ~ends, F.lit("wrapped"))
                .otherwise(F.lit("broken")))
    repaired = (F.when(envelope == "array", t)
                .when(envelope == "wrapped", wrap_text(t, "[", "]")))
    return docs.withColumn("envelope", envelope).withColumn(text, repaired)


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"rows":'), text, F.lit(',"end":true}'))


def _alone(text: Column) -> Column:
    """Whether the document adds no members to the object that it is wrapped in."""
    return F.json_object_keys(_wrapped(text)) == F.array(F.lit("rows"), F.lit("end"))


def parse_typed(text: Column) -> Column:
    """The document as a struct of ``rows`` (each export field as text) and ``end``."""
    return F.from_json(_wrapped(text), _TYPED_DOC, _JSON_OPTIONS)


def parse_loose(text: Column) -> Column:
    """The document as an array of object texts (any keys, any values)."""
    return F.from_json(_wrapped(text), _LOOSE_DOC, _JSON_OPTIONS)


def _value_converts(row: Column) -> Column:
    """Int and bigint fields take JSON integers or quoted integer text; doubles take numbers."""
    ok = F.lit(True)
    for key, _, typ, _ in EXPORT_FIELDS:
        if typ == "string":
            continue
        v = row[key]
        kind = F.schema_of_variant(v)
        absent = v.isNull() | F.is_variant_null(v)
        if typ in ("int", "bigint"):
            as_text = F.try_variant_get(v, "$", "string")
            fits = F.try_variant_get(v, "$", typ).isNotNull()
            integral = kind.rlike(_JSON_INTEGER) | ((kind == "STRING") & as_text.rlike(_INTEGER_TEXT))
            ok = ok & (absent | (integral & fits))
        else:
            ok = ok & (absent | (kind.rlike(_JSON_NUMBER) & F.try_variant_get(v, "$", "double").isNotNull()))
    return ok


def classify_documents(repaired: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_doc`` (the parsed document), ``accepted``, ``reason`` and ``records`` per file."""
    df = repaired.withColumn("_doc", parse_typed(F.col(text)))
    rows = F.col("_doc.rows")
    whole = (F.col("_doc.end").eqNullSafe(F.lit(True)) & _alone(F.col(text)).eqNullSafe(F.lit(True))
             & rows.isNotNull() & F.forall(rows, lambda r: r.isNotNull()))
    values_ok = F.forall(rows, _value_converts)
    reason = (F.when(F.col("envelope") == "broken", F.lit(BROKEN_ENVELOPE))
              .when(F.col("envelope") == "undecodable", F.lit(UNDECODABLE))
              .when(~whole, F.lit(NOT_AN_ARRAY))
              .when(~values_ok, F.lit(BAD_VALUE)))
    return (df.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("records", F.when(F.col("accepted"), F.size(rows).cast("long"))))


def _typed_field(row: Column, key: str, col: str, typ: str, max_len: int | None) -> Column:
    v = row[key]
    if typ == "string":
        return cut_text(v, max_len).alias(col)
    return F.try_variant_get(v, "$", typ).alias(col)


def shred_json(repaired: DataFrame, text: str = "text") -> DataFrame:
    """One typed row per object of each accepted document: (path, ordinal, 35 export fields),
    serial dates still doubles. Broken or rejected documents give no rows."""
    # Rejected documents explode to one row without an ordinal. A filter on ``accepted`` instead would be
    # pushed below the parse and repeat it for every condition.
    classified = classify_documents(repaired, text)
    exploded = classified.select("path", F.posexplode_outer(F.when(F.col("accepted"), F.col("_doc.rows")))
                                 .alias("ordinal", "_row")).filter("ordinal is not null")
    row = F.col("_row")
    return exploded.select("path", F.col("ordinal").cast("int"),
                           *[_typed_field(row, *f) for f in EXPORT_FIELDS])


def _classified_files(files: DataFrame, payload: str) -> DataFrame:
    spread = spread_evenly(files, "path").withColumn("has_bom", has_bom(payload))
    return classify_documents(repair_envelope(decode_exports(spread, payload)))


def file_status(files: DataFrame, payload: str = "payload") -> DataFrame:
    """Per file: path, has_bom, envelope, accepted, reason, records (NULL unless accepted)."""
    return _classified_files(files, payload).select(*FILE_COLUMNS)


def parse_exports(files: DataFrame, payload: str = "payload") -> DataFrame:
    """Lines and file status from one parse: a row per object of each accepted file, with its
    ``ordinal``, and a row without ordinal for every other file; each carries its file's status.

    Write it, then take ``lines_of`` and ``status_of`` from the written table.
    """
    rows = _classified_files(files, payload).select(
        *FILE_COLUMNS, F.posexplode_outer(F.when(F.col("accepted"), F.col("_doc.rows"))).alias("ordinal", "_row"))
    typed = rows.select(*FILE_COLUMNS, "ordinal", *[_typed_field(F.col("_row"), *f) for f in EXPORT_FIELDS])
    return typed.withColumns({c: serial_to_timestamp(c) for c in SERIAL_DATE_COLUMNS})


def lines_of(parsed: DataFrame) -> DataFrame:
    """Path and the 35 export fields, one row per object of each accepted file, repeats kept."""
    return parsed.filter("ordinal is not null").select("path", *[c for _, c, _, _ in EXPORT_FIELDS])


def status_of(parsed: DataFrame) -> DataFrame:
    """One row per file with accepted, reason and records, so rejected files are listed with why."""
    return parsed.filter("ordinal is null or ordinal = 0").select(*FILE_COLUMNS)


def ingest_exports(files: DataFrame, payload: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Export files to (typed lines, per-file status), parsed and written once."""
    parsed = freeze(parse_exports(files, payload))
    return lines_of(parsed), status_of(parsed)


def unknown_keys(repaired: DataFrame, text: str = "text") -> DataFrame:
    """(path, json_key, objects) for keys that equal none of the declared export keys, over
    documents that parse as one JSON array of objects whatever their values."""
    declared = [key for key, _, _, _ in EXPORT_FIELDS]
    doc = parse_loose(F.col(text))
    parsed = repaired.withColumn("_doc", doc)
    rows = F.col("_doc.rows")
    whole = (F.col("_doc.end").eqNullSafe(F.lit(True)) & _alone(F.col(text)) & rows.isNotNull()
             & F.forall(rows, lambda r: r.isNotNull() & F.json_object_keys(r).isNotNull()))
    objects = parsed.filter(whole).select("path", F.posexplode(rows).alias("_i", "_obj"))
    keys = objects.select("path", "_i", F.explode(F.array_distinct(F.json_object_keys("_obj"))).alias("json_key"))
    unknown = keys.filter(~F.col("json_key").isin(declared))
    return unknown.groupBy("path", "json_key").agg(F.count(F.lit(1)).cast("long").alias("objects"))
