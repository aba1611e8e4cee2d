"""Inputs that must be told apart or refused: look-alike names, documents with more than an array, replaced tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.functions.text import name_key
from tidyledger.operators.relational import spread_evenly
from tidyledger.plans.reports import unconvertible_dates
from tidyledger.session import finished, freeze, output_path, scratch
from tidyledger.sources import exports, tables


def test_name_equality(spark):
    # made-up names
    same = [("Nguyễn Ân", "nguyễn ân  "), ("Άννα", "άΝΝΑ"), ("Đỗ", "đỗ "), ("\ud55c\uad6d", "\u1112\u1161\u11ab\u1100\u116e\u11a8"),
            ("\u304c", "\u304b\u3099"), ("\u09cb", "\u09c7\u09be")]
    apart = [("An Ba", "An Ba"), ("An", "Ａn"), ("An", "A​n"), ("An", "A­n"), ("A2", "A²"), ("An", "Án"),
             ("An", " An"), ("Weiß", "Weiss"), ("Ae", "Æ"),
             ("An", "A\u034fn"), ("\u304b", "\u30ab"), ("\u304b", "\u304c"), ("\ud55c", "\ud558")]
    pairs = spark.createDataFrame(same + apart, "a string, b string")
    found = [r.same for r in pairs.select((name_key("a") == name_key("b")).alias("same")).collect()]
    assert found == [True] * len(same) + [False] * len(apart)
    right = pairs.select(name_key("b").alias("k"))
    assert pairs.join(right, name_key("a") == right.k).select("a").distinct().count() >= len(same)
    assert pairs.groupBy(name_key("a").alias("k")).count().agg(F.sum("count")).first()[0] == len(same + apart)


def test_each_bad_document_is_refused_alone(spark):
    # made-up, deliberately corrupted documents
    good = '[{"Mã BN":1}]'.encode("utf-16-le")
    bad = {"member": '[{"Mã BN":1}],"x":[2]', "twice": '[{"Mã BN":1}],"rows":[]', "nan": '[{"Số lượng":NaN}]'}
    text = "[{\"Họ và tên\":\"An\U0001F600\"}]"
    pair = text.encode("utf-16-le")
    high, low = text.encode("utf-16-le").index(b"\x3d\xd8"), text.encode("utf-16-le").index(b"\x00\xde")
    rows = [("good", good), ("odd", good + b"x"), ("high alone", pair[:low] + pair[low + 2:]),
            ("low alone", pair[:high] + pair[low:])] + [(k, v.encode("utf-16-le")) for k, v in bad.items()]
    files = spark.createDataFrame([(p, dt.datetime(2024, 1, 1), bytearray(b)) for p, b in rows],
                                  "path string, modified_at timestamp_ntz, payload binary")
    lines, status = exports.ingest_exports(files)
    assert [r.path for r in lines.collect()] == ["good"]
    assert {r.path: r.accepted for r in status.collect()} == {p: p == "good" for p, _ in rows}
    assert all(r.reason for r in status.collect() if r.path != "good")


def test_documents_are_parsed_once_for_lines(spark, sf001):
    files = spark.read.parquet(f"{sf001}/export_files.parquet")
    docs = exports.repair_envelope(exports.decode_exports(files))
    plan = exports.shred_json(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_a_table_replaced_between_reads_is_checked_again(spark, tmp_path):
    path, schema = str(tmp_path / "t"), T.StructType([T.StructField("a", T.LongType())])
    spark.range(1).toDF("a").write.parquet(path)
    assert tables.read_table(spark, path, schema).count() == 1
    spark.range(1).toDF("b").write.mode("overwrite").parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, path, schema)


def test_whole_characters_are_accepted_in_long_documents(spark):
    text = '[{"Họ và tên":"' + "ớ\U0001F600" * 500_000 + '"}]'  # made up
    files = spark.createDataFrame([("long", dt.datetime(2024, 1, 1), bytearray(text.encode("utf-16-le")))],
                                  "path string, modified_at timestamp_ntz, payload binary")
    assert exports.ingest_exports(files)[1].first().accepted


def test_one_parse_gives_lines_and_status(spark, sf001):
    parsed = exports.parse_exports(spark.read.parquet(f"{sf001}/export_files.parquet"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_one_file_without_a_column_is_an_error(spark, tmp_path):
    path, schema = str(tmp_path / "a table"), T.StructType([T.StructField(c, T.LongType()) for c in "ab"])
    spark.createDataFrame([(1, 2)], schema).write.parquet(path)
    spark.range(1).toDF("a").write.mode("append").parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="missing column b"):
        tables.read_table(spark, path, schema)


def test_serials_that_no_timestamp_holds_are_listed(spark):
    landed = spark.createDataFrame([("f", 2e8, None), ("f", 2e8, 1.0), ("g", 3e6, None)],
                                   "source_file string, admitted_at double, discharged_at double")
    assert [tuple(r) for r in unconvertible_dates(landed).collect()] == [("f", "admitted_at", 2e8, 2)]


def test_working_copies_go_and_outputs_stay(spark):
    with scratch(spark):
        report = finished(freeze(spark.range(3)))
        copy, kept = freeze(spark.range(3)), output_path(spark, "kept")
        copy.write.parquet(kept)
        (file, *_) = copy.inputFiles()
    assert report.count() == 3 and spark.read.parquet(kept).count() == 3
    assert not os.path.exists(file.removeprefix("file://"))


def test_rows_of_one_row_group_are_spread(spark, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "t"))
    lumped = spark.read.parquet(str(tmp_path / "t"))
    assert spread_evenly(lumped).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    even = spark.range(1000)
    assert spread_evenly(even) is even
