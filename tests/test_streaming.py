"""Streaming ingest: stopped and restarted, it ends with the same rows as one batch ingest."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tests.conftest import assert_same_rows
from tidyledger.plans.schema import EXPORT_FILE_SCHEMA
from tidyledger.sources.exports import ingest_exports
from tidyledger.streaming.exports import export_file_stream, read_file_status, read_ingested, stream_exports


def _deliver(table, rows: range, folder: str) -> None:
    """Land each export file row as its own one-row Parquet file."""
    for i in rows:
        pq.write_table(table.slice(i, 1), os.path.join(folder, f"delivery-{i:04d}.parquet"))


def test_stop_and_restart_equals_batch(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    table = pq.read_table(f"{tables_dir}/export_files.parquet").sort_by("modified_at")
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = f"{root}/out", f"{root}/checkpoint"

    # The first files land, the stream runs and stops.
    _deliver(table, range(0, 5), landing)
    stream_exports(export_file_stream(spark, landing, max_files_per_trigger=2), out, ckpt).awaitTermination()
    assert read_file_status(spark, out).count() == 5

    # The rest land; the restarted stream resumes from its checkpoint.
    _deliver(table, range(5, table.num_rows), landing)
    stream_exports(export_file_stream(spark, landing, max_files_per_trigger=2), out, ckpt).awaitTermination()

    files = spark.read.schema(EXPORT_FILE_SCHEMA).parquet(landing)
    lines, status = ingest_exports(files)
    assert_same_rows([tuple(r) for r in read_ingested(spark, out).collect()],
                     [tuple(r) for r in lines.collect()], "stream vs batch")
    streamed = sorted((r.path, r.accepted) for r in read_file_status(spark, out).collect())
    assert streamed == sorted((r.path, r.accepted) for r in status.collect())
    assert len({p for p, _ in streamed}) == len(streamed) == table.num_rows

    # Restarting a finished stream processes nothing new.
    stream_exports(export_file_stream(spark, landing), out, ckpt).awaitTermination()
    assert read_file_status(spark, out).count() == table.num_rows


def test_binary_file_landing(spark, data_root):
    """Raw files in a folder stream the same way as a landing table."""
    tables_dir = os.path.join(data_root, "sf0.001")
    table = pq.read_table(f"{tables_dir}/export_files.parquet").to_pylist()
    folder = tempfile.mkdtemp(prefix="raw-")
    for r in table:
        with open(os.path.join(folder, os.path.basename(r["path"])), "wb") as f:
            f.write(r["payload"])
    root = tempfile.mkdtemp(prefix="stream-raw-")
    q = stream_exports(export_file_stream(spark, folder, source_format="binaryFile"), f"{root}/out", f"{root}/ckpt")
    q.awaitTermination()
    files = spark.createDataFrame([(r["path"], r["modified_at"], r["payload"]) for r in table], EXPORT_FILE_SCHEMA)
    expected, _ = ingest_exports(files)
    got = read_ingested(spark, f"{root}/out").drop("path")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.drop("path").collect()], "raw")


def test_stream_load_equals_batch_increment(spark, data_root):
    from tidyledger import jobs

    tables_dir = os.path.join(data_root, "sf0.001")
    streamed = sorted(tuple(r) for r in jobs.stream_load_increment(spark, tables_dir).collect())
    batch = sorted(tuple(r) for r in jobs.load_increment(spark, tables_dir).collect())
    assert streamed == batch
    assert any(added > 0 for _, _, added in batch)
