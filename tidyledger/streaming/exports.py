"""Export files ingested and loaded continuously as they land.

The stream's unit is a delivered file: either raw files in a landing folder (``binaryFile``) or
a landing table with one row per delivered file (``path, modified_at, payload``). Each
micro-batch is handled exactly as a batch ingest, inside ``foreachBatch``:

* progress (which files were handed to which batch) lives in the query's checkpoint, so a
  restarted query resumes after the last committed batch and never skips or repeats a file;
* every batch writes its output under its own ``batch_id=N`` folder with overwrite, so a batch
  replayed after a failure replaces its partial output instead of adding to it;
* all rows of one file are produced by the one task that parsed it, in one batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyledger.plans.pipeline import plain_load_into
from tidyledger.plans.schema import EXPORT_FILE_SCHEMA
from tidyledger.session import scratch
from tidyledger.sources.exports import lines_of, parse_exports, status_of
from tidyledger.sources.tables import Warehouse

# The fixed layout of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def export_file_stream(spark: SparkSession, source: str, source_format: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered export files as (path, modified_at, payload), oldest first."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source_format == "binaryFile":
        files = (reader.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                 .option("recursiveFileLookup", "true").load(source))
        return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                            F.col("content").alias("payload"))
    return reader.schema(EXPORT_FILE_SCHEMA).format(source_format).load(source)


def _write_batch(batch: DataFrame, batch_id: int, output_root: str) -> DataFrame:
    path = f"{output_root}/records/batch_id={batch_id}"
    parse_exports(batch).write.mode("overwrite").parquet(path)
    return lines_of(batch.sparkSession.read.parquet(path))


def _ingest_batch(output_root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, output_root)
    return handle


def stream_exports(files: DataFrame, output_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of export files into ``output_root``; read the lines with
    ``read_ingested`` and each file's status, with the reason if it was rejected, with ``read_file_status``.

    ``available_now`` processes what has landed and stops (a scheduled run); otherwise the
    query keeps running and picks up files as they land."""
    writer = files.writeStream.foreachBatch(_ingest_batch(output_root)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, output_root: str) -> DataFrame:
    """The staged lines written so far by ``stream_exports``."""
    return lines_of(spark.read.parquet(f"{output_root}/records"))


def read_file_status(spark: SparkSession, output_root: str) -> DataFrame:
    return status_of(spark.read.parquet(f"{output_root}/records"))


def _load_batch(warehouse: Warehouse, output_root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch finds its rows already stored and adds nothing.
        with scratch(batch.sparkSession):
            plain_load_into(warehouse, _write_batch(batch, batch_id, output_root))
    return handle


def stream_load(files: DataFrame, warehouse: Warehouse, output_root: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Start loading a stream of export files into the warehouse's tables, micro-batch by
    micro-batch: each batch is ingested, then appended by the plain load (only missing rows)."""
    writer = files.writeStream.foreachBatch(_load_batch(warehouse, output_root)).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
