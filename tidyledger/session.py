"""Session helpers: the shared scratch folder and materialisation points."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


Result = TypeVar("Result")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach. Only a local
    session without the setting gets a fresh private folder, so that tests and single-machine
    runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tidyledger-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder, for tables that stay."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Working copies made in the innermost open ``scratch`` block of this thread.
_working_copies: ContextVar[list[str] | None] = ContextVar("working_copies", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Like ``output_path``, for a working copy: an enclosing ``scratch`` block deletes it at its end."""
    path = output_path(spark, label)
    made = _working_copies.get()
    if made is not None:
        made.append(path)
    return path


def _file_system(spark: SparkSession, path: str) -> tuple:
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = _file_system(spark, path)
    return files.exists(located)


def delete_output(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller itself wrote, under a path from ``output_path``, in this run."""
    files, located = _file_system(spark, path)
    files.delete(located, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the working copies made inside the block when it ends, also after an error.

    Results that are still to be computed from them must be collected or written inside the block.
    """
    made: list[str] = []
    outer = _working_copies.set(made)
    try:
        yield
    finally:
        _working_copies.reset(outer)
        for copy in made:
            delete_output(spark, copy)


def at_once(steps: Iterable[Callable[[], Result]]) -> list[Result]:
    """Run steps that don't need each other at the same time, and return their results in order.

    One step's tasks then fill the cores that the last tasks of another, or its planning, leave idle.
    Working copies belong to the ``scratch`` block around the call, which ends after all steps did.
    """
    inherit = inheritable_thread_target(SparkSession.active())  # job groups and tags of the caller
    runs = [inherit(lambda step=step, context=copy_context(): context.run(step)) for step in steps]
    with ThreadPoolExecutor(len(runs)) as pool:
        return [done.result() for done in [pool.submit(run) for run in runs]]


def finished(df: DataFrame) -> DataFrame:
    """A short report (a few rows for each table) as rows that no longer depend on any file."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used wherever a result must not change between two uses (key numbering, rows counted and
    then written, rows computed from a table that is appended to next). The written table cuts
    the lineage, survives the loss of executors (unlike a cache), is computed in one pass, and
    later reads prune its columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "frozen")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
