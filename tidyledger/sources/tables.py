"""Stored tables: strict reads with a declared schema, and an append-only Parquet warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidyledger.plans.schema import TABLES, TableSpec

# The part of a file's path that all files of one Spark write share.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=-c\d+\.)")
#: Ids of writes found right before, each with the declared schema. An id is random and never used again.
_checked_writes: set[tuple[str, str]] = set()
FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A stored table's files disagree with its declared schema."""


def read_table(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read Parquet files with a declared schema, failing when their columns disagree with it.

    A column that any file lacks or holds in another type is an error, not NULLs. Extra columns are
    ignored. Columns come back in declared order.
    """
    paths = [path] if isinstance(path, str) else list(path)
    check_schema(spark, paths, schema)  # at every read: the files may have been replaced since the last
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def check_schema(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> None:
    """Raise SchemaMismatch unless every file has every declared column with its declared type.

    All files of one write share its id in their names and its schema, so one footer for each write is
    read, many at once, and only once in a session: a write that was right stays right. Files named
    otherwise may be replaced under the same name and are read every time. A merged schema would hide
    a column that only some files lack.
    """
    declared, writes = schema.simpleString(), {}
    for file in spark.read.schema(schema).parquet(*paths).inputFiles():
        written = _WRITE_ID.search(file)
        writes[written.group() if written else file] = unquote(file)
    unknown = {write: file for write, file in writes.items() if (write, declared) not in _checked_writes}

    def problems(file: str) -> list[str]:
        have = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        return [f"missing column {f.name}" if f.name not in have else
                f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
                for f in schema.fields if have.get(f.name) != f.dataType]

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for (write, file), found in zip(unknown.items(), pool.map(problems, unknown.values()), strict=True):
            if found:
                raise SchemaMismatch(f"{file}: " + "; ".join(found))
            if _WRITE_ID.search(file):
                _checked_writes.add((write, declared))


def append_rows(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """``INSERT INTO ... SELECT`` with a column list: new files only, stored files untouched."""
    df.select(*columns).write.mode("append").parquet(path)


class Warehouse:
    """The seven billing tables as Parquet folders under ``root``.

    A table may start from stored files elsewhere (``base``: for example a registry already
    loaded); rows added by loads are appended under ``root`` as new files, so stored rows are
    never rewritten. Reading a table reads its base files and its appended files together.
    """

    def __init__(self, spark: SparkSession, root: str, base: Mapping[str, str] | None = None,
                 specs: Mapping[str, TableSpec] = TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self.specs = dict(specs)
        self.create()
        for name, path in self.base.items():
            check_schema(spark, [path], self.specs[name].schema)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self) -> None:
        """Create every table folder as an empty typed Parquet dataset ("ignore": existing stays)."""
        for name, spec in self.specs.items():
            self.spark.createDataFrame([], spec.schema).write.mode("ignore").parquet(self.path(name))

    def reset(self) -> None:
        """Empty the appended part of every table (base files are never touched)."""
        for name, spec in self.specs.items():
            self.spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table as stored now: base files (checked once) plus appended files, which this
        class writes with the declared columns only."""
        spec = self.specs[name]
        paths = ([self.base[name]] if name in self.base else []) + [self.path(name)]
        return self.spark.read.schema(spec.schema).parquet(*paths).select(*spec.column_names)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.specs}

    def append(self, name: str, df: DataFrame) -> None:
        append_rows(df, self.path(name), self.specs[name].column_names)
