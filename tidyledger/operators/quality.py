"""Constraint checks and profiles. Checks return offending keys or counts, never whole tables to
the driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.text import DEFAULT_COLLATION, name_key


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by two or more rows: (table_name, key_value, holders).

    A grouped count with map-side combine; a hot key costs one counter, not one task's memory.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("holders"))
    bad = counts.filter(F.col(key).isNull() | (F.col("holders") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("holders").cast("long").alias("holders"),
    )


def check_unique(df: DataFrame, col: str, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """Groups of distinct values of ``col`` that are equal under ``collation`` and so break a
    uniqueness rule: (col, values), ``col`` the code-point-smallest value of the group."""
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    groups = values.groupBy(name_key(col, collation).alias("_k")).agg(
        F.min(col).alias(col), F.count(F.lit(1)).cast("long").alias("values"))
    return groups.filter(F.col("values") >= 2).select(col, "values")


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """One row per required column: (table_name, column_name, null_rows), 0 when none. One scan."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in cols
    ])).alias("r"))
    return stacked.select(F.lit(table_name).alias("table_name"), "r.column_name", "r.null_rows")


def missing_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(column, rows): non-NULL references that equal no parent key, with the child rows that hold them.

    Child rows are counted per key first, so that a key on many rows is one row of the join.
    """
    held = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return held.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                      child_name: str, parent_name: str) -> DataFrame:
    """(child, parent, orphans) for one reference."""
    n = missing_keys(child, column, parent, parent_key).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphans"))
    return n.select(F.lit(f"{child_name}.{column}").alias("child"), F.lit(parent_name).alias("parent"),
                    F.col("orphans").cast("long"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row per table: (table_name, row_count); an empty table gives 0."""
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def non_null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: total_rows and COUNT(col) for each column (empty strings count as values)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count(F.col(c)).alias(c) for c in cols])


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, in no particular order (a quick look; the limit is the feature)."""
    return df.limit(n)


# HLL sketch size: 2^14 buckets, a relative standard error of about 0.8%, so estimates stay well
# inside a 3% bound. Sketches are built per partition and merged, so only sketches are shuffled.
HLL_LG_K = 14


def approx_distinct(c: str, lg_k: int = HLL_LG_K):
    """Estimated distinct non-NULL values of a column (mergeable HyperLogLog sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double")


def approx_distinct_profile(df: DataFrame, cols: Sequence[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """(column_name, approx_distinct) for every column, all sketches built in one scan."""
    agg = df.agg(*[approx_distinct(c, lg_k).alias(c) for c in cols])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct")) for c in cols
    ])).alias("r"))
    return stacked.select("r.column_name", "r.approx_distinct")
