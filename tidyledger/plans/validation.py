"""Validation of new rows before any write: primary keys, required columns and references."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.quality import missing_keys
from tidyledger.operators.relational import bounded_broadcast
from tidyledger.plans.schema import TableSpec
from tidyledger.session import freeze


def broken_keys(spec: TableSpec, new: DataFrame, stored: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """(rule, value): primary keys repeated among the new rows or stored already, and references
    without a parent row; ``rule`` names the column. Decided once per distinct key, so hot keys cost one row."""
    counts = new.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
    clashing = counts.filter("_n > 1").select(spec.key).unionByName(
        counts.join(stored.select(spec.key), spec.key, "left_semi").select(spec.key))
    found = [(spec.key, clashing)]
    found += [(r.column, missing_keys(new, r.column, parents[r.parent], r.parent_key)) for r in spec.references]
    return reduce(DataFrame.unionByName, [
        keys.filter(F.col(c).isNotNull()).select(F.lit(c).alias("rule"), F.col(c).cast("string").alias("value")).distinct()
        for c, keys in found])


def violation_counts(spec: TableSpec, new: DataFrame, stored: DataFrame,
                     parents: Mapping[str, DataFrame]) -> tuple[int, int]:
    """(new rows, violating new rows): rows that break the table's primary key (NULL, repeated among the
    new rows, or already stored), leave a required column NULL, or reference no parent row (``parents``
    holds the parent tables as they will be after the load). A row breaking several rules counts once.

    Only keys that break a rule join back to the rows; a clean table has none.
    """
    broken = freeze(broken_keys(spec, new, stored, parents))
    bad = F.col(spec.key).isNull()
    for c in spec.required:
        bad = bad | F.col(c).isNull()
    for (rule,) in broken.select("rule").distinct().collect():
        keys = broken.filter(F.col("rule") == rule).select(
            F.col("value").cast(new.schema[rule].dataType).alias(rule), F.lit(True).alias(f"_{rule}"))
        new = new.join(bounded_broadcast(keys), rule, "left")
        bad = bad | F.col(f"_{rule}").isNotNull()
    row = new.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(bad, F.lit(1))).alias("bad")).first()
    return int(row["rows"]), int(row["bad"])
