"""Relational building blocks: distinct rows, set difference, lookups and parent matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.text import DEFAULT_COLLATION, name_key

# Small sides are broadcast only when their rows are checked to take at most this many bytes as text.
BROADCAST_MAX_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only if its rows take at most ``max_bytes``; otherwise leave the join to a shuffle.

    Measuring is one aggregate over all tasks, so pass frozen or cheap DataFrames.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def spread_evenly(df: DataFrame, *by: str) -> DataFrame:
    """Spread rows over all cores if one input split holds over twice its share of them.

    A file with a single row group puts all its rows in one split, however many splits it has. Rows
    go by the hash of ``by``, or in turn without it; input that is spread already is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    rows, busiest = (df.groupBy(F.spark_partition_id().alias("_part")).count()
                     .agg(F.sum("count"), F.max("count")).first())
    if not rows or busiest * cores <= 2 * rows:
        return df
    return df.repartition(max(cores, df.rdd.getNumPartitions()), *by)


def known_if_empty(df: DataFrame) -> DataFrame:
    """``df``, with a plan that shows it if there are no rows, so that joins and unions with it cost nothing."""
    return df.filter(F.lit(False)) if df.isEmpty() else df


def default_null(c: Column | str, value) -> Column:
    """``c`` with NULL replaced by ``value`` (``ISNULL``)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(value))


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every column in ``cols`` is not NULL (empty strings pass)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT cols``: whole-row distinct, NULLs equal, text exact.

    Rows of one key that differ anywhere all stay, so conflicts remain visible.
    """
    return df.select(*cols).distinct()


def except_existing(source: DataFrame, target: DataFrame) -> DataFrame:
    """Set difference with NULLs equal and the result deduplicated (``EXCEPT``).

    Both sides are tagged, unioned and grouped on all columns; a group is kept when only the
    source contributes. One shuffle does both the deduplication and the difference (grouping
    treats NULLs as equal), with map-side partial aggregation, instead of a distinct followed by
    a null-safe anti-join on the same columns.
    """
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("_side")).unionByName(
        target.select(*cols, F.lit(0).alias("_side")))
    return tagged.groupBy(*cols).agg(F.min("_side").alias("_side")).filter(F.col("_side") == 1).select(*cols)


def new_keys(source: DataFrame, target: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key does not occur in ``target`` (the unmatched side of a merge)."""
    keys = [key] if isinstance(key, str) else list(key)
    return source.join(target.select(*keys).distinct(), keys, "left_anti")


def merge_insert_only(source: DataFrame, target: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows a ``MERGE ... WHEN NOT MATCHED THEN INSERT`` adds: distinct source rows whose key is not
    in the target. Target rows are never updated; two distinct source rows of one new key both
    come back (a key violation for the checks to report)."""
    return new_keys(source.distinct(), target, key)


def dedupe_text(df: DataFrame, col: str, collation: str | None = DEFAULT_COLLATION) -> DataFrame:
    """(col, kept): every distinct non-NULL value with the value kept for its group, the
    code-point-smallest of the values equal to it under ``collation``.

    Exact duplicates are removed first by a hash aggregate; only distinct values reach the
    collated grouping, which is sort-based. Hashes are never used as text keys.
    """
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    keyed = values.withColumn("_k", name_key(col, collation))
    kept = keyed.groupBy("_k").agg(F.min(col).alias("kept"))
    return keyed.join(kept, "_k").select(col, "kept")


def union_roles(df: DataFrame, roles: Sequence[str], alias: str = "staff_name") -> DataFrame:
    """Distinct non-NULL values pooled from several name columns, compared exactly.

    One scan of ``df``: the roles are unpivoted, then a hash aggregate with map-side combine
    keeps each spelling once.
    """
    pooled = df.select(F.explode(F.array(*[F.col(r) for r in roles])).alias(alias))
    return pooled.filter(F.col(alias).isNotNull()).distinct()


def _lookup(df: DataFrame, dim: DataFrame, on: str, name_col: str, key_col: str, alias: str,
            how: str, collation: str | None) -> DataFrame:
    d = dim.select(name_key(F.col(name_col), collation).alias("_lk"), F.col(key_col).alias(alias))
    joined = df.join(d, name_key(df[on], collation) == d["_lk"], how)
    return joined.drop("_lk")


def lookup_required(df: DataFrame, dim: DataFrame, on: str, name_col: str, key_col: str, alias: str,
                    collation: str | None = None) -> DataFrame:
    """Swap a name for its key; a NULL or unknown name drops the row (inner join)."""
    return _lookup(df, dim, on, name_col, key_col, alias, "inner", collation)


def lookup_optional(df: DataFrame, dim: DataFrame, on: str, name_col: str, key_col: str, alias: str,
                    collation: str | None = None) -> DataFrame:
    """Attach a name's key, keeping the row with a NULL key when the name is NULL or unknown."""
    return _lookup(df, dim, on, name_col, key_col, alias, "left", collation)


def attach_parent(df: DataFrame, parent: DataFrame, on: Sequence[str], key: str) -> DataFrame:
    """Attach the parent key by equal ``on`` columns. Many-to-many: a child row is repeated for
    every matching parent, and a NULL in ``on`` matches nothing."""
    return df.join(parent.select(*on, key), list(on), "inner")


def scope_to_batch(child: DataFrame, parent: DataFrame, batch: DataFrame, key: str,
                   on: Sequence[str]) -> DataFrame:
    """Child rows whose parent matches some batch row on ``on``: two semi-joins, rows unchanged.

    Restricting stored rows to the ones a batch can touch keeps set differences against a
    large stored table proportional to the batch.
    """
    on = list(on)
    touched = require_values(batch.select(*on), on).distinct()
    parents = parent.select(key, *on).join(touched, on, "left_semi").select(key)
    return child.join(parents, key, "left_semi").select(*child.columns)
