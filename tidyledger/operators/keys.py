"""Dense surrogate keys without moving a table to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.session import freeze

_POS_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row position in its low 33 bits


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table (one aggregate; only one value reaches the driver)."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def assign_keys(df: DataFrame, key: str, order_by: Sequence[str], start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start+1, start+2, ...`` with no gaps, in ascending ``order_by`` (NULLs first,
    text in code-point order). ``order_by`` must make rows unique, so the numbering does not
    depend on input order or partitioning.

    The rows are range-partitioned and sorted within partitions; each row's position in its
    partition plus the number of rows in all earlier partitions is its rank. The partitioned rows
    are frozen first, so the counts and the rows cannot disagree. Only one count per partition is
    gathered and broadcast, so the work stays distributed at any size.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_BITS)))
    )
    placed = freeze(placed)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over it is tiny whatever the table size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = placed.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.lit(start) + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return keyed.select(key, *[c for c in df.columns if c != key])
