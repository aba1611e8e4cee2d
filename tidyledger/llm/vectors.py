"""Vectors of whole numbers: matrices, exact inner products, and the dealing of two tables to tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tidyledger.session import freeze

#: Most rows of a task: searched vectors, and queries.
PART_ROWS, BLOCK_ROWS = 32_768, 8_192
#: A task gets no fewer searched vectors than this for the sake of more tasks.
LEAST_ROWS = 2_048
LIMITS = np.iinfo(np.int64)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal length: shorter vectors end in zeros, and what exceeds ``width`` is left out."""
    lists = vectors.combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else lists.chunk(0)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


def width_of(vectors: pa.ChunkedArray) -> int:
    return max((len(v) for v in vectors), default=0)


class Products:
    """Exact inner products with the rows of a matrix of whole numbers.

    Floating point is exact as long as no sum can exceed 2^53. Beyond that Python's whole numbers are
    used, and a product beyond 64 bits becomes the largest or smallest that a score can be.
    """

    def __init__(self, rows: np.ndarray):
        self.rows, self.floats = rows, rows.astype(np.float64)
        self.most = float(np.abs(self.floats).max(initial=0)) * max(1, rows.shape[1])

    def __call__(self, members: np.ndarray | slice, others: np.ndarray) -> np.ndarray:
        """Products of the rows ``members`` with each row of ``others``."""
        floats = others.astype(np.float64)
        if self.most * float(np.abs(floats).max(initial=0)) < 2**53:
            return (self.floats[members] @ floats.T).astype(np.int64)
        exact = self.rows[members].astype(object) @ others.T.astype(object)
        return np.clip(exact, LIMITS.min + 1, LIMITS.max).astype(np.int64)


def dealt(searched: DataFrame, queries: DataFrame) -> PandasCogroupedOps:
    """Both tables cut into parts so that each query meets each searched row in exactly one group.

    Both need ``id``. Groups are bounded, whatever the tables' sizes, and independent of each other, so a lost
    executor costs only its own; nothing passes through the driver but two counts.
    """
    queries = freeze(queries)  # counted and dealt; also keeps its columns apart from those of ``searched``
    tasks = searched.sparkSession.sparkContext.defaultParallelism
    rows = searched.count()
    parts = max(-(-rows // PART_ROWS), min(tasks, -(-rows // LEAST_ROWS)), 1)
    blocks = max(-(-queries.count() // BLOCK_ROWS), 1)
    spread = max(parts * blocks, 4 * tasks)  # a fixed number, or few bytes would end up in few tasks

    def deal(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # All columns count, so that rows with the same id are spread too. Both tables need keys of
        # one type, as equal numbers of different types go to different tasks.
        return (df.withColumn(own, F.pmod(F.xxhash64(*df.columns), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .repartition(spread, "part", "block").groupBy("part", "block"))

    return (deal(searched, "part", parts, "block", blocks)
            .cogroup(deal(queries, "block", blocks, "part", parts)))
