"""Exact top-k search by inner product with two cover trees."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.vectors import LIMITS, Products, dealt, matrix, width_of

#: Points in a leaf: one matrix product compares two leaves, which costs less than descending further.
LEAF = 256
LONELY = 16
SHARD_ROWS = 8192
SHRINK = 1.5
NO_ID, NO_SCORE = LIMITS.max, LIMITS.min


class Node:
    """Points within ``radius`` of ``center``: a leaf, or covered by children of smaller radius."""

    def __init__(self, points: np.ndarray, members: np.ndarray, center: int):
        self.members, self.center = members, points[center]
        away = np.sqrt(((points[members] - self.center) ** 2).sum(1))
        self.radius, self.norm = float(away.max()), float(np.sqrt((self.center**2).sum()))
        self.children: list[Node] = []
        if len(members) <= LEAF or self.radius == 0:
            return
        scale, rest, alone = self.radius / SHRINK, members, []
        missed = 0
        while len(rest) and missed < LONELY:
            near = away <= scale
            missed = missed + 1 if near.sum() <= LEAF // 8 else 0
            if missed:
                alone.append(rest[near])
            else:
                self.children.append(Node(points, rest[near], center))
            rest = rest[~near]
            if len(rest):
                center = rest[0]
                away = np.sqrt(((points[rest] - points[center]) ** 2).sum(1))
        lonely = np.concatenate([*alone, rest])
        for at in range(0, len(lonely), LEAF):  # far from each other, as most points of many dimensions are
            self.children.append(Node(points, lonely[at:at + LEAF], lonely[at]))


class TopK:
    """The best ``k`` candidates of each query so far, higher scores first, then smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.products, self.k = ids, Products(vectors), k
        self.tree = Node(self.products.floats, np.arange(len(ids)), 0)
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.full((len(ids), k), NO_ID)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with all candidates, but for pairs of nodes that cannot change a result.

        No inner product between two nodes exceeds that of their centers by more than the radii
        allow; a pair is left out if that stays under the worst kth score of the query node.
        """
        stack = [(np.inf, self.tree, Node(vectors.astype(np.float64), np.arange(len(ids)), 0))]
        while stack:
            most, queries, node = stack.pop()
            if most < self.scores[queries.members, -1].min():
                continue
            if not queries.children and not node.children:
                self._compare(queries.members, ids[node.members], vectors[node.members])
                continue
            if node.children and (node.radius >= queries.radius or not queries.children):
                pairs = [(queries, c) for c in node.children]
            else:
                pairs = [(c, node) for c in queries.children]
            # rounding must not prune a tie, so bounds get a little more
            bounds = [float(q.center @ c.center) + q.norm * c.radius + c.norm * q.radius + q.radius * c.radius
                      + 1e-3 + 1e-9 * (q.norm + q.radius) * (c.norm + c.radius) for q, c in pairs]
            stack += [(bounds[i], *pairs[i]) for i in np.argsort(bounds)]

    def _compare(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.products(rows, vectors)
        scores[self.ids[rows][:, None] == ids[None, :]] = NO_SCORE
        better = (scores >= self.scores[rows, -1:]) & (scores > NO_SCORE)  # equal scores may have smaller ids
        row, column = better.any(1), better.any(0)
        if not row.any():
            return
        rows, ids = rows[row], ids[column]
        scores = np.hstack([self.scores[rows], scores[np.ix_(row, column)]])
        found = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        found[scores == NO_SCORE] = NO_ID
        best = np.lexsort((found, ~scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(found, best, 1)


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Searches one part of the candidates for one block of queries."""

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        if len(candidates) and len(queries):
            width = width_of(queries["vector"])
            best = TopK(queries["id"].to_numpy(), matrix(queries["vector"], width), k)
            ids, vectors = candidates["id"].to_numpy(), matrix(candidates["vector"], width)
            for first in range(0, len(ids), SHARD_ROWS):  # later trees profit from what earlier ones found
                best.search(ids[first:first + SHARD_ROWS], vectors[first:first + SHARD_ROWS])
            row, _ = at = np.nonzero(best.scores > NO_SCORE)
            found = [best.ids[row], best.found[at], best.scores[at]]
        return pa.table([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    return search


def quantized(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256,
              others: tuple[str, ...] = ()) -> DataFrame:
    """``id`` and ``vector`` of whole numbers, floor(scale x component), and the columns ``others``.

    Rows without id, without vector, or with a missing or non-finite component are left out.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        *others)


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector`` (whole numbers). A query never finds rows with its own id;
    ties go to the smaller id; a query with fewer candidates has fewer rows. Of several queries with
    one id only that with the least vector is searched for; repeated candidates each count. Vectors
    of unequal length meet as if the shorter ended in zeros. Both tables are dealt to tasks of bounded
    size, each of which returns ``k`` rows a query at most.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    found = dealt(candidates.select("id", "vector"), queries).applyInArrow(
        _search(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
