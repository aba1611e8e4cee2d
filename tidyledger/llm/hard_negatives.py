"""Hard negatives: for each anchor and positive, other-label rows that score nearly as high as the positive."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.cover_tree import Node
from tidyledger.llm.vectors import LIMITS, Products, dealt, matrix, width_of

FOUND = "anchor_id bigint, nth int, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


class WindowSearch:
    """A cover tree over candidates, searched for the best scores inside windows.

    Every candidate gets one more component that brings all to the same length, so they lie on a
    sphere and a node's covering radius is an angle. The angle between anchor and node center, less
    or more that angle, bounds the inner products of all candidates below the node.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        squares = (points**2).sum(1)
        self.length = float(np.sqrt(squares.max()))
        points = np.hstack([points, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])
        nodes = [Node(points, np.arange(len(ids)), 0)]
        self.below, self.leaves, order = [], {}, []
        for at, node in enumerate(nodes):  # grows while it is read
            self.below.append(range(len(nodes), len(nodes) + len(node.children)))
            nodes += node.children
            if not node.children:
                self.leaves[at] = slice(len(order), len(order) + len(node.members))
                order += node.members.tolist()
        self.ids, self.labels, self.products = ids[order], labels[order], Products(vectors[order])
        self.centers = np.array([n.center[:-1] for n in nodes])
        chords = np.array([n.radius for n in nodes]) / max(2 * self.length, 1e-300)
        self.angles = 2 * np.arcsin(np.clip(chords, 0, 1))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and node, the least and greatest inner product that the node can hold."""
        anchors = anchors.astype(np.float64)
        reach = np.sqrt((anchors**2).sum(1))[:, None] * self.length
        between = np.arccos(np.clip(anchors @ self.centers.T / np.maximum(reach, 1e-300), -1, 1))
        slack = 1e-6 * reach + 1e-6  # rounding must not hide a score
        return (reach * np.cos(np.minimum(between + self.angles, np.pi)) - slack,
                reach * np.cos(np.maximum(between - self.angles, 0)) + slack)

    def best(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray, allowed: np.ndarray,
             windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window (low, high) the ``k`` best ``allowed`` (-score, id) with low <= score <= high.

        Nodes are opened from the highest bound down. A node is skipped if it lies outside of every
        window, or below all of the windows' worst kth scores.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors, highest = [low for low, _ in windows], max(high for _, high in windows)
        queue = [(-most[0], 0)]
        while queue:
            bound, at = heappop(queue)
            if -bound < min(floors):
                break
            if not any(least[at] <= high and most[at] >= floor
                       for floor, (_, high) in zip(floors, windows, strict=True)):
                continue
            if self.below[at]:
                for child in self.below[at]:
                    heappush(queue, (-most[child], child))
                continue
            leaf = self.leaves[at]
            scores = self.products(leaf, anchor[None, :])[:, 0]
            near = np.flatnonzero((scores >= min(floors)) & (scores <= highest) & allowed[leaf])
            if not len(near):
                continue
            ids, scores = self.ids[leaf][near], scores[near]
            for w, (_, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= floors[w]) & (scores <= high))
                if len(inside) > k:
                    inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                if len(inside):
                    found[w] = sorted(found[w] + list(zip((-scores[inside]).tolist(), ids[inside].tolist(), strict=True)))[:k]
                    if len(found[w]) == k:
                        floors[w] = -found[w][-1][0]
        return found


def _search(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Searches one part of the candidates for one block of anchors, each with its windows."""

    def search(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = []
        if len(candidates) and len(anchors):
            width = width_of(anchors["vector"])
            tree = WindowSearch(candidates["id"].to_numpy(), candidates["label"].to_numpy(),
                                matrix(candidates["vector"], width))
            vectors = matrix(anchors["vector"], width)
            least, most = tree.bounds(vectors)
            named = zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist(), strict=True)
            for i, (anchor, label, windows) in enumerate(named):
                allowed = (tree.labels == label) & (tree.ids != anchor) if same_label else tree.labels != label
                found = tree.best(vectors[i], least[i], most[i], allowed, [(w["low"], w["high"]) for w in windows], k)
                rows += [(anchor, w["nth"], w["positive_id"], w["positive_score"], vec_id, -score)
                         for w, best in zip(windows, found, strict=True) for score, vec_id in best]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                        ["anchor_id", "nth", "positive_id", "positive_score", "vec_id", "score"])

    return search


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """The highest-scoring other-label rows between two percentages of each positive's score.

    Both tables have ``id``, ``label`` and ``vector`` (whole numbers); a row's score is its inner
    product with the anchor, ties go to the smaller id. An anchor's positives are its ``positives``
    best rows of the same label and another id. For each positive the ``negatives`` best rows of
    another label follow, of those whose score is ``low_percent`` to ``high_percent`` of the
    positive's. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``; a positive without such rows gives none.

    Rows with a missing id, label or vector take no part. Repeated rows each count, but of several
    anchors with one id only the least (by label, then vector) is searched for.
    """
    rows = rows.select("id", "label", "vector").dropna()
    anchors = (anchors.select("id", "label", "vector").dropna().groupBy("id")
               .agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))

    def window(low, high, nth, positive_id, positive_score):
        return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"), nth.cast("int").alias("nth"),
                        positive_id.cast("bigint").alias("positive_id"), positive_score.cast("bigint").alias("positive_score"))

    nothing = F.lit(None)
    whole = anchors.withColumn("windows", F.array(window(F.lit(LIMITS.min + 1), F.lit(LIMITS.max), nothing, nothing, nothing)))
    near = _ranked(dealt(rows, whole).applyInArrow(_search(positives, True), FOUND), positives, "anchor_id")
    score = F.col("score").cast("decimal(25,0)")
    low, high = F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100)
    windows = (near.where(low <= high).groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(window(low, high, F.col("rank"), F.col("vec_id"), F.col("score"))).alias("windows")))
    found = dealt(rows, anchors.join(windows, "id")).applyInArrow(_search(negatives, False), FOUND)
    return _ranked(found, negatives, "anchor_id", "nth").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
