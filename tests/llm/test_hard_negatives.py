"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tidyledger.llm import cover_tree, vectors
from tidyledger.llm.hard_negatives import WindowSearch, hard_negatives


def by_brute_force(rows, anchors, positives=5, negatives=3):
    out = []
    for anchor, label, x in anchors:
        scored = sorted((-int(np.dot(x.astype(object), y.astype(object))), i, other) for i, other, y in rows)
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            out += [(anchor, i, n, j, -p, -s) for n, (s, j, _) in enumerate(near, 1)]
    return out


@pytest.mark.parametrize("largest", [90, 3_000_000_000 // 4])
def test_equals_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(vectors, "PART_ROWS", 150)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 9)
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(5, 6))
    x = (centers[rng.integers(0, 5, 600)] + rng.normal(size=(600, 6)) * 0.2) * largest
    x = np.floor(x).astype(np.int64)
    x[100:250] = x[100]  # a very common vector
    labels = rng.integers(0, 3, 600)
    labels[7] = 9  # an anchor without positives
    rows = [(i, int(labels[i]), x[i]) for i in range(600)]
    table = spark.createDataFrame([(i, a, v.tolist(), "x") for i, a, v in rows], "id long, label int, vector array<long>, rank string")
    found = [tuple(r) for r in hard_negatives(table, table.where("id % 20 = 0 or id = 7")).collect()]
    assert len(found) > 100
    assert sorted(found) == sorted(by_brute_force(rows, [r for r in rows if r[0] % 20 == 0 or r[0] == 7]))


def test_nodes_outside_of_windows_are_skipped(monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF", 20)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(40, 8)) * 1000
    x = np.floor(centers[np.arange(4000) % 40] + rng.normal(size=(4000, 8))).astype(np.int64)
    tree = WindowSearch(np.arange(4000), np.zeros(4000), x)
    least, most = tree.bounds(x[:1])
    compared = []
    products = tree.products
    tree.products = lambda members, others: compared.append(members.stop - members.start) or products(members, others)
    scores = x @ x[0]
    high = int(np.sort(scores)[2500])
    best = tree.best(x[0], least[0], most[0], np.ones(4000, bool), [(high // 2, high)], 3)[0]
    assert [-s for s, _ in best] == sorted(scores[scores <= high].tolist())[:-4:-1]
    assert sum(compared) < 1000


def test_odd_rows(spark):
    rows = [(0, 1, [4]), (0, 1, [4]), (1, 1, [5, 7]), (1, 1, [5, 7]), (2, 2, [3]), (3, 2, []), (4, None, [3]), (5, 2, None), (None, 2, [4])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    found = sorted(tuple(r) for r in hard_negatives(table, table.where("id = 0")).collect())
    assert found == [(0, 1, 1, 2, 20, 12), (0, 1, 1, 2, 20, 12)]
    assert hard_negatives(table, table.limit(0)).collect() == []
    assert hard_negatives(table.limit(0), table).collect() == []
