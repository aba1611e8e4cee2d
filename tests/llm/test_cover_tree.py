import math

import numpy as np
import pytest

from tidyledger.llm import cover_tree, vectors


@pytest.mark.parametrize("block_rows", [4096, 9])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(cover_tree, "SHARD_ROWS", 300)
    monkeypatch.setattr(cover_tree, "LEAF", 20)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 16)) * 0.4
    points = (centers[rng.integers(0, 6, 900)] + rng.normal(size=(900, 16)) * 0.05).astype(np.float32)
    points[100:400] = points[100]  # a very common vector
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(points)],
                                  "vec_id long, embedding array<float>, score string")
    whole = cover_tree.quantized(table)
    found = {}
    for r in cover_tree.top_k(whole, whole.where("id % 20 = 0"), 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    x = np.floor(points.astype(float) * 256).astype(np.int64)
    for i in range(0, 900, 20):
        best = sorted((-int(x[i] @ x[j]), j) for j in range(900) if j != i)[:5]
        assert found.pop(i) == {n: (-s, j) for n, (s, j) in enumerate(best, 1)}
    assert not found


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf]), (5, []),
            (6, [1.0, 1.0, 9.0]), (None, [1.0])]
    whole = cover_tree.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(r.id for r in whole.collect()) == [0, 0, 5, 6]
    found = [tuple(r) for r in cover_tree.top_k(whole, whole.where("id = 0")).collect()]
    assert found == [(0, 1, 6, 256 * 256 + 128 * 256), (0, 2, 5, 0)]
    assert cover_tree.top_k(whole, whole.limit(0)).count() == 0
    assert cover_tree.top_k(whole.limit(0), whole).count() == 0


def test_scores_of_large_components_are_exact(spark):
    x = np.random.default_rng(5).integers(-2**31, 2**31, (40, 3))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in cover_tree.top_k(table, table.where("id < 5"), 3).collect()}
    for i in range(5):
        limit = 2**63 - 1
        best = sorted((-min(limit, max(-limit, sum(int(a) * int(b) for a, b in zip(x[i], x[j], strict=True)))), j)
                      for j in range(40) if j != i)[:3]
        assert [found[i, n] for n in (1, 2, 3)] == [(j, -s) for s, j in best]
