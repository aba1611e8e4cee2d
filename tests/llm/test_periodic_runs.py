"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidyledger.llm import periodic_runs
from tidyledger.llm.periodic_runs import CommonExtensions, find_runs, with_runs


def every_run(words: list, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + p < len(words):
            stop = i
            while stop + p < len(words) and words[stop] == words[stop + p]:
                stop += 1
            if stop - i + p >= max(min_words, min_repeats * p):
                found.setdefault((i, stop - i + p), p)
            i = stop + 1
    return sorted((start, length, p) for (start, length), p in found.items())


pieces = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 9)), max_size=6)


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=4))
def test_finds_every_run(texts):
    texts = [[w for block, times in text for w in block * times] for text in texts]
    found = find_runs([np.array(t, np.int64) for t in texts])
    assert [[tuple(r) for r in f.tolist()] for f in found] == [every_run(t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=2, max_size=120))
def test_common_extensions(words):
    words = [*words, 7]
    i, j = np.triu_indices(len(words), 1)
    expected = [next(n for n in range(len(words)) if words[a + n] != words[b + n]) for a, b in zip(i, j, strict=True)]
    assert CommonExtensions(np.array(words))(i, j).tolist() == expected


def test_pairs_are_compared_in_bounded_groups(monkeypatch):
    words = np.array(([1, 2, 3] * 50 + list(range(9)) * 7 + [5]) * 4)
    whole = find_runs([words, words[:100]])
    monkeypatch.setattr(periodic_runs, "PAIRS", 10)
    assert all((a == b).all() for a, b in zip(whole, find_runs([words, words[:100]]), strict=True))


def test_texts(spark):
    long = "x y z " * 60_000 + "end"
    rows = [(1, "go on\tand on and  on and on and on now"), (2, None), (3, ""), (4, "a a a a a"), (5, "é é é é é é"),
            (5, "é é é é é é"), (None, long)]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, runs int, collapsed int")
    found = [(r.doc_id, [tuple(x) for x in r.periodic.runs], r.periodic.collapsed) for r in with_runs(df).collect()]
    assert found == [(1, [(1, 9, 2)], "go on and now"), (2, [], ""), (3, [], ""), (4, [], "a a a a a"),
                     (5, [(0, 6, 1)], "é"), (5, [(0, 6, 1)], "é"), (None, [(0, 180_000, 3)], "x y z end")]
    assert with_runs(df.limit(0)).collect() == []
