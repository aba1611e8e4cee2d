import random
import re

import numpy as np
import pytest
import xxhash

from tidyledger.llm import simhash
from tidyledger.llm.components import component_labels


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "one", "One two\tTHREE", "a b c d", "É a b c d e É f g", "x " * 99])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def groups(ids_and_values, radius):
    """Smallest id reachable, by comparing all pairs."""
    best = {i: i for i, _ in ids_and_values}
    changed = True
    while changed:
        changed = False
        for i, v in ids_and_values:
            for j, w in ids_and_values:
                if (v ^ w).bit_count() <= radius and best[j] < best[i]:
                    best[i], changed = best[j], True
    return best


def made_up_values(rng, centers=12, copies=12):
    out = []
    for _ in range(centers):
        value = rng.getrandbits(64)
        for _ in range(copies):
            out.append(value)
            for _ in range(rng.randrange(7)):
                value ^= 1 << rng.randrange(64)
    return list(dict.fromkeys(out))


def test_tree_search_links_what_comparing_all_pairs_links():
    values = made_up_values(random.Random(5))
    found = simhash.link_within(np.array(values, np.uint64), 4)
    expected = groups(list(enumerate(values)), 4)
    same = {(int(found[i]) == int(found[j])) == (expected[i] == expected[j]) for i in expected for j in expected}
    assert same == {True}


@pytest.mark.parametrize("shard_rows", [4096, 7])
def test_links_connect_the_same_groups(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    values = [v - (1 << 64) if v >> 63 else v for v in made_up_values(random.Random(6))]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4)
    label = {r.node: r.label for r in component_labels(links).collect()}
    expected = groups([(v, v & (1 << 64) - 1) for v in values], 4)
    assert {v: label.get(v, v) for v in values} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {r.node: r.label for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(9, text), (4, text + " end"), (9, text), (None, text), (5, None), (3, ""), (8, "something else entirely here now")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 4), (3, 3), (4, 4), (5, 3), (8, 8), (9, 4), (9, 4)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
