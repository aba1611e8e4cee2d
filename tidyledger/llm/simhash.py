"""SimHash near-duplicates: fingerprints, links within a Hamming radius, and their groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.components import component_labels
from tidyledger.llm.spans import unused_name
from tidyledger.session import freeze

LEAF = 16
SHARD_ROWS = 4096


def fingerprint(text: str, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of ``text``: bit i is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased, words are split at ASCII white space, and repeated shingles count each
    time. A text with fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.encode().lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    line = b" ".join(words)
    after = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *after]
    stops = after[shingle_words - 1:] or after[-1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(stops), 50_000):
        hashes = b"".join([digest(line[a:b - 1], seed)
                           for a, b in zip(starts[at:], stops[at:at + 50_000], strict=False)])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(stops)).tobytes())


def with_fingerprint(df: DataFrame, text_col: str = "text", out_col: str = "fingerprint",
                     shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """Add the SimHash of ``text_col`` as a signed 64-bit integer; missing text counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py() or "", shingle_words, seed) for t in texts],
                                    np.uint64).view(np.int64))

    return df.withColumn(out_col, hashed(F.col(text_col)))


def link_within(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of its group's first member, groups being chains of links.

    The fingerprints form a BK-tree: a node's children are keyed by their integer distance to it.
    All members descend together, each following only the edges within the radius of its own
    distance to the node. Small subtrees are leaves, compared at once.
    """
    group = np.arange(len(values))

    def join(members: np.ndarray) -> None:
        found = np.unique(group[members])
        if len(found) > 1:
            group[np.isin(group, found)] = found[0]

    stack = [(np.arange(len(values)), np.arange(len(values)))]
    while stack:
        tree, seekers = stack.pop()
        if len(tree) <= LEAF:
            near = np.bitwise_count(values[tree][:, None] ^ values[seekers][None, :]) <= radius
            for i in np.flatnonzero(near.sum(1) > 1):
                join(seekers[near[i]])
            continue
        root, tree = tree[0], tree[1:]
        to_root = np.bitwise_count(values[seekers] ^ values[root]).astype(np.int16)
        join(np.append(seekers[to_root <= radius], root))
        edges = np.bitwise_count(values[tree] ^ values[root]).astype(np.int16)
        for edge in np.unique(edges):
            follow = seekers[np.abs(to_root - edge) <= radius]
            if len(follow):
                stack.append((tree[edges == edge], follow))
    return group


def fingerprint_links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct values of column ``fingerprint`` within ``radius`` bits.

    Cut into radius + 2 blocks, two fingerprints within the radius agree on at least two whole
    blocks. Each pair of blocks therefore deals the fingerprints to shards, each searched by its own
    BK-tree. Of every shard only the links that hold its groups together are returned, never all
    pairs. A shard over ``SHARD_ROWS`` is cut into parts, and every two parts are searched together,
    so that a large group of near copies spreads over many tasks.
    """
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)])).alias("shard")).select("fingerprint", "shard.*")
    crowded = (keyed.groupBy("blocks", "bits").count().where(F.col("count") > SHARD_ROWS)
               .select("blocks", "bits", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (keyed.join(crowded, ["blocks", "bits"], "left")
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .groupBy("blocks", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))

    @F.arrow_udf("array<bigint>")
    def heads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shards in batches:
            out = []
            for shard in shards:
                values = shard.values.to_numpy(zero_copy_only=False)
                out.append(values[link_within(values.view(np.uint64), radius)])
            yield pa.array(out, pa.list_(pa.int64()))

    return (dealt.select("members", heads("members").alias("heads"))
            .select(F.explode(F.arrays_zip("members", "heads")).alias("link"))
            .select(F.col("link.members").alias("a"), F.col("link.heads").alias("b"))
            .where("a <> b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 4,
                    shingle_words: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the
    smallest id that can be reached over links, the document's own included. Equal fingerprints are
    merged before any comparison. Rows with a repeated id stay separate rows; a row without id takes
    part, and a group in which no row has an id gets a null ``component_id``.
    """
    hashed = freeze(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                     shingle_words=shingle_words).select("id", "fingerprint"))
    distinct = freeze(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = component_labels(fingerprint_links(distinct, radius))
    rooted = (distinct.join(groups, distinct.fingerprint == groups.node, "left")
              .select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 4,
                         shingle_words: int = 4) -> DataFrame:
    """Keep one row of each group of near copies, with all its columns: that with the smallest id.

    Rows without id stay only where their group has no other; of fully repeated rows one stays.
    """
    key = F.struct(F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    name = unused_name(docs, "key")
    keyed = docs.withColumn(name, key)
    groups = near_duplicates(keyed.select(F.col(name).alias("key"), F.col(text_col).alias("text")), "key", "text", radius,
                             shingle_words)
    kept = groups.where("key = component_id").select(F.col("key").alias(name)).distinct()
    return keyed.join(kept, name).dropDuplicates([name]).select(docs.columns)
