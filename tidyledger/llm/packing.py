"""Best-fit packing of tokenised documents into sequences of a fixed number of tokens."""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.byte_bpe import ByteBpe
from tidyledger.session import freeze

PIECE = "piece int, start bigint, length int, ids_crc32 bigint, tokens binary"


def read_definition(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenized_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = 1024, end_id: int = 2, keep_tokens: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, cut where they exceed ``capacity``.

    All pieces of a document but the first are exactly ``capacity`` long. Columns: the id, ``piece``,
    ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), and
    ``tokens``, those bytes, if ``keep_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                               ("ids_crc32", pa.int64()), ("tokens", pa.binary())]))

    @F.arrow_udf(f"array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = bpe.encode(text.as_py() or "") + end
                total = len(ids) // 4
                stops = range(total % capacity or capacity, total + 1, capacity)
                pieces = []
                for i, stop in enumerate(stops):
                    start = stops[i - 1] if i else 0
                    part = ids[4 * start:4 * stop]
                    pieces.append((i, start, stop - start, zlib.crc32(part), part if keep_tokens else None))
                rows.append([dict(zip(("piece", "start", "length", "ids_crc32", "tokens"), p, strict=True))
                             for p in pieces])
            yield pa.array(rows, kind)

    pieces = docs.select(F.col(id_col).alias("id"), F.explode(cut(F.col(text_col))).alias("p")).select("id", "p.*")
    return pieces if keep_tokens else pieces.drop("tokens")


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing placement of runs of equal items into gaps.

    ``counts`` has the number of items of each length. From the longest to the shortest, each run of
    equal items is matched with the run of the smallest gaps that hold one; items go to those gaps in
    order of rank, as many to each as fit, the gaps shrink, and what is left of the run goes on to
    the next larger gaps and last to new sequences. Returns rows (length, first rank, first sequence,
    items per sequence, offset); there are at most a few per length and gap, however many items.
    """
    placed, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                bisect.insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = gap // length
            taken = min(left, number * each)
            full, rest = divmod(taken, each)
            placed.append((length, rank, first, each, capacity - gap))
            add(gap - each * length, first, full)
            if rest:
                add(gap - rest * length, first + full, 1)
            add(gap, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + taken, left - taken
    return placed


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The rows are range-sorted by length, a run of equal lengths over as many tasks as it needs, and
    each learns its rank in its run from the runs' counts in each sorted part. Runs of equal lengths
    behave alike, so gaps are matched run by run (``best_fit_runs``): what passes through Spark's
    driver is a count for each length and part, never a row. Each row then finds its place from its
    rank alone, so no two compete for a gap. Offsets in a sequence are gapless from 0.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = freeze(pieces.withColumn("tie", F.xxhash64(*pieces.columns))
                     .repartitionByRange(parts, F.desc("length"), "tie")
                     .sortWithinPartitions(F.desc("length"), "tie").drop("tie")
                     .withColumn("slot", F.monotonically_increasing_id()))
    runs = sorted((r.slot, r.length, r.n) for r in ordered.groupBy(
        F.shiftright("slot", 33).alias("part"), "length").agg(F.min("slot").alias("slot"), F.count("*").alias("n"))
        .collect())
    counts: dict[int, int] = {}
    ranks = []
    for _, length, n in runs:
        ranks.append(counts.get(length, 0))
        counts[length] = ranks[-1] + n
    placed = sorted(best_fit_runs(counts, capacity))
    rank_bits = 62 - capacity.bit_length()  # length and rank share a number
    plan = pieces.sparkSession.sparkContext.broadcast((
        np.array([r[0] for r in runs], np.int64), np.array(ranks, np.int64),
        np.array([(p[0] << rank_bits) + p[1] for p in placed], np.int64),
        np.array([p[1:] for p in placed], np.int64).reshape(-1, 4)))

    @F.arrow_udf("struct<sequence_id:bigint,offset:int>")
    def place(slots: pa.Array, lengths: pa.Array) -> pa.Array:
        first, before, keys, rows = plan.value
        slot, length = slots.to_numpy(zero_copy_only=False), lengths.to_numpy(zero_copy_only=False).astype(np.int64)
        run = np.searchsorted(first, slot, "right") - 1
        rank = before[run] + slot - first[run]
        rank0, sequence, each, offset = rows[np.searchsorted(keys, (length << rank_bits) + rank, "right") - 1].T
        turn, place_in = np.divmod(rank - rank0, each)
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array((offset + place_in * length).astype(np.int32))],
                                          ["sequence_id", "offset"])

    return ordered.withColumn("place", place("slot", "length")).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2, keep_tokens: bool = False) -> DataFrame:
    """Pack every document's tokens into few sequences of at most ``capacity`` tokens.

    One row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` and, if ``keep_tokens``, ``tokens``. Only documents over ``capacity`` are cut. Missing
    and empty texts are documents of the end token alone; rows with a repeated or missing id are
    packed as documents of their own; no rows give no sequences.
    """
    pieces = freeze(tokenized_pieces(docs, definition, id_col, text_col, capacity, end_id, keep_tokens)
                    .withColumn("row", F.monotonically_increasing_id()))
    packed = pack(pieces.drop("tokens"), capacity)
    if keep_tokens:
        packed = packed.join(pieces.select("row", "tokens"), "row")
    return packed.drop("row").withColumnRenamed("id", id_col)
