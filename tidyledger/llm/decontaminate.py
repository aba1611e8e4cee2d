"""Benchmark items that occur in documents, with up to a given share of edits."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.session import freeze

BLOCK_CHARS = 5_000_000
LEAKS = "array<struct<item_id:bigint,distance:int,end:bigint>>"


def normalized(text: str | None) -> str:
    """Lower case, with white space as single spaces."""
    return " ".join((text or "").lower().split())


class Item(NamedTuple):
    item_id: int | None
    text: str
    budget: int


def cut_pieces(item: Item) -> list[tuple[int, str]]:
    """Budget-plus-one pieces: that many edits leave at least one of them whole."""
    n, parts = len(item.text), item.budget + 1
    cuts = [n * i // parts for i in range(parts + 1)]
    return [(a, item.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def edit_search(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    Myers' bit-parallel recurrence: one column of the distance table is two integers, whose bits say
    where it rises and falls.
    """
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, distance = full, 0, len(pattern)
    best = (distance, 0)
    for j, c in enumerate(text, 1):
        same = at.get(c, 0) | falls
        diagonal = (((same & rises) + rises) ^ rises) | same
        up = falls | (full & ~(diagonal | rises))
        down = rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        rises = down | (full & ~(diagonal | up))
        falls = up & diagonal
        if distance < best[0]:
            best = (distance, j)
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on beyond either end of the part from ``start`` to ``end``."""
    before, after = start > 0 and text[start - 1:start + 1].isalnum(), end < len(text) and text[end - 1:end + 1].isalnum()
    return not before and not after


class ItemIndex:
    """An automaton over the pieces of all items."""

    def __init__(self, items: list[Item]):
        self.items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            for start, piece in cut_pieces(item):
                pieces.setdefault(piece, []).append((number, start + len(piece) - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Items within their budget: number -> (least distance, end of that place in ``text``)."""
        found: dict[int, tuple[int, int]] = {}
        tried = set()
        for end, places in self.automaton.iter(text):
            for number, last in places:
                item, start = self.items[number], end - last
                if found.get(number, (1, 0))[0] == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if text.startswith(item.text, max(start, 0)):
                    if item.budget or stands_alone(text, start, start + len(item.text)):
                        found[number] = (0, start + len(item.text))
                    continue
                low = max(0, start - item.budget)
                distance, stop = edit_search(item.text, text[low:start + len(item.text) + item.budget])
                if distance <= item.budget and distance < found.get(number, (item.budget + 1, 0))[0]:
                    found[number] = (distance, low + stop)
        return found


def benchmark_blocks(benchmark: DataFrame, error_rate: float, block_chars: int) -> Iterator[list[Item]]:
    """All items in lists of about ``block_chars`` characters, each small enough to broadcast."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = [(r.item_id, normalized(r.text)) for r in rows]
        found = [Item(i, t, int(len(t) * error_rate)) for i, t in texts if t]
        if found:
            yield found


def _searcher(shared: Broadcast):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("end", pa.int64())]))

    @F.arrow_udf(LEAKS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(shared.value)
        for texts in batches:
            out = []
            for text in texts:
                found = index.find(normalized(text.as_py()))
                out.append([{"item_id": index.items[n].item_id, "distance": d, "end": e}
                            for n, (d, e) in sorted(found.items())])
            yield pa.array(out, kind)

    return search


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", out_col: str = "leaks",
               error_rate: float = 0.05, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``out_col``: the benchmark items in each text, as (item_id, distance, end).

    An item of n characters is found wherever the text comes within ``error_rate`` x n edits of it;
    case and the kind and amount of white space are ignored, and ``end`` counts characters of the text
    so normalised. Each item is listed once per text, at its closest place. Items too short for a single
    edit are found only as they are, and not inside of longer words. Missing and empty texts take no part.
    ``benchmark`` has ``item_id`` and ``text`` and is broadcast in blocks of bounded size. Each block but
    the last has a pass of its own, whose result is written, so that no task holds two blocks.
    """
    searched, before = docs, None
    for block in benchmark_blocks(benchmark, error_rate, block_chars):
        if before is not None:
            searched = freeze(searched.withColumn(out_col, before))
        leaks = _searcher(docs.sparkSession.sparkContext.broadcast(block))(F.col(text_col))
        before = leaks if before is None else F.concat(out_col, leaks)
    return searched.withColumn(out_col, F.array().cast(LEAKS) if before is None else before)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               error_rate: float = 0.05) -> DataFrame:
    """One row per document and benchmark item found in it: the id, ``item_id``, ``distance``, ``end``."""
    slim = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return with_leaks(slim, benchmark, error_rate=error_rate).select(id_col, F.inline("leaks"))
