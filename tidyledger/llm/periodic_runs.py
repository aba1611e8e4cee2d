"""Periodic runs: stretches of text that repeat the same few words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every difference modulo 13 occurs between two members of this set.
COVER, MODULUS = np.array([0, 1, 3, 9]), 13
#: Words searched together: several short texts, or one long text.
BATCH_WORDS = 1 << 17
#: Pairs of places compared at once.
PAIRS = 1 << 20


def _sync_offsets() -> np.ndarray:
    """For two places modulo 13, the fewest steps after which both stand on members of the cover."""
    out = np.full((MODULUS, MODULUS), MODULUS)
    for step in reversed(range(MODULUS)):
        rest = (COVER - step) % MODULUS
        out[np.ix_(rest, rest)] = step
    return out


SYNC = _sync_offsets()


def _names(blocks: np.ndarray) -> np.ndarray:
    """A number for each row, equal for equal rows only."""
    odd = np.random.default_rng(13).integers(1 << 62, size=blocks.shape[1], dtype=np.int64) * 2 + 1
    mixed = blocks.astype(np.int64) @ odd
    order = np.argsort(mixed, kind="stable")
    new = np.diff(mixed[order]) != 0
    same = np.flatnonzero(~new)
    if (blocks[order[same]] != blocks[order[same + 1]]).any():  # two rows share a hash
        return np.unique(blocks, axis=0, return_inverse=True)[1].ravel()
    names = np.empty(len(blocks), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(new)])
    return names


class CommonExtensions:
    """How many words two places of a sequence have in common, for many pairs of places at once.

    Only suffixes that start on the difference cover are sorted. A few words are compared until both
    places stand on the cover; from there the sorted suffixes tell the common length, up to the last
    few words. The sequence must end in a value that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        size = len(words)
        self.words = np.concatenate([words, words.min() - 1 - np.arange(2 * MODULUS)])
        firsts = [np.arange(start, size, MODULUS) for start in COVER]
        self.first_of = np.zeros(MODULUS, np.int64)
        self.first_of[COVER] = np.cumsum([0, *map(len, firsts[:-1])])
        windows = np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)
        levels = [_names(windows[np.concatenate(firsts)])]
        count = len(levels[0])
        while levels[-1].max() < count - 1:  # double the compared length until all suffixes differ
            rank, step = levels[-1], 1 << (len(levels) - 1)
            after = np.zeros(count, np.int64)
            after[:-step] = rank[step:]
            levels.append(np.unique(rank * count + after, return_inverse=True)[1])
        self.rank = levels[-1]
        order = np.empty(count, np.int64)
        order[self.rank] = np.arange(count)
        a, common = order[:-1].copy(), np.zeros(max(count - 1, 0), np.int32)
        b = order[1:].copy()
        for level in reversed(range(len(levels) - 1)):
            equal = levels[level][a] == levels[level][b]
            for part in (a, b, common):
                part[equal] += 1 << level
        self.least = [common]  # minima over stretches of 1, 2, 4, ... neighbours
        while (half := 1 << (len(self.least) - 1)) * 2 <= len(common):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _step(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words from ``i`` and ``j``, at most ``most`` (up to 13), compared one by one."""
        out, on = np.zeros(len(i), np.int64), np.flatnonzero(most > 0)
        for step in range(1, MODULUS + 1):
            on = on[self.words[i[on] + step - 1] == self.words[j[on] + step - 1]]
            if not len(on):
                break
            out[on] = step
            on = on[most[on] > step]
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        to_cover = SYNC[i % MODULUS, j % MODULUS]
        out = self._step(i, j, to_cover)
        on = np.flatnonzero(out == to_cover)
        i, j = i[on] + to_cover[on], j[on] + to_cover[on]
        ranks = np.sort([self.rank[self.first_of[x % MODULUS] + x // MODULUS] for x in (i, j)], axis=0)
        low, width = ranks[0], ranks[1] - ranks[0]
        level = np.frexp(width)[1] - 1
        blocks = np.empty(len(on), np.int64)
        for lev in np.unique(level):
            at = np.flatnonzero(level == lev)
            least = self.least[lev]
            blocks[at] = np.minimum(least[low[at]], least[low[at] + width[at] - (1 << lev)])
        whole = blocks * MODULUS
        out[on] += whole + self._step(i + whole, j + whole, np.full(len(on), MODULUS))
        return out


def find_runs(texts: list[np.ndarray], min_words: int = 6, min_repeats: int = 4) -> list[np.ndarray]:
    """For each sequence of word numbers (0 or more), its runs as rows (start, length, period).

    A run of period p and at least ``min_repeats`` periods holds a place on the grid of every
    (min_repeats - 1) x p words that equals the word p later. From each such place the common
    extensions to both sides give the whole run. All grids together have about n log n places.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    if not sizes.sum():
        return [np.zeros((0, 3), np.int64) for _ in texts]
    ends = -1 - np.arange(len(texts) + 1, dtype=np.int64)  # each differs from every other value
    words = np.concatenate([ends[:1], *(x for t, end in zip(texts, ends[1:], strict=True) for x in (t, [end]))])
    starts = np.cumsum(np.concatenate([[1], sizes[:-1] + 1]))
    forward, backward = CommonExtensions(words), CommonExtensions(words[::-1])
    periods = np.where(sizes >= min_words, sizes // min_repeats, 0)
    text = np.repeat(np.arange(len(texts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    spacing = period * (min_repeats - 1)
    places = (sizes[text] - period + spacing - 1) // spacing
    found, before = [np.zeros((0, 4), np.int64)], np.concatenate([[0], np.cumsum(places)])
    first = 0
    while first < len(places):
        stop = max(first + 1, int(np.searchsorted(before, before[first] + PAIRS, "right")) - 1)
        own = np.repeat(np.arange(first, stop), places[first:stop])
        i = starts[text[own]] + spacing[own] * (np.arange(len(own)) - (before[own] - before[first]))
        p = period[own]
        like = np.flatnonzero(words[i] == words[i + p])
        i, p, own = i[like], p[like], own[like]
        right = forward(i, i + p)
        left = backward(len(words) - i, len(words) - i - p)  # from the words before both places
        length = left + p + right
        long = length >= np.maximum(min_words, min_repeats * p)
        found.append(np.stack([text[own], i - left - starts[text[own]], length, p], 1)[long])
        first = stop
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # the same stretch is also found with multiples of its period
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    return np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(texts))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without every repetition after a run's first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _searched(texts: list[list[bytes]], min_words: int, min_repeats: int) -> pa.Array:
    numbers: dict[bytes, int] = {}
    runs = find_runs([np.array([numbers.setdefault(w, len(numbers)) for w in t], np.int64) for t in texts],
                     min_words, min_repeats)
    flat = np.concatenate(runs)
    rows = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)], dtype=np.int32), rows)
    short = pa.array([_collapsed(t, r).decode() for t, r in zip(texts, runs, strict=True)], pa.string())
    return pa.StructArray.from_arrays([listed, short], ["runs", "collapsed"])


def with_runs(df: DataFrame, text_col: str = "text", out_col: str = "periodic", min_words: int = 6,
              min_repeats: int = 4) -> DataFrame:
    """Add a struct of ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space, numbered from 0. A run is a stretch of words
    that repeats its first ``period`` words at least ``min_repeats`` times (the last time perhaps in
    part), is at least ``min_words`` long, and can't be extended. ``runs`` lists (start, length,
    period) by start, then period; ``collapsed`` is the text with only the first period of every run,
    its words joined by single spaces. Missing text counts as empty: no runs, an empty text.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out, group, size = [], [], 0
            for text in texts:
                words = (text.as_py() or "").encode().split()
                if group and size + len(words) > BATCH_WORDS:
                    out.append(_searched(group, min_words, min_repeats))
                    group, size = [], 0
                group.append(words)
                size += len(words)
            if group:
                out.append(_searched(group, min_words, min_repeats))
            yield pa.concat_arrays(out) if out else pa.array([], searched_type)

    searched_type = pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                               ("collapsed", pa.string())])
    return df.withColumn(out_col, searched(F.col(text_col)))
