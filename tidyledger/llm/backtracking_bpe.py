"""Byte-level BPE by longest matches and backtracking, and decoding through a table of offsets."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.byte_bpe import SPLIT, byte_of_symbol

CACHED_WORDS = 100_000
#: Words held at once while a long text is encoded, and tokens while it is decoded.
CHUNK = 100_000
NEVER = 1 << 62


class Merges:
    """The vocabulary as merges: which two tokens each token was joined from, and in which order."""

    def __init__(self, spec: dict):
        symbols = byte_of_symbol()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = {token: i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.token_bytes = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, joined = (vocab[left], vocab[right]), vocab[left + right]
            self.rank_of_pair[pair] = rank
            self.parts.setdefault(joined, (*pair, rank))

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that successively stand at one edge of ``token`` while it is being joined,
        first to last, each with the rank of the merge that ends it."""
        out, ends = [], NEVER
        while True:
            out.append((token, ends))
            if token not in self.parts:
                return out[::-1]
            *parts, ends = self.parts[token]
            token = parts[side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` apart where they meet.

        Replays the merges on both sides of the border in order of rank: the pair is broken if the
        two tokens at the border would be joined before either becomes part of something larger. Of
        equal merges the leftmost comes first.
        """
        lefts, rights = iter(self.edge(left, 1)), iter(self.edge(right, 0))
        (a, a_ends), (b, b_ends) = next(lefts), next(rights)
        while True:
            joined = self.rank_of_pair.get((a, b), NEVER)
            if joined < a_ends and joined <= b_ends and joined != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(lefts)
            else:
                b, b_ends = next(rights)


class _Memo(dict):
    """Values computed at first use; emptied when it holds ``CACHED_WORDS``."""

    def __init__(self, compute, keep=lambda key: True):
        super().__init__()
        self.compute, self.keep = compute, keep

    def __missing__(self, key):
        value = self.compute(key)
        if self.keep(key):
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[key] = value
        return value


class BacktrackingBpe:
    """Ids as ``tokenizers`` gives them for a byte-level BPE file, in time linear in the text.

    A sequence of tokens is the result of BPE exactly if every two neighbours are compatible. So each
    word is covered from left to right by the longest token that fits its predecessor, found by an
    Aho-Corasick automaton; where none fits, the last token is taken back and shortened. A place that
    was given up is never tried again.
    """

    def __init__(self, definition: str):
        self.merges = Merges(json.loads(definition))
        tokens = self.merges.token_bytes
        self.automaton = ahocorasick.Automaton()
        ids = {token: i for i, token in tokens.items()}
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        #: The longest shorter token that begins a token; -1 for single bytes.
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), -1)
                        for i, t in tokens.items()}
        self.size = {i: len(t) for i, t in tokens.items()}
        self.longest = max(self.size.values(), default=0)
        self.merges.token_bytes = {}
        self.fits = _Memo(lambda pair: self.merges.compatible(*pair))
        self.words = _Memo(self.encode_word, lambda word: len(word) < 40)
        self.split = regex.compile(SPLIT)
        special = sorted(self.merges.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def encode_word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")
        found: list[int] = []
        open_at = bytearray(b"\1") * (len(text) + 1)
        at, token = 0, self._longest(text, 0)
        while at < len(text):
            while token != -1:
                stop = at + self.size[token]
                if open_at[stop] and (not found or self.fits[found[-1], token]):
                    break
                token = self.shorter[token]
            if token == -1:  # nothing fits after the last token, so it was too long
                open_at[at] = 0
                token = found.pop()
                at -= self.size[token]
                token = self.shorter[token]
                continue
            found.append(token)
            at = stop
            token = self._longest(text, at) if at < len(text) else -1
        return array("I", found).tobytes()

    def _longest(self, text: str, at: int) -> int:
        return next(self.automaton.iter_long(text[at:at + self.longest]))[1]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        out = []
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                out.append(array("I", [self.merges.special[part]]).tobytes())
                continue
            words = (m.group() for m in self.split.finditer(part)) if len(part) > CHUNK else iter(self.split.findall(part))
            while chunk := b"".join(map(self.words.__getitem__, islice(words, CHUNK))):
                out.append(chunk)
        return b"".join(out)


class OffsetTable:
    """All tokens' bytes in one flat array, and where each token begins."""

    def __init__(self, definition: str):
        merges = Merges(json.loads(definition))
        every = merges.token_bytes | {i: t.encode() for t, i in merges.special.items()}
        sizes = np.array([len(every.get(i, b"")) for i in range(max(every, default=-1) + 1)], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.flat = np.frombuffer(b"".join(every.get(i, b"") for i in range(len(sizes))), np.uint8)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, four bytes each."""
        tokens, out = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(tokens), CHUNK):
            part = tokens[at:at + CHUNK]
            starts = self.offsets[part]
            sizes = self.offsets[part + 1] - starts
            ends = np.cumsum(sizes)
            out.append(self.flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode(errors="replace")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> BacktrackingBpe:
    """One encoder for each worker process, whatever the number of its tasks."""
    return BacktrackingBpe(definition)


@lru_cache(maxsize=1)
def _decoder(definition: str) -> OffsetTable:
    return OffsetTable(definition)


def with_token_ids(df: DataFrame, definition: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text_col`` as bytes, four for each id, least significant first.

    ``definition`` is the text of a byte-level BPE file. Missing text counts as empty and has no ids.
    Strings of special tokens inside a text become those tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _encoder(shared.value)
        for texts in batches:
            yield pa.array([coder.encode(t.as_py() or "") for t in texts], pa.binary())

    return df.withColumn(out_col, encoded(F.col(text_col)))


def with_decoded(df: DataFrame, definition: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add the text of ``ids_col``, as ``with_token_ids`` writes it; missing ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _decoder(shared.value)
        for ids in batches:
            yield pa.array([coder.decode(i.as_py() or b"") for i in ids], pa.string())

    return df.withColumn(out_col, decoded(F.col(ids_col)))
