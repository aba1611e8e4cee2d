"""Byte-level BPE token ids, computed per word with a bounded cache."""

from __future__ import annotations

import json
from array import array

import tiktoken
from tokenizers import Tokenizer

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 300_000


class _SpacedText(Exception):
    """The text has neighbouring white space, so its words are not independent."""


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies print each byte as one visible character: printable Latin-1 bytes as
    themselves, the others in order from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Ids as ``tokenizers`` gives them for a byte-level BPE file, several times faster.

    A space that stands alone always starts a new word, so words are encoded one by one and their
    ids are kept in a cache, which is emptied when full. Texts with neighbouring white space are
    encoded whole, and texts that name a special token go through ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        symbols = byte_of_symbol()
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = _Words(self.bpe)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return array("I", self.bpe.encode_ordinary(text)).tobytes()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        try:
            tail = b"".join(map(self.words.__getitem__, rest))
        except _SpacedText:
            return array("I", self.bpe.encode_ordinary(text)).tobytes()
        return array("I", self.bpe.encode_ordinary(first)).tobytes() + tail

    def decode(self, ids: list[int]) -> str:
        """The text of ids that ``encode`` gave for a text without special tokens."""
        return self.bpe.decode_bytes(ids).decode()


class _Words(dict):
    def __init__(self, bpe: tiktoken.Encoding):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _SpacedText
        ids = array("I", self.bpe.encode_ordinary(" " + word)).tobytes()
        if len(word) < 40:
            self[word] = ids
        return ids
