"""Secrets in text: fixed patterns, and values in a credential context that are hard to guess."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from math import inf, log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.spans import rewritten, with_kinds_in_place
from tidyledger.session import freeze

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A wider context than ASSIGN: more names, values of any characters, and "is" for an equals sign.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code|key)?|pwd|pin|secret|token|bearer|credentials?|auth|api[_-]?key|"""
                     r"""private[_-]?key|access[_-]?key)["']?(?:\s{0,3}[:=]\s{0,3}|\sis\s)["']?([^\s"']{6,})""",
                     re.IGNORECASE | re.ASCII)
KINDS = ("assign", "access", "hex", "guess")
#: Log10 of the guesses above which a value is taken for a secret.
HARD_TO_GUESS = 8.0

#: Words that people put into passwords or write in place of one, most common first.
WORDS = """password admin login welcome letmein qwerty monkey dragon master football baseball sunshine princess
shadow superman iloveyou trustno hello freedom whatever secret token required optional invalid expired missing
none null true false default example sample test changeme unknown user name value string string your enter
please reset forgot wrong correct strong weak hidden empty undefined private public key access auth summer winter
spring autumn love money ninja mustang michael jordan harley ranger hunter killer soccer hockey george charlie
andrew michelle jessica pepper daniel computer internet service server system root guest manager office""".split()
PASSWORD_WORDS = {w: log10(i + 2) for i, w in enumerate(dict.fromkeys(WORDS))}
SHORTEST, LONGEST = 3, 24
WORD = re.compile(rf"(?<![^\W\d_])[^\W\d_]{{{SHORTEST},{LONGEST}}}(?![^\W\d_])")
#: A word counts if at least this share of all words is it, so a dictionary has a million words at most.
LEAST_SHARE = 1e-6
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEY = {a + b for row in ROWS for way in (row, row[::-1]) for a, b in zip(way, way[1:], strict=False)}
DAY, MONTH = "(?:[12][0-9]|3[01]|0?[1-9])", "(?:1[0-2]|0?[1-9])"
DATE = re.compile(rf"(?:19|20)[0-9]{{2}}(?:[-/.]?{MONTH}[-/.]?{DAY})?|{DAY}[-/.]{DAY}[-/.](?:19|20)?[0-9]{{2}}")
DATE_COST = log10(365 * 120)
#: Log10 of the lengths to try for a repeat or a walk.
RUN_COST = 2.0


def word_costs(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Log10 of the guesses for each word of the corpus: the rarer it is, the more.

    A word counts once for each text that holds it outside credential values, so that neither a secret
    nor one long document makes a word common. All texts are counted; words rarer than ``LEAST_SHARE``
    are left out. Missing and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(set(WORD.findall(CONTEXT.sub(" ", text.as_py()).lower())))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["word", "texts"])

    words = freeze(docs.where(F.col(text_col).isNotNull()).select(text_col).mapInArrow(count, "word string, texts bigint")
                   .groupBy("word").agg(F.sum("texts").alias("texts")))
    total = words.agg(F.sum("texts")).first()[0] or 0
    common = words.where(F.col("texts") >= LEAST_SHARE * total).collect()
    return {r.word: log10(total / r.texts) for r in common} | PASSWORD_WORDS


def _char_cost(c: str) -> float:
    """Log10 of the characters to try for one of this kind."""
    return 1.0 if c.isdigit() else log10(26) if c.isalpha() else log10(33)


def guess_cost(value: str, words: Mapping[str, float] = PASSWORD_WORDS, enough: float = inf) -> float:
    """Log10 of the guesses for ``value``, by its cheapest cut into parts.

    Parts are ``words``, dates, repeats of one character, walks over neighbouring keys, and single
    characters tried by brute force. Dynamic programming over the ends of parts finds the cheapest in
    time linear in the length. It stops once every cut costs ``enough``, and returns that.
    """
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)  # positions must stay the same
    cost = [0.0]
    repeat = walk = inf  # the cheapest start, with its first character, of a run of three or more that ends here
    for end in range(1, len(low) + 1):
        last = low[end - 1]
        best = cost[-1] + _char_cost(last)
        begun = cost[end - 3] + _char_cost(low[end - 3]) + RUN_COST if end >= 3 else inf
        repeat = min(repeat, begun) if low[end - 3:end] == 3 * last else inf
        walk = min(walk, begun) if end >= 3 and low[end - 3:end - 1] in NEXT_KEY and low[end - 2:end] in NEXT_KEY else inf
        best = min(best, repeat, walk)
        if last.isalpha():
            for start in range(end - SHORTEST, max(-1, end - LONGEST - 1), -1):
                if cost[start] < best and (word := words.get(low[start:end])) is not None:
                    best = min(best, cost[start] + word + (0.0 if value[start:end].islower() else log10(2)))
        elif last.isdigit():
            for start in range(end - 4, max(-1, end - 11), -1):
                if cost[start] + DATE_COST < best and DATE.fullmatch(low, start, end):
                    best = cost[start] + DATE_COST
        cost.append(best)
        if end % LONGEST == 0 and min(repeat, walk, *cost[-LONGEST:]) >= enough:
            return enough
    return cost[-1]


Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns, leftmost and without overlaps within a kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def guessed_spans(text: str, known: list[Span], words: Mapping[str, float] = PASSWORD_WORDS) -> list[Span]:
    """Values in a credential context that cost too many guesses, unless known spans cover them whole."""
    joined: list[list[int]] = []  # the known spans by start, those that overlap or touch as one
    for start, end, _ in known:
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    found, after = [], 0  # the first of them that ends behind the current value's start
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        while after < len(joined) and joined[after][1] <= start:
            after += 1
        whole = after < len(joined) and joined[after][0] <= start and end <= joined[after][1]
        if not whole and guess_cost(m[1], words, HARD_TO_GUESS) >= HARD_TO_GUESS:
            found.append((start, end, "guess"))
    return found


def all_spans(text: str, words: Mapping[str, float]) -> list[Span]:
    """The spans of the fixed patterns and the values that are hard to guess, by start, then kind."""
    found = pattern_spans(text)
    return sorted(found + guessed_spans(text, found, words), key=lambda s: (s[0], KINDS.index(s[2])))


def with_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets",
                 words: Mapping[str, float] | None = None) -> DataFrame:
    """Add ``out_col``: the secrets of each whole text as (kind, start, end), by start, then kind.

    Positions count characters, the end exclusive. Spans of the fixed patterns are always kept;
    ``guess`` spans are added where a value reaches beyond them, and may overlap them. ``words`` are
    those of ``word_costs``, by default of ``docs`` themselves. Missing and empty texts have no secrets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(word_costs(docs, text_col) if words is None else words)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in all_spans(text.as_py() or "", shared.value)]
                            for text in texts], kind)

    return docs.withColumn(out_col, scan(F.col(text_col)))


def without_secrets(docs: DataFrame, text_col: str = "text", words: Mapping[str, float] | None = None) -> DataFrame:
    """Replace secrets in ``text_col`` by their kinds in brackets, such as ``[ACCESS]``.

    ``words`` are those of ``word_costs``, by default of ``docs`` themselves. Missing texts stay missing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(word_costs(docs, text_col) if words is None else words)

    def prepare() -> Callable[[str], str]:
        common = shared.value
        return lambda text: with_kinds_in_place(text, all_spans(text, common))

    return docs.withColumn(text_col, rewritten(text_col, prepare))
