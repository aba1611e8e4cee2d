"""Personal data in text: fixed patterns, and further spans chosen by boosted trees."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.boosting import BoostedTrees, fit_boosted
from tidyledger.llm.spans import rewritten, with_kinds_in_place

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Begins only where a run of digits does: if its first digit gives no match, no other one does.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Last comes what the trees add.
KINDS = ("email", "ip", "card", "phone", "contact", "number")

Span = tuple[int, int, str]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the digits, every second one from the right doubled, sum to a multiple of ten."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of EMAIL, tried once for each ``@``, from the first character before it that can belong to one."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _email_char(text[start - 1]):
            start -= 1
        if start < at and (m := EMAIL.match(text, start)):
            yield m.span()
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _email_char(c: str) -> bool:
    return c in "._%+-" or c.isascii() and c.isalnum()


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns, leftmost and without overlaps within a kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


#: Generous patterns; what they propose may overlap and is mostly not personal.
GROUP = re.compile(r"[+(]?([0-9]+)")
#: What may stand between two groups of digits of one number.
GAP = re.compile(r"[\x20().:/-]{0,2}")
BEFORE, AFTER = re.compile(rf"[0-9]{GAP.pattern}\Z"), re.compile(rf"{GAP.pattern}[0-9]")
CONTACT = re.compile(r"[A-Za-z0-9._%+-]{2,64}\s?(?:@|\(at\)|\[at\]|\sat\s)\s?[A-Za-z0-9-]{2,63}"
                     r"(?:\s?(?:\.|\(dot\)|\[dot\]|\sdot\s)\s?[A-Za-z0-9-]{2,63}){1,3}")
#: Stands in every match of CONTACT, which takes longer to search.
SIGN = re.compile(r"@|\(at\)|\[at\]|\sat\s")
CUES = {"phone": r"tel|phone|call|mobile|fax|whatsapp|sms|contact|cell", "id": r"ssn|social|passport|card|iban|account",
        "mail": r"mail|write to|reach", "other": r"order|invoice|isbn|price|total|version|serial|ref|part|item|page|lot"}
CUE = {k: re.compile(rf"\b(?:e-?)?(?:{v})", re.IGNORECASE) for k, v in CUES.items()}


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """Every row of neighbouring groups with 7 to 25 digits: of numbers side by side, each one and their mixtures."""
    row: list[tuple[int, int]] = []  # start, and digits up to here, of the rows that may go on
    end = 0
    for m in GROUP.finditer(text):
        n = m.end() - m.start(1)
        if not GAP.fullmatch(text, end, m.start(1)):
            row = []
        end = m.end()
        row = [(a, d + n) for a, d in (*row, (m.start(), 0)) if d + n <= 25]
        yield from ((a, end) for a, d in row if d >= 7)


def features(text: str, start: int, end: int) -> list[float]:
    """Format of ``text[start:end]`` and what stands around it."""
    span, before = text[start:end], text[max(0, start - 30):start]
    digits, spaced = digits_of(span), re.sub(r"\s", " ", span)
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    return [len(span), len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1], span.count("-"),
            span.count(" "), span.count("."), span.count("/"), span.count(":"), span.count("("), span[0] == "+",
            len(digits) > 12 and passes_luhn(digits), "@" in span, "(" in span and "t)" in span, "[" in span,
            " dot " in spaced, " at " in spaced, ". " in spaced, *(bool(c.search(before)) for c in CUE.values()),
            bool(BEFORE.search(before[-3:])), bool(AFTER.match(text, end)),
            text[end:end + 1].isalnum(), before[-1:].isalnum() or before[-1:] in tuple("$€£#.-=")]


#: Made-up forms to learn from: # is a digit, @ one to three letters. The first lists are personal, the second are not.
FORMS = {
    "number": (["(###) ###-####", "###-###-####", "### ### ####", "###.###.####", "0#### ######", "0## #### ####",
                "1-###-###-####", "###-##-####", "## ## ## ## ##", "0#-##-##-##-##", "+1 (###) ###-####",
                "+# ### ### ####", "+## ## #### ####", "+###########", *2 * ["#### #### #### ####", "################"],
                "####-####-####-####", "#### ###### #####"],
               ["####-##-##", "##/##/####", "##:##:##", "################", "########", "###########", "#######",
                "####-####-##", "## ### ###", "#.###.###", "####/####", "978-#-##-######-#", "#### #### ####",
                "##########", "#### ####", "####-##-## ##:##:##", "############", "#############", "##.##.####"]),
    "contact": (["@@@@@@ (at) @@@@@@@ (dot) @@@", "@@@@.@@@@@ [at] @@@@@@ [dot] @@@", "@@@@@## at @@@@@@ dot @@@",
                 "@@@@@@ @ @@@@@@@.@@@", "@@@@@(at)@@@@@@.@@@"],
                ["@@@@ at @@@@. @@@@@", "@@@@@@ at @@@. @@", "@@@@@ at @@@@@@@ . @@@", "@@ at @@.\n@@@@@@", "@@@@@@@@ at @@@@@@@@@. @@@@@@@@"]),
}
LEADS = {True: ["call me: ", "phone ", "my mobile is ", "tel. ", "mail: ", "reach me at ", "", "", ""],
         False: ["order ", "invoice no. ", "total ", "on ", "version ", "ref ", "we met ", "", "", "", "", ""]}


def made_up(form: str, personal: bool, rng: random.Random) -> str:
    """``form`` filled in; what is written like a card number has a right check digit only if it is personal."""
    span = "".join(rng.choice("0123456789") if c == "#" else "".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 4))) if c == "@" else c
                   for c in form.replace(" @ ", "\0")).replace("\0", " @ ")
    if len(digits_of(span)) >= 14 and CARD.fullmatch(span):
        span = next(x for d in rng.sample("0123456789", 10) if passes_luhn(digits_of(x := span[:-1] + d)) == personal)
    return span


def train_finder(examples: int = 4000, seed: int = 7) -> dict[str, BoostedTrees]:
    """One model for each kind of further span, learned from made-up spans in made-up contexts.

    Numbers also stand side by side, some of them beside an IP address. As in a search, only what lies
    outside the fixed patterns' spans counts, and parts and mixtures of numbers are not personal.
    """
    rng, models = random.Random(seed), {}
    for kind, forms in FORMS.items():
        rows, labels = [], []
        for _ in range(examples):
            personal = rng.random() < 0.4
            text = rng.choice(["lorem ipsum ", "ut enim. ", ""]) + rng.choice(LEADS[personal])
            right, cards = set(), bytearray()
            for more in range(rng.choice([1, 1, 2, 3]) if kind == "number" else 1):
                if more:
                    text += rng.choice([" ", " ", ", "])
                    personal = rng.random() < (0.8 if personal else 0.2)
                start, span = len(text), made_up(rng.choice(forms[not personal]), personal, rng)
                text += span
                if personal:
                    right.add((start, len(text)))
                cards = cards.ljust(start, b"\0") + bytes([personal and len(digits_of(span)) >= 14]) * len(span)
            if kind == "number" and rng.random() < 0.2:
                text += " " + ".".join(str(rng.randrange(256)) for _ in range(4))
            text += rng.choice([" ", ".", ", ", "\n"]) + "dolor"
            cards = cards.ljust(len(text), b"\0")
            known = covered(text, pattern_spans(text)) if kind == "number" else bytes(len(text))
            for a, b in numbers(text) if kind == "number" else right or {(start, start + len(span))}:
                # a mixture of two cards that has a right check digit by chance looks like a card
                mixture = (a, b) not in right and cards[a] and cards[b - 1] and passes_luhn(digits_of(text[a:b]))
                if known.find(1, a, b) < 0 and not mixture:
                    rows.append(features(text, a, b))
                    labels.append((a, b) in right)
        models[kind] = fit_boosted(np.array(rows, float), np.array(labels, float))
    return models


def covered(text: str, spans: list[Span]) -> bytearray:
    """For each character 1 if it lies in a span, else 0."""
    taken = bytearray(len(text))
    for a, b, _ in spans:
        taken[a:b] = b"\1" * (b - a)
    return taken


def learned_spans(text: str, known: list[Span], models: dict[str, BoostedTrees]) -> list[Span]:
    """Proposed spans over their kind's threshold, the surest of those that overlap, outside ``known``."""
    taken = covered(text, known)
    proposed = {"number": numbers(text)}
    if SIGN.search(text):
        proposed["contact"] = (m.span() for m in CONTACT.finditer(text))
    sure: list[tuple[float, Span]] = []
    for kind, spans in proposed.items():
        model = models[kind]
        for some in batched((s for s in spans if taken.find(1, *s) < 0), 10_000):
            p = model.probability(np.array([features(text, a, b) for a, b in some], float))
            sure += [(float(p[i]), (*some[i], kind)) for i in np.flatnonzero(p >= model.threshold)]
    found: list[Span] = []
    for _, (a, b, kind) in sorted(sure, key=lambda s: (-s[0], s[1][0])):
        if taken.find(1, a, b) < 0:
            found.append((a, b, kind))
            taken[a:b] = b"\1" * (b - a)
    return found


def all_spans(text: str, models: dict[str, BoostedTrees]) -> list[Span]:
    """The spans of the fixed patterns and those that the models add, by start, then kind."""
    found = pattern_spans(text)
    return sorted(found + learned_spans(text, found, models), key=lambda s: (s[0], KINDS.index(s[2])))


def with_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal",
                       models: dict[str, BoostedTrees] | None = None) -> DataFrame:
    """Add ``out_col``: personal data of each whole text as (kind, start, end), by start, then kind.

    Positions count characters, the end exclusive. Spans of the fixed patterns are always kept; spans
    that the models choose are added where none of them lies. Missing and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models or train_finder())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for text in texts:
                found = all_spans(text.as_py() or "", shared.value)
                out.append([{"kind": k, "start": a, "end": b} for a, b, k in found])
            yield pa.array(out, kind)

    return docs.withColumn(out_col, scan(F.col(text_col)))


def redacted(docs: DataFrame, text_col: str = "text", models: dict[str, BoostedTrees] | None = None) -> DataFrame:
    """Replace personal data in ``text_col`` by its kind in brackets, such as ``[EMAIL]``.

    Where spans overlap, the whole stretch is replaced under the first one's kind. Missing texts stay
    missing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models or train_finder())

    def prepare() -> Callable[[str], str]:
        chosen = shared.value
        return lambda text: with_kinds_in_place(text, all_spans(text, chosen))

    return docs.withColumn(text_col, rewritten(text_col, prepare))
