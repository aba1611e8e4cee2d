"""Text expressions: bounded strings, envelope trimming and name equality."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name equality used for staff names: canonically equivalent forms (NFC/NFD) are equal, case and
# trailing spaces are ignored, accents and leading spaces count. ICU's case-insensitive,
# right-trimming collation compares so inside the JVM, but also takes characters for equal that only
# look alike or don't show (full-width letters, superscripts, no-break and zero-width spaces, ligatures).
DEFAULT_COLLATION = "UNICODE_CI_RTRIM"

# Letters of alphabets with case and their accents, without ligatures and the like, and Korean
# syllables and their parts: of these, the collation takes none for equal but for case and composition.
_PLAIN_LETTERS = r"[a-z\u1100-\u11FF\uAC00-\uD7A3\u00C0-\u024F\u0300-\u034E\u0350-\u052F\u1E00-\u1FFF&&[^\u00DF\u00E6\u0153\u0133\u0140\u0149\u017F\u01C4-\u01CC\u01F1-\u01F3\u1E9A-\u1E9F]]+"


def _composed_characters() -> tuple[str, str]:
    """Every character that Unicode can spell as several, with the first of these, and then the others."""
    first, rest = {}, set()
    for c in map(chr, range(0x30000)):
        if unicodedata.decomposition(c)[:1] not in ("", "<"):
            first[c], *others = unicodedata.normalize("NFD", c)
            rest.update(others)
    return "".join(first) + "".join(sorted(rest - first.keys())), "".join(first.values())


_COMPOSED, _FIRST_PARTS = _composed_characters()

_ENVELOPE_BLANKS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_text(c: Column | str, max_len: int | None) -> Column:
    """Keep the first ``max_len`` code points; NULL stays NULL."""
    c = _col(c)
    return c if max_len is None else F.substring(c, 1, max_len)


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (a decomposed accent counts as its own code point)."""
    return F.char_length(_col(c))


def name_key(c: Column | str, collation: str | None = DEFAULT_COLLATION) -> Column:
    """A comparison key for names: equal keys mean equal names. ``None`` means exact (binary) text.

    Beside the collated name stands the name's outline: each run of plain letters as one ``x``, every
    other character as it is, but without its accents. Names that the collation merges wrongly differ
    there; names that only compose their characters differently don't.
    """
    c = _col(c)
    if collation is None:
        return c
    outline = F.regexp_replace(F.translate(F.lower(F.rtrim(c)), _COMPOSED, _FIRST_PARTS), _PLAIN_LETTERS, "x")
    return F.when(c.isNotNull(), F.struct(F.collate(c, collation).alias("name"), outline.alias("outline")))


def trim_envelope(c: Column | str) -> Column:
    """Strip spaces, tabs, CR and LF at both ends of a document."""
    return F.trim(_col(c), F.lit(_ENVELOPE_BLANKS))


def wrap_text(c: Column | str, prefix: str, suffix: str) -> Column:
    """``prefix + c + suffix``; NULL in gives NULL out."""
    return F.concat(F.lit(prefix), _col(c), F.lit(suffix))
