"""Found spans of text: replacing them, and names for working columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or if ``df`` has such a column, the name with as many underscores before it as needed."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_kinds_in_place(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """``text`` with each span (start, end, kind; by start) replaced by its kind in brackets, such as ``[EMAIL]``.

    Where spans overlap, the whole stretch is replaced under the first one's kind.
    """
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def rewritten(text_col: str, prepare: Callable[[], Callable[[str], str]]) -> Column:
    """The text as changed by the function that ``prepare`` makes once for each task; missing texts stay missing."""

    @F.arrow_udf("string")
    def rewrite(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        change = prepare()
        for texts in batches:
            yield pa.array([None if (t := text.as_py()) is None else change(t) for text in texts], pa.string())

    return rewrite(F.col(text_col))
