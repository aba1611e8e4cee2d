"""Allow and block rules for URLs, matched with a trie over host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``host`` holds for itself and all its subdomains, ``path`` for all paths that begin with it."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlTrie:
    """Rules under their reversed host labels (``org``, ``example``), then their path's segments.

    A rule's last segment may be the beginning of a longer one, so it is kept beside the children of
    its node and compared by prefix. The deepest host wins, then the longest path; where an allow and
    a block rule are equal, the block rule wins.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in sorted(rules, key=lambda r: r.verdict):  # allow before block: the later one stays
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("/", {})  # no host label holds a slash
            *segments, last = rule.path.split("/")
            for segment in segments:
                node = node.setdefault((segment,), {})
            node.setdefault("rules", {})[last] = rule

    def find(self, host: str, path: str) -> Rule | None:
        found, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                found = self._longest(node["/"], path) or found
        return found

    @staticmethod
    def _longest(node: dict, path: str) -> Rule | None:
        found = None
        for segment in path.split("/"):
            if ends := node.get("rules"):
                found = max((r for last, r in ends.items() if segment.startswith(last)),
                            key=lambda r: len(r.path), default=found)
            node = node.get((segment,))
            if node is None:
                break
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path: what lies between ``://`` and the first of ``/?#``, and from there to ``?`` or ``#``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path  # bytes.lower() folds A-Z alone


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the host and path of the longest rule that fits, or null; ``verdict`` is that rule's,
    or ``default``. A missing url, or one without ``://``, has an empty host and path and fits no rule.
    The rules are a list in memory, so their trie is no larger than what the caller holds already.
    """
    shared = pages.sparkSession.sparkContext.broadcast(list(rules))
    kind = pa.struct([(c, pa.string()) for c in ("host", "path", "rule", "verdict")])

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = UrlTrie(shared.value)
        for urls in batches:
            out = []
            for url in urls.to_pylist():
                host, path = split_url(url)
                rule = trie.find(host, path)
                out.append({"host": host, "path": path, "rule": rule and rule.name,
                            "verdict": rule.verdict if rule else default})
            yield pa.array(out, kind)

    return pages.select(F.col(id_col), judge(F.col(url_col)).alias("judged")).select(id_col, "judged.*")
