import re

from hypothesis import given
from hypothesis import strategies as st

from tidyledger.llm.url_filter import Rule, UrlTrie, judge_urls, split_url

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/es/"), Rule("block", "a.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"), Rule("allow", "b.a.org", "/es/x"),
         Rule("allow", "a.org", "/es/"), Rule("block", "b.a.org", "/")]


def plain_find(host, path):
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fitting, key=lambda r: (r.host.count("."), len(r.path), r.verdict == "block"), default=None)


@given(st.lists(st.sampled_from(["a", "b", "org", "com", ""]), max_size=4).map(".".join),
       st.sampled_from(["", "/", "/es", "/es/", "/es/x/y", "/en/1", "/en/12/", "/en/2", "/fr/", "/de/", "//es/"]))
def test_trie_finds_the_longest_rule(host, path):
    assert UrlTrie(RULES).find(host, path) == plain_find(host, path)


@given(st.text("aÉ:/?#.K", max_size=14))
def test_urls_split_as_described(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url, re.DOTALL)
    fold = {ord("K"): "k"}
    assert split_url(url) == ((m[1].translate(fold), m[2]) if m else ("", ""))


def test_odd_urls(spark):
    rows = [(1, "HTTP://X.Org/a?b"), (2, None), (None, "no scheme"), (3, "http://x.org"), (3, "s://c.com/de/#f")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, verdict string")
    found = [tuple(r) for r in judge_urls(pages, RULES).collect()]
    assert found == [(1, "x.org", "/a", "org/", "allow"), (2, "", "", None, "allow"), (None, "", "", None, "allow"),
                     (3, "x.org", "", None, "allow"), (3, "c.com", "/de/", "com/de/", "block")]
    assert judge_urls(pages.limit(0), RULES).count() == 0
