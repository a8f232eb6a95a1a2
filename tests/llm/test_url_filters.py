"""Rules, aliases and components on small made-up pages and graphs."""

from __future__ import annotations

import random

from insightframe.llm.components import connected_components
from insightframe.llm.url_filters import RULES, judge_pages

PAGES = [
    (1, "http://www.example.com/en/1", "", "allow", "www.example.com/en/"),
    (2, "http://shop.EXAMPLE.com/en/1?x=1#y", "", "block", "example.com/en/"),
    (3, "http://a.org/1", '<link href="/2" rel="canonical">', "block", None),  # a.org/2 redirects to a blocked page
    (4, "https://a.org/2#top", None, "block", None),
    (5, "http://b.net/es/9", "", "block", "net/es/"),
    (6, "http://b.org/1", "", "allow", None),  # its aliases are allowed and blocked
    (7, "http://other.com/x", "", "allow", "com/"),  # its own rule outranks its alias
    (8, None, None, "allow", None),
    (9, "no scheme/es/", "", "allow", None),
    (10, "http://example.com", "", "allow", None),
    (11, "http://a.org/3", '<meta http-equiv="refresh" content="0;url=http://a.org/1">', "block", None),
    (12, "http://x.network/es/", "", "allow", None),
]
REDIRECTS = [
    ("http://a.org/2", "http://b.net/es/9"),
    ("http://b.org/1", "http://www.example.com/en/1"),
    ("http://b.org/1", "http://c.net/fr/"),
    ("http://other.com/x", "http://d.net/fr/"),
    (None, "http://a.org/2"),
    ("http://a.org/2", "http://a.org/2"),
]


def test_verdicts_reach_aliases(spark):
    pages = spark.createDataFrame([(i, url, html, "x") for i, url, html, *_ in PAGES], "page_id long, url string, html string, host string")
    redirects = spark.createDataFrame(REDIRECTS, "from_url string, to_url string")
    got = {r.page_id: r for r in judge_pages(pages, redirects, RULES).collect()}
    assert {i: (r.verdict, r.rule) for i, r in got.items()} == {i: (verdict, rule) for i, _, _, verdict, rule in PAGES}
    assert (got[2].host, got[2].path) == ("shop.example.com", "/en/1")
    assert (got[8].host, got[8].path, got[9].host, got[9].path) == ("", "", "", "")
    assert judge_pages(pages.limit(0), redirects.limit(0)).collect() == []


def test_components_equal_union_find(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + chain + [(5000 + i, 5000) for i in range(300)]
    parent = {x: x for link in links for x in link}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: find(x) for x in linked}
