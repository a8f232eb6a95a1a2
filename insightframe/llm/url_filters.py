"""Allow and block rules for page addresses that also hold for their aliases.

Addresses that redirect to each other or name one another as canonical are the same page.
They form connected components, and a block decision for one of them holds for all, unless
an explicit allow rule says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightframe.llm.components import connected_components
from insightframe.session import materialize

#: (verdict, host, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """From the host's end to the query or fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The url without scheme and fragment, by which links find pages; NULL if it has no host."""
    query = F.regexp_extract(url, r"(?s)\A.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), path(url), query))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct ``rule`` and ``verdict`` of the longest rule that fits; NULL if none does.

    A rule fits its host and all subdomains, for paths that begin with its own."""
    longest = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = lambda name, start: ((host == name) | host.endswith("." + name)) & path.startswith(start)
    struct = lambda verdict, name, start: F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
    return F.coalesce(*(F.when(fits(name, start), struct(verdict, name, start)) for verdict, name, start in longest))


def canonical_links(pages: DataFrame) -> DataFrame:
    """``from_url`` and ``to_url`` of the canonical links and immediate refreshes in the pages' HTML.

    Addresses that begin with a slash are completed by the page's own host."""
    tag = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    targets = F.array(F.regexp_extract("html", tag, 1), F.regexp_extract("html", refresh, 1))
    found = pages.select("url", F.explode(F.filter(targets, lambda target: target != "")).alias("target"))
    full = F.when(F.col("target").rlike(r"\A/(?!/)"), F.concat(F.lit("http://"), host(F.col("url")), "target")).otherwise(F.col("target"))
    return found.select(F.col("url").alias("from_url"), full.alias("to_url"))


def judge_pages(pages: DataFrame, redirects: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row a page: ``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    ``redirects`` has ``from_url`` and ``to_url``; canonical links come from ``pages.html``. A page's
    own rule decides. Without one, its aliases do: allow if a rule allows any of them, block
    if rules only block. Pages that no rule reaches are allowed, as are those without a url.
    ``rules`` is a short list that goes into the query itself. Repeated pages stay repeated.
    """
    links = redirects.select("from_url", "to_url").union(canonical_links(pages))
    nodes = connected_components(links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")))
    whole = F.concat(F.lit("://"), "node")
    ruled = nodes.select("component", matching_rule(host(whole), path(whole), rules)["verdict"].alias("verdict"))
    # "allow" sorts before "block", so the minimum gives it precedence
    decided = materialize(ruled.where("verdict IS NOT NULL").groupBy("component").agg(F.min("verdict").alias("decided")), "alias_verdicts")
    aliases = materialize(nodes.join(decided, "component").select("node", "decided").where("decided = 'block'"), "aliases")
    url = F.col("url")
    judged = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("node"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "node", "left")
    return judged.select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", "decided", F.lit("allow")).alias("verdict"))
