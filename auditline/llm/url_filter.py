"""URL filtering with block decisions that follow redirects and canonical links.

A blocked address often lives on under other spellings that lead to it. Addresses joined by
redirect or canonical links form one group, found as connected components; a block rule on any
of them blocks all, except those that an allow rule names.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditline.llm.components import connected_components

_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&#]*&?"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A to Z in lower case; empty without ``://`` and for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does.

    Rules are settings of the job, not data: they become part of the expression, longest first.
    """
    match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        match = F.when(fits, value).otherwise(match)
    return match


def absolute_url(link: Column, page: Column) -> Column:
    """The address that ``link`` means on the page of address ``page``; null if empty or ``page`` has no ``://``.

    ``link`` is often a search through a whole page. As the variable of a lambda it is computed
    once, not again in each of the tests that resolve it.
    """
    return F.transform(F.array(link), lambda found: _resolved(found, page))[0]


def _resolved(link: Column, page: Column) -> Column:
    part = lambda pattern: F.regexp_extract(page, rf"(?s)^([^:/?#]+:)(//[^/?#]*)({pattern})", 3)
    scheme, site = (F.regexp_extract(page, r"(?s)^([^:/?#]+:)(//[^/?#]*)", i) for i in (1, 2))
    path, rest = (F.regexp_extract(link, r"(?s)^([^?#]*)(.*)", i) for i in (1, 2))
    folder = F.when(part("[^?#]*/") == "", "/").otherwise(part("[^?#]*/"))
    path_from_root = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    # a closing . or .. names a folder
    steps = F.split(F.regexp_replace(path_from_root, r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(
        F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when((F.coalesce(link, F.lit("")) == "") | (site == ""), None)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("#"), F.regexp_replace(page, "(?s)#.*$", ""))
        .when(path == "", F.concat(scheme, site, part("[^?#]*"), rest))
        .otherwise(F.concat(scheme, site, F.lit("/"), F.array_join(walked, "/"), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links of ``pages`` (``url``, ``html``) as edges ``a`` to ``b``.

    Taken are a page's canonical link, its refresh to another address, and the address servers
    redirect it to: over https, without fragment, tracking parameters and closing slash.
    Relative addresses are resolved against the page's own.
    """
    canonical = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\brel=["']?canonical)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    has = lambda word: F.lower("html").contains(word)
    plain = F.regexp_replace(F.regexp_replace("url", "#.*$", ""), _TRACKING, "")
    plain = F.regexp_replace(F.regexp_replace(plain, "[?&]$", ""), "^http://", "https://")
    plain = F.regexp_replace(plain, "(?<=[^/])/$", "")
    named = [F.when(has("canonical"), canonical), F.when(has("http-equiv"), refresh)]
    targets = F.array(*(absolute_url(link, F.col("url")) for link in named), plain)
    return (
        pages.where("url IS NOT NULL").select(F.col("url").alias("a"), F.explode(targets).alias("b"))
        .where(F.col("b").contains("://") & (F.col("a") != F.col("b"))).distinct()
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest fitting rule decides. Without one, a page is blocked if any address linked
    with its own, however far, is blocked by a rule; else it is allowed. ``links`` has edges
    ``a`` to ``b`` between addresses. Null addresses and those without ``://`` have an empty host
    and path and are allowed unless linked to a blocked one. Repeated rows are judged alike;
    columns of ``pages`` with the four names are replaced.
    """
    groups = connected_components(links)
    own = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)
    blocked = groups.where(own["verdict"] == "block").select("component").distinct()
    spread = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("_node"))
    parts = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    judged = pages.drop(*parts, "rule", "verdict").withColumns(parts)
    judged = judged.withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(spread, F.col("url") == F.col("_node"), "left")
    by_link = F.when(F.col("_node").isNotNull(), "block").otherwise("allow")
    return judged.withColumns(
        {"rule": F.col("_match.rule"), "verdict": F.coalesce(F.col("_match.verdict"), by_link)}
    ).drop("_match", "_node")
