"""URL filter: rules for hosts and paths, carried over to redirect and canonical aliases.

The longest rule that fits a URL decides.  URLs without a rule follow their aliases:
redirects and canonical links join addresses into components, and a component that
holds a blocked address is blocked, unless a rule explicitly allows one of its
addresses.  Everything else is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crystalsieve.operators.graph import connected_components


class Rule(NamedTuple):
    """``verdict`` ('allow' or 'block') for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Allow commercial hosts but not the English part of example.com, save its main site; block two languages under net.
DEFAULT_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, with A-Z lower-cased; empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_address(url: Column) -> Column:
    """Host, path and query: the form in which links and pages are compared."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""), query)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows (src, dst) of URLs: each page's canonical link and the target of its refresh redirect."""
    html = F.col(html_col)
    canonical = F.regexp_extract(html, r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>;]+)""", 1)
    targets = pages.select(F.col(url_col).alias("src"), F.explode(F.array(canonical, refresh)).alias("dst")).where("src IS NOT NULL AND dst <> ''")
    root = F.concat(F.regexp_extract("src", r"(?s)^.*?://", 0), url_host(F.col("src")))
    scheme = F.regexp_extract("src", r"(?s)^(.*?:)//", 1)
    absolute = F.when(F.col("dst").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("dst")) \
        .when(F.col("dst").startswith("//"), F.concat(scheme, "dst")) \
        .when(F.col("dst").startswith("/"), F.concat(root, "dst")) \
        .otherwise(F.concat(root, F.regexp_extract(url_path(F.col("src")), "^.*/", 0), "dst"))
    return targets.select("src", F.replace(absolute, F.lit("&amp;"), F.lit("&")).alias("dst"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Rows (``id_col``, host, path, rule, verdict), one for each row of ``urls``.

    ``links`` has URLs (src, dst) that lead to each other's content.  Host and path are
    empty if the URL is null or has no ``://``; such a URL fits no rule and has no alias.
    """
    named = urls.select(F.col(id_col), F.col(url_col).alias("__url"))
    address = url_address(F.col("__url"))
    judged = named.select(id_col, url_host(F.col("__url")).alias("host"), url_path(F.col("__url")).alias("path"), address.alias("address"))
    judged = judged.withColumn("own", longest_rule(F.col("host"), F.col("path"), rules))

    edges = links.select(url_address(F.col("src")).alias("src"), url_address(F.col("dst")).alias("dst")).where("src <> '' AND dst <> ''")
    aliases = connected_components(edges)
    ends = links.select(F.explode(F.array("src", "dst")).alias("url")).where("url IS NOT NULL").select(
        url_address(F.col("url")).alias("node"), longest_rule(url_host(F.col("url")), url_path(F.col("url")), rules).alias("own")).distinct()
    blocked = aliases.join(ends, "node").groupBy("component").agg(
        F.max((F.col("own.verdict") == "block").cast("int")).alias("block"), F.max((F.col("own.verdict") == "allow").cast("int")).alias("allow")) \
        .where("block = 1 AND coalesce(allow, 0) = 0")
    by_alias = aliases.join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit("block").alias("alias_verdict"))
    return judged.join(by_alias, "address", "left").select(
        id_col, "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
