"""URL filters whose decisions reach every alias of a URL.

Rules name a host and a beginning of a path, and allow or block. A rule fits its
host and all subdomains; the longest fitting rule decides. URLs without a rule
take the decision of their aliases: redirects and canonical links join URLs into
connected components, where one explicitly allowed URL allows the rest, else one
blocked URL blocks them, else they are allowed.

Null URLs, and those without ``://``, have an empty host and path, fit no rule
and have no aliases. Repeated URLs are judged alike. Rules and links are tables
of any size and are only joined on equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgshred.llm.components import connected_components

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that name a visit and not a page.
VISIT_PARAMETERS = ["utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "ref", "fbclid", "gclid"]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return F.coalesce(_lower_ascii(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_form(url: Column) -> Column:
    """The URL that serves the same page: without fragment, visit parameters, or slash at the end."""
    plain = F.regexp_replace(url, r"(?s)#.*$", "")
    plain = F.regexp_replace(plain, r"(?<=[?&])(?:" + "|".join(VISIT_PARAMETERS) + r")=[^&]*(?:&|$)", "")
    return F.regexp_replace(F.regexp_replace(plain, r"[?&]+$", ""), r"(?<=[^:/])/$", "")


def absolute(target: Column, url: Column) -> Column:
    """A link's target as a whole URL; ``url`` is that of the page that has the link."""
    scheme, site = F.regexp_extract(url, "^([^:/?#]*:)//", 1), F.regexp_extract(url, "^([^:/?#]*://[^/?#]*)", 1)
    folder = F.regexp_extract(url, "^[^:/?#]*://[^/?#]*((?:/[^/?#]*(?=/))*)", 1)
    return (
        F.when((target == "") | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(site, folder, F.lit("/"), target))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` between URLs of one page: its canonical form, canonical link tag and redirect tag."""
    tag = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    html = F.coalesce("html", F.lit(""))
    tagged = [absolute(F.regexp_extract(html, pattern, 1), F.col("url")) for pattern in (tag, refresh)]
    others = F.array(canonical_form(F.col("url")), *tagged)
    links = pages.select(F.col("url").alias("a"), F.explode(others).alias("b"))
    return links.where(F.col("a").contains("://") & F.col("b").contains("://") & (F.col("a") != F.col("b")))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for each distinct URL that a rule fits; ``rules`` has ``host, path, verdict``."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    hosts = urls.select("url").distinct().withColumn("host", url_host(F.col("url"))).where("host != ''")
    ending = hosts.withColumn("labels", labels).select("url", url_path(F.col("url")).alias("url_path"), F.explode(ends).alias("host"))
    fits = ending.join(rules, "host").where(F.startswith("url_path", "path"))
    rule = F.concat("host", "path")
    best = fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "verdict")).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page; ``links`` has URLs ``a, b`` that are aliases."""
    urls = pages.select("page_id", "url")
    decided = fitting_rules(urls.select("url").union(links.select("a")).union(links.select("b")), rules)
    aliases = connected_components(links)
    groups = (
        aliases.join(decided, aliases["node"] == decided["url"]).groupBy("component")
        .agg(F.min("verdict").alias("inherited"))  # 'allow' sorts before 'block'
    )
    inherited = aliases.join(groups, "component").select(F.col("node").alias("url"), "inherited")
    judged = urls.join(decided, "url", "left").join(inherited, "url", "left")
    return judged.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"),
    )
