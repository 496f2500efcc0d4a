"""URL filters whose decisions also reach the aliases of a blocked page.

Pages that redirect to each other, or name each other as the canonical address, are
one document under several urls.  Connected components over these links join them,
and a page without a rule of its own is blocked if any url of its component is.
A rule of the page's own always decides, so an explicit allow takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfplan.llm.components import connected_components

#: (host, path prefix, verdict)
Rule = tuple[str, str, str]
_TAG = r"""(?is)<(?:link|meta)\b[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_key(url: Column) -> Column:
    """The address without its scheme and fragment, which don't change the document; null without a host."""
    host = url_host(url)
    return F.when(host != "", F.concat(host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)))


def _matches(rule: Rule, host: Column, path: Column) -> Column:
    name, prefix, _ = rule
    return ((host == name) | host.endswith("." + name)) & path.startswith(prefix)


def apply_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits host and path; both null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Of two rules of equal length, the one given first wins.
    """
    host, path = F.col("host"), F.col("path")
    longest = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    named = [F.when(_matches(rule, host, path), F.struct(F.lit(rule[0] + rule[1]).alias("rule"), F.lit(rule[2]).alias("verdict")))
             for rule in longest]
    best = F.coalesce(*named) if named else F.lit(None).cast("struct<rule:string,verdict:string>")
    return rows.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "verdict": F.col("_best.verdict")}).drop("_best")


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for each canonical link and each refresh redirect in the html of ``pages``.

    A relative address is resolved against the page's host.
    """
    tags = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(_TAG), F.lit(0))).alias("tag"))
    value = r"""\s*=\s*["']?\s*([^"'\s>]+)"""
    canonical = F.when(F.col("tag").rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""),
                       F.regexp_extract("tag", r"(?i)\bhref" + value, 1))
    refresh = F.when(F.col("tag").rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""),
                     F.regexp_extract("tag", r"""(?i)\burl""" + value, 1))
    target = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract("url", r"(?s)^(.*?://)", 1)
    return tags.select("url", target.alias("target")).where("target <> ''").select(
        "url", F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), F.col("target")))
        .when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("/"), F.concat(scheme, url_host(F.col("url")), F.col("target")))
        .otherwise(F.concat(F.regexp_extract("url", r"(?s)^(.*?://[^?#]*/|.*?://[^/?#]*)", 1), F.lit("/"), F.col("target")))
        .alias("target"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add host, path, rule, verdict and reason to each row of ``urls`` (column ``url``).

    ``links`` holds the redirects and canonical links (url, target).  The verdict is
    that of the longest fitting rule; without one, ``block`` if a url of the same
    component is blocked by a rule, else ``allow``.  ``reason`` is ``rule``,
    ``alias`` or ``default``.  A null url, or one without ``://``, has empty host and
    path, fits no rule and has no aliases.
    """
    own = ["host", "path", "rule", "verdict", "reason"]
    judged = apply_rules(
        urls.drop(*own).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}), rules)
    edges = links.select(url_key(F.col("url")).alias("a"), url_key(F.col("target")).alias("b"))
    groups = connected_components(edges)
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    parts = F.regexp_extract(F.col("node"), r"(?s)^([^/?#]*)([^?#]*)", 1), F.regexp_extract(F.col("node"), r"(?s)^([^/?#]*)([^?#]*)", 2)
    blocked = apply_rules(groups.withColumns({"host": parts[0], "path": parts[1]}), rules).where("verdict = 'block'")
    aliases = groups.join(blocked.select("component").distinct(), "component", "left_semi").select(F.col("node").alias("_key"))
    return (
        judged.withColumn("_url", url_key(F.col("url")))
        .join(aliases.withColumn("_blocked", F.lit(True)), F.col("_url") == F.col("_key"), "left")
        .withColumn("reason", F.when(F.col("verdict").isNotNull(), "rule").when(F.col("_blocked"), "alias").otherwise("default"))
        .withColumn("verdict", F.coalesce("verdict", F.when(F.col("_blocked"), "block").otherwise("allow")))
        .drop("_url", "_key", "_blocked")
    )
