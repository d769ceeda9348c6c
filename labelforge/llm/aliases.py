"""Judge URLs by allow and block rules, and pass block decisions on to aliases of a page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelforge.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_address(url: Column) -> Column:
    """Where a server commonly redirects to: no scheme, ``www.`` or ``m.``, query, ``.html`` or last slash."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.concat(host, F.regexp_replace(url_path(url), r"(/index)?(\.html?)?/*$", ""))


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses that lead to one page.

    Each URL leads to its usual address, to the canonical link in its HTML and to the target of
    a refresh in it.  Relative targets stay on the host.
    """
    canonical = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    own = usual_address(F.col("url"))

    def target(found: Column) -> Column:
        absolute = F.when(found.startswith("/"), F.concat(F.lit("http://"), url_host(F.col("url")), found)).otherwise(found)
        return F.when(absolute.contains("://"), usual_address(absolute))

    return (
        pages.where(F.col("url").contains("://"))
        .select(own.alias("a"), F.explode(F.array_compact(F.array(target(canonical), target(refresh)))).alias("b"))
        .where("a != b")
        .distinct()
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, address`` for every row of ``pages`` (page_id, url, html).

    ``rules`` are pairs such as ``("block", "example.org/en/")``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest that fits decides.  URLs
    without one belong to the pages their aliases lead to: redirects and canonical links connect
    addresses, and a component with a blocked URL is blocked as a whole, unless a rule allows one
    of its URLs.  What no rule reaches is allowed.

    Null URLs and those without ``://`` have an empty host and path, no aliases, and are allowed.
    Repeated rows are judged alike.  Rules are settings, few enough to stand in the plan; a
    column of ``pages`` other than the three is not read.
    """
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):  # the last that fits is the longest
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    known = F.when(F.col("url").contains("://"), usual_address(F.col("url")))
    judged = rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"), known.alias("own"))

    groups = connected_components(alias_links(pages)).withColumnRenamed("node", "own")
    addressed = judged.join(groups, "own", "left").withColumn("address", F.coalesce("component", "own"))
    decided = addressed.where("ruled is not null and address is not null").groupBy("address").agg(
        F.when(F.bool_or(F.col("ruled") == "allow"), "allow").otherwise("block").alias("passed_on")
    )
    return addressed.join(decided, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "passed_on", F.lit("allow")).alias("verdict"), "address"
    )
