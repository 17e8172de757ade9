"""URL filtering by rules that follow redirects.

Rules allow or block parts of the web by host and path.  A page that no
rule covers may still be another name of one that is: pages tied by
redirects and canonical links form a group, and the group's decisions
reach all its members.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.components import connected_components


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: What becomes of a page that neither a rule nor its group decides.
DEFAULT = "allow"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty where there is none."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, the first of equals; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.host + r.path))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """A page's name in the link graph: the URL without scheme and fragment, the host in lower case."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(F.lit("//"), url_host(url), url_path(url), query))


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source`` and ``target`` address of every canonical link and refresh redirect in the pages' heads.

    Targets without a scheme are read relative to the page's host if they
    start with a slash; other relative targets are left out.
    """
    html, url = pages[html_col], pages[url_col]
    canonical = F.regexp_extract(html, r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(
        html, r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)", 1
    )
    links = pages.select(url.alias("url"), F.explode(F.array(canonical, refresh)).alias("to")).where("to <> ''")
    target = (
        F.when(F.col("to").contains("://"), address(F.col("to")))
        .when(F.col("to").startswith("//"), address(F.concat(F.lit("http:"), "to")))
        .when(F.col("to").startswith("/"), address(F.concat(F.lit("http://"), url_host(F.col("url")), "to")))
    )
    return links.select(address(F.col("url")).alias("source"), target.alias("target")).dropna()


def filter_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``via_alias`` for every row of ``pages``.

    The longest rule that fits a URL decides it.  Otherwise the addresses
    that ``links`` (two columns, as from ``declared_links``) tie to it do:
    if a rule allows one of them the page is allowed, else if a rule
    blocks one it is blocked.  Everything else is allowed.  A null URL, or
    one without ``://``, has an empty host and path and no aliases.  Other
    columns are ignored.
    """
    groups = connected_components(links)
    known = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"]
    # A node has no scheme; the two slashes of its address stand in for one.
    groups = groups.withColumn("node", F.concat(F.lit("http:"), "node")).withColumn("known", known)
    # Of the two verdicts, "allow" is the smaller string, so min() gives it precedence.
    decided = groups.groupBy("component").agg(F.min("known").alias("inherited")).where("inherited is not null")
    aliases = groups.where("known is null").join(decided, "component").select(
        F.expr("substring(node, 6)").alias("alias"), "inherited"
    )

    host, path = url_host(pages[url_col]), url_path(pages[url_col])
    judged = pages.select(
        pages[id_col].alias("id"), host.alias("host"), path.alias("path"), address(pages[url_col]).alias("address"),
        matching_rule(host, path, rules).alias("own"),
    )
    ruled = judged.where("own is not null").withColumn("inherited", F.lit(None).cast("string"))
    others = judged.where("own is null").join(aliases, F.col("address") == F.col("alias"), "left").drop("alias")
    return ruled.unionByName(others).select(
        F.col("id").alias(id_col), "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit(DEFAULT)).alias("verdict"),
        F.col("inherited").isNotNull().alias("via_alias"),
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of all ``pages``, by rule or through the links that their html declares."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return filter_urls(pages, declared_links(pages))
