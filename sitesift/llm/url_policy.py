"""Judge urls by allow and block rules, and carry blocks over to other addresses of the same page.

A redirect, or a page's canonical link, says that two addresses stand for one page. Connected addresses
form a component. An address that a rule fits is judged by the longest such rule. One that no rule fits is
blocked if a rule blocks some address of its component and none allows one; otherwise it is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.functions.urls import resolve_url
from sitesift.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """One name for all spellings of an address: without scheme and fragment. Null if it has no host."""
    rest = F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), rest))


def canonical_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The edges ``(source, target)`` from pages to the urls that they name as canonical."""
    tag = F.regexp_extract(html_col, "(?is)<link\\b[^>]*\\brel\\s*=\\s*[\"']?canonical\\b[^>]*>", 0)
    href = F.regexp_extract("tag", "(?is)\\bhref\\s*=\\s*[\"']?\\s*([^\"'\\s>]+)", 1)
    named = pages.where(F.col(html_col).ilike("%canonical%")).select(F.col(url_col).alias("source"), tag.alias("tag"))
    return named.select("source", href.alias("href")).where("href != ''").select(
        "source", resolve_url(F.col("source"), F.col("href")).alias("target")
    )


def explicit_verdicts(addresses: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Return ``(host, path, rule, verdict)`` for the distinct ``(host, path)`` rows that a rule fits.

    A rule ``(verdict, host, path)`` fits its host and all subdomains where the path starts with the
    rule's. The longest rule wins, and of equally long ones an allowing one. Each host is looked up by its
    endings, so the number of rules does not matter.
    """
    spark = addresses.sparkSession
    known = spark.createDataFrame([(h, p, v) for v, h, p in rules], "ending string, start string, verdict string")
    labels = F.split("host", "\\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    hosts = addresses.select("host").distinct().select("host", F.explode(endings).alias("ending")).join(known, "ending")
    fitting = addresses.join(hosts, "host").where(F.col("path").startswith(F.col("start")))
    rule = F.concat("ending", "start")
    best = F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == ALLOW).alias("allows"), rule.alias("rule"), "verdict"))
    return fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], aliases: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` are ``(allow or block, host, path)``; ``aliases`` has the edges ``source`` and ``target``,
    two urls of one page. ``rule`` is null where none fits. A url that is null or has no ``://`` has an
    empty host and path, no aliases, and is allowed. Aliases with such an end are left out. Repeated rows
    are judged one by one; other columns are not read.
    """
    url = F.col(url_col).cast("string")
    asked = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    ends = [
        aliases.select(F.col(c).alias("url")).select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
        for c in ("source", "target")
    ]
    linked = ends[0].unionByName(ends[1]).where("address is not null").distinct()
    explicit = explicit_verdicts(asked.select("host", "path").unionByName(linked.select("host", "path")).distinct(), rules)

    # What the rules say about any address of a component holds for those that no rule fits.
    edges = aliases.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))
    groups = connected_components(edges).withColumnRenamed("node", "address")
    said = linked.join(explicit, ["host", "path"]).join(groups, "address")
    decided = said.groupBy("component").agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocked"), F.bool_or(F.col("verdict") == ALLOW).alias("allowed")
    )
    inherited = groups.join(decided.where("blocked and not allowed").select("component"), "component").select("address", F.lit(BLOCK).alias("inherited"))
    return (
        asked.join(explicit, ["host", "path"], "left").join(inherited, "address", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit(ALLOW)).alias("verdict"))
    )
