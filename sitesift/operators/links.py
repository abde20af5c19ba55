"""Hyperlinks of captured pages and the per-crawl link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesift.functions.text import ws_strip
from sitesift.functions.urls import first_skip_rule, netloc, normalize_url, resolve_url, split_url
from sitesift.operators.html import attr, has_attr, html_tokens
from sitesift.sources.rules import Rules
from sitesift.session import spread_pages


def extract_links(pages: DataFrame) -> DataFrame:
    """Every <a href> of every page in document order, resolved and normalised.

    pages: (capture_id, url, html) of distinct successful captures.
    Columns: capture_id, link_pos, src_url, href, resolved, dst_url.
    Only the tokenizer is needed (no element pairing), so this is a narrow per-page job.
    """
    tokens = html_tokens(spread_pages(pages.select("capture_id", "html")))
    anchors = tokens.filter((F.col("kind") == "start") & (F.col("tag") == "a") & has_attr("href")).select(
        "capture_id", "pos", ws_strip(attr("href")).alias("href")
    ).filter(F.col("href") != "")
    w = Window.partitionBy("capture_id").orderBy("pos")
    anchors = anchors.withColumn("link_pos", (F.row_number().over(w) - 1).cast("int"))
    with_url = anchors.join(pages.select("capture_id", "url"), "capture_id")
    resolved = with_url.select(
        "capture_id", "link_pos", "url", "href", resolve_url(F.col("url"), F.col("href")).alias("resolved")
    )
    return resolved.select(
        "capture_id", "link_pos",
        normalize_url(F.col("url")).alias("src_url"),
        "href", "resolved",
        normalize_url(F.col("resolved")).alias("dst_url"),
    )


def link_graph(seeds: DataFrame, first: DataFrame, links: DataFrame, rules: Rules) -> DataFrame:
    """Followable same-site edges per crawl: seed_id, src_url, dst_url, link_pos (smallest).

    Sources are the seed site's normalised urls, each through its chosen (first successful)
    capture. A link is kept when its target is on the seed's host (case-sensitive, scheme
    ignored), matches no skip rule, and matches the seed's url pattern when there is one.
    The join on host is skew-prone (one site may hold a third of all pages); its other side is one
    or two seed rows per host, so adaptive execution either broadcasts it or splits the hot
    partition.
    """
    s = seeds.select(
        "seed_id", netloc(F.col("start_url")).alias("host"), "url_pattern"
    )
    chosen = links.join(first.select("capture_id"), "capture_id", "left_semi")
    src = chosen.select("src_url", "dst_url", "link_pos", netloc(F.col("src_url")).alias("host"))
    j = src.join(s, "host")
    keep = (
        (netloc(F.col("dst_url")) == F.col("host"))
        & first_skip_rule(F.col("dst_url"), rules.skip_patterns).isNull()
        & (F.col("url_pattern").isNull() | F.expr("dst_url rlike url_pattern"))
    )
    return j.filter(keep).groupBy("seed_id", "src_url", "dst_url").agg(
        F.min("link_pos").cast("int").alias("link_pos")
    )


def url_pattern_filter(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Per seed, every link target found on that seed's site and whether its url pattern keeps it."""
    s = seeds.select("seed_id", netloc(F.col("start_url")).alias("host"), "url_pattern")
    src = links.select(netloc(F.col("src_url")).alias("host"), "dst_url").distinct()
    j = src.join(s, "host").select("seed_id", "dst_url", "url_pattern").distinct()
    return j.select(
        "seed_id", "dst_url",
        (F.col("url_pattern").isNull() | F.expr("dst_url rlike url_pattern")).alias("keep"),
    )


def skip_flags(links: DataFrame, rules: Rules) -> DataFrame:
    """One row per distinct link target: skip and the priority of the first matching rule."""
    urls = links.select(F.col("dst_url").alias("url")).distinct()
    first = first_skip_rule(F.col("url"), rules.skip_patterns)
    return urls.select("url", first.isNotNull().alias("skip"), first.alias("first_rule"))


def skipped_link_reasons(spark_rules: DataFrame, links: DataFrame, rules: Rules) -> DataFrame:
    """Per skip rule (also unused ones): links and distinct targets it removes first."""
    first = first_skip_rule(F.col("dst_url"), rules.skip_patterns)
    hits = links.select("dst_url", first.alias("priority")).filter(F.col("priority").isNotNull())
    counts = hits.groupBy("priority").agg(
        F.count("*").alias("links"), F.countDistinct("dst_url").alias("urls")
    )
    skip_rules = spark_rules.filter(F.col("rule_set") == "skip_url").select("rule_id", "priority", "value")
    return skip_rules.join(F.broadcast(counts), "priority", "left").select(
        "rule_id", "value",
        F.coalesce(F.col("links"), F.lit(0)).cast("bigint").alias("links"),
        F.coalesce(F.col("urls"), F.lit(0)).cast("bigint").alias("urls"),
    )


def link_degrees(links: DataFrame, ok_urls: DataFrame) -> DataFrame:
    """In- and out-degree over distinct (src, dst) edges without self-links, and captured flag."""
    edges = links.select("src_url", "dst_url").filter(F.col("src_url") != F.col("dst_url")).distinct()
    out_deg = edges.groupBy(F.col("src_url").alias("url")).agg(F.count("*").alias("out_links"))
    in_deg = edges.groupBy(F.col("dst_url").alias("url")).agg(F.count("*").alias("in_links"))
    deg = out_deg.join(in_deg, "url", "full")
    return deg.join(ok_urls.select("url", F.lit(True).alias("captured")), "url", "left").select(
        "url",
        F.coalesce(F.col("out_links"), F.lit(0)).cast("bigint").alias("out_links"),
        F.coalesce(F.col("in_links"), F.lit(0)).cast("bigint").alias("in_links"),
        F.coalesce(F.col("captured"), F.lit(False)).alias("captured"),
    )


def broken_links(links: DataFrame, all_urls: DataFrame, ok_urls: DataFrame) -> DataFrame:
    """Same-host http(s) links whose target has no successful capture, with the reason."""
    dst = split_url(F.col("dst_url"))
    pairs = links.filter(
        (netloc(F.col("dst_url")) == netloc(F.col("src_url"))) & dst["scheme"].isin("http", "https")
    ).select("src_url", "dst_url").distinct()
    missing = pairs.join(ok_urls.select(F.col("url").alias("dst_url")), "dst_url", "left_anti")
    seen = all_urls.select(F.col("url").alias("dst_url"), F.lit(True).alias("seen"))
    return missing.join(seen, "dst_url", "left").select(
        "src_url", "dst_url",
        F.when(F.col("seen").isNull(), F.lit("never_captured")).otherwise(F.lit("failed")).alias("reason"),
    )


def external_link_hosts(links: DataFrame) -> DataFrame:
    """Per (source host, other host): http(s) links to the other host and distinct source pages."""
    dst = split_url(F.col("dst_url"))
    ext = links.select(
        netloc(F.col("src_url")).alias("src_host"), dst["netloc"].alias("dst_host"),
        dst["scheme"].alias("scheme"), "src_url",
    ).filter(F.col("scheme").isin("http", "https") & (F.col("dst_host") != "") & (F.col("dst_host") != F.col("src_host")))
    return ext.groupBy("src_host", "dst_host").agg(
        F.count("*").cast("bigint").alias("links"), F.countDistinct("src_url").cast("bigint").alias("pages")
    )
