"""What other pages call a page: the texts of the links that lead to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.functions.text import clean_text, ws_strip
from sitesift.functions.urls import netloc, normalize_url, resolve_url, split_url
from sitesift.operators.extract import ordered_join
from sitesift.operators.html import attr, html_elements
from sitesift.session import materialize, spread_pages

#: Links and texts of a page meet in blocks of so many tokens.
BLOCK = 64


def anchor_texts(pages: DataFrame) -> DataFrame:
    """The text inside every <a href> that has any: capture_id, pos, href, text.

    pages: capture_id (unique), html. Text nodes are stripped and joined by one space. A link that is never closed
    ends with the closed element around it. A link looks for its texts in the blocks of tokens that it covers,
    so long pages with many links do not compare every link with every text.
    """
    elements = html_elements(spread_pages(pages.select("capture_id", "html")))
    is_link = (F.col("kind") == "start") & (F.col("tag") == "a")
    end = F.when(F.col("matched") | F.col("self_closing"), F.col("end")).otherwise(F.coalesce("around", "page_end"))
    parts = materialize(
        elements.select(
            "capture_id", "pos", F.when(is_link, end).alias("end"), F.when(is_link, ws_strip(attr("href"))).alias("href"),
            F.when(F.col("kind") == "text", F.col("piece")).alias("piece"),
        ).filter("href != '' or piece != ''")
    )
    first, last = F.floor(F.col("pos") / BLOCK), F.floor(F.col("end") / BLOCK)
    links = parts.filter("href is not null").select(
        "capture_id", F.col("pos").alias("link"), "end", "href", F.explode(F.sequence(first, last)).alias("block")
    )
    texts = parts.filter("piece is not null").select("capture_id", "pos", "piece", first.alias("block"))
    inside = links.join(texts, ["capture_id", "block"]).filter("pos > link and pos < end")
    return inside.groupBy("capture_id", F.col("link").alias("pos"), "href").agg(ordered_join(F.col("pos"), F.col("piece"), " ").alias("text"))


def link_texts(pages: DataFrame, captured: DataFrame) -> DataFrame:
    """url, link_text, pages, hosts, captured: one row for each text by which other pages link to a url.

    pages: capture_id, url, norm_url (unique), html. captured: url of every page held. Texts are cleaned and in
    lower case; links without any text, of a page to itself, or to other schemes than http and https are left
    out. ``pages`` and ``hosts`` count who uses the text. Start pages have links from nearly everywhere: their
    rows are counted host by host first, in partial sums.
    """
    found = anchor_texts(pages).join(pages.select("capture_id", "url", "norm_url"), "capture_id").select(
        F.col("norm_url").alias("src_url"), normalize_url(resolve_url(F.col("url"), F.col("href"))).alias("url"),
        F.lower(ws_strip(clean_text(F.col("text")))).alias("link_text"),
    )
    kept = found.filter((F.col("link_text") != "") & (F.col("url") != F.col("src_url")) & split_url(F.col("url"))["scheme"].isin("http", "https"))
    by_host = kept.distinct().groupBy("url", "link_text", netloc(F.col("src_url")).alias("host")).agg(F.count("*").alias("pages"))
    counts = by_host.groupBy("url", "link_text").agg(F.sum("pages").alias("pages"), F.count("*").alias("hosts"))
    return counts.join(captured.select("url", F.lit(True).alias("held")), "url", "left").select(
        "url", "link_text", "pages", "hosts", F.coalesce("held", F.lit(False)).alias("captured")
    )
