"""Page extraction composed from the operators: one row per successful capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.functions.text import full_text
from sitesift.operators import extract as X
from sitesift.session import store_texts
from sitesift.sources.captures import distinct_captures
from sitesift.sources.rules import Rules
from sitesift.sources.tables import is_success


def extracted_pages(pages: DataFrame, rules: Rules, *keep: str) -> DataFrame:
    """Extraction of successful pages (capture_id, url, html, ...), computed once.

    Columns: capture_id, the ``keep`` columns of the pages, title, title_source, strategy, container_tag, text_length,
    body_text, too_short, images, table_content.
    """
    model = X.with_containers(X.page_model(pages, rules, *dict.fromkeys(("url", *keep))), rules).withColumn("tables", X.tables())
    parts = model.select(
        "capture_id", *keep, X.title().alias("title"), "container", X.main_text().alias("main_text"), "tables", X.images().alias("images"))
    return store_texts(
        parts.withColumn("body_text", X.body_text()).select(
            "capture_id", *keep, "title.title", F.col("title.source").alias("title_source"), "container.strategy",
            F.col("container.tag").alias("container_tag"), F.col("container.text_len").alias("text_length"),
            "body_text", (F.char_length("body_text") < 10).alias("too_short"), "images", X.table_content().alias("table_content"),
        )
    )


def extract_page(raw: DataFrame, rules: Rules) -> DataFrame:
    """One row per distinct capture: title, body_text, images, table_content, ok.

    Failed captures (and pages whose extraction yields nothing) get null title and body, an empty
    image list and null table text; a bad page never stops the job.
    """
    caps = distinct_captures(raw)
    good = caps.filter(is_success(F.col("status"), F.col("html")))
    ext = extracted_pages(good.select("capture_id", "url", "html"), rules)
    j = caps.select("capture_id").join(ext, "capture_id", "left")
    return j.select(
        "capture_id", "title", "body_text",
        F.coalesce(F.col("images"), F.array().cast("array<string>")).alias("images"),
        "table_content",
        F.coalesce(F.length(F.col("body_text")) > 0, F.lit(False)).alias("ok"),
    )


def page_texts(raw: DataFrame, rules: Rules) -> DataFrame:
    """Extracted pages with ok bodies and their full text (title + ' ' + body).

    Columns: capture_id, seed_id, url, fetched_at, title, body_text, images, table_content, full_text. Captures without
    an id are left out.
    """
    caps = distinct_captures(raw.filter(is_success(F.col("status"), F.col("html")) & F.col("capture_id").isNotNull()))
    ext = extracted_pages(caps, rules, "seed_id", "url", "fetched_at")
    return ext.filter(F.length(F.col("body_text")) > 0).select(
        "capture_id", "seed_id", "url", "fetched_at", "title", "body_text", "images", "table_content",
        full_text(F.col("title"), F.col("body_text")).alias("full_text"),
    )
