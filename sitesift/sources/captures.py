"""Captured pages: replay removal, success test, normalised URL and first-fetch choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.functions.urls import normalize_url
from sitesift.session import spread_pages
from sitesift.sources.tables import is_success


def distinct_captures(raw: DataFrame) -> DataFrame:
    """One row per capture_id. Replayed rows are exact copies, so any copy may stay.

    Spark sorts rows with strings to find the copies. Html is therefore dealt by capture_id first: a task then sorts
    its share of the pages, not once more all that it reads from a file, which can be a row group of a GB.
    Page extraction reuses this partitioning without another shuffle.
    """
    return (spread_pages(raw) if "html" in raw.columns else raw).dropDuplicates(["capture_id"])



def successful_pages(raw: DataFrame) -> DataFrame:
    """Distinct successful captures with their normalised URL: the input of page extraction."""
    ok = raw.filter(is_success(F.col("status"), F.col("html")))
    return distinct_captures(ok).withColumn("norm_url", normalize_url(F.col("url")))


def first_fetches(raw: DataFrame) -> DataFrame:
    """Per normalised URL, the successful capture fetched first (ties: smallest capture_id).

    Columns: url, capture_id, fetched_at, fetches (distinct successful captures of the url).
    A url has few captures, so grouping by url is balanced even when one site is hot.
    """
    ok = (
        raw.filter(is_success(F.col("status"), F.col("html")))
        .select("capture_id", "fetched_at", normalize_url(F.col("url")).alias("url"))
        .dropDuplicates(["capture_id"])
    )
    return ok.groupBy("url").agg(
        F.min(F.struct("fetched_at", "capture_id")).alias("first"),
        F.count("*").alias("fetches"),
    ).select(
        "url",
        F.col("first.capture_id").alias("capture_id"),
        F.col("first.fetched_at").alias("fetched_at"),
        "fetches",
    )
