"""Comparison of page bodies: what changed between fetches of a url, and which urls share one text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesift.functions.text import WS
from sitesift.functions.urls import netloc


def page_changes(bodies: DataFrame) -> DataFrame:
    """One row for each capture with an earlier one of its url: how its body differs from the last before it.

    bodies: capture_id (unique), url (normalised), fetched_at, body_text. Columns: url, capture_id,
    previous_capture_id, fetched_at, changed, words_added, words_removed. Words are counted as often as they
    stand in a body, their order does not matter.

    Captures are put in order without their texts. Only the words of changed bodies are then counted against
    each other, so no task holds the texts of a url that was fetched very often.
    """
    marked = bodies.select("capture_id", "url", "fetched_at", F.sha2(F.col("body_text").cast("binary"), 256).alias("digest"))
    order = Window.partitionBy("url").orderBy("fetched_at", "capture_id")
    pairs = marked.select(
        "url", "capture_id", F.lag("capture_id").over(order).alias("previous_capture_id"), "fetched_at",
        (F.col("digest") != F.lag("digest").over(order)).alias("changed"),
    ).filter("previous_capture_id is not null")
    changed = pairs.filter("changed").select("capture_id", "previous_capture_id")
    sides = changed.select(F.col("capture_id").alias("pair"), F.explode(F.array(
        F.struct(F.col("capture_id"), F.lit(1).alias("side")), F.struct(F.col("previous_capture_id").alias("capture_id"), F.lit(-1).alias("side"))
    )).alias("s")).select("pair", "s.*")
    words = bodies.select("capture_id", "body_text").join(sides, "capture_id").select(
        "pair", "side", F.explode(F.split("body_text", f"{WS}+")).alias("word")
    ).filter("word != ''")
    surplus = words.groupBy("pair", "word").agg(F.sum("side").alias("more"))
    counts = surplus.groupBy(F.col("pair").alias("capture_id")).agg(
        F.sum(F.greatest("more", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed")
    )
    return pairs.join(counts, "capture_id", "left").select(
        "url", "capture_id", "previous_capture_id", "fetched_at", "changed",
        F.coalesce("added", F.lit(0)).cast("long").alias("words_added"), F.coalesce("removed", F.lit(0)).cast("long").alias("words_removed"),
    )


def same_bodies(bodies: DataFrame) -> DataFrame:
    """Urls whose body another url has as well: url, group_url (the smallest of them), urls, hosts.

    bodies: url (unique), body_text. Texts are compared by their SHA-256 digests, and groups are counted host by
    host first, so one text under a million urls stays a matter of narrow rows and partial sums.
    """
    marked = bodies.select("url", F.sha2(F.col("body_text").cast("binary"), 256).alias("digest"), netloc(F.col("url")).alias("host"))
    by_host = marked.groupBy("digest", "host").agg(F.count("*").alias("urls"), F.min("url").alias("least"))
    groups = by_host.groupBy("digest").agg(F.min("least").alias("group_url"), F.sum("urls").alias("urls"), F.count("*").alias("hosts"))
    return marked.join(groups.filter("urls > 1"), "digest").select("url", "group_url", "urls", "hosts")
