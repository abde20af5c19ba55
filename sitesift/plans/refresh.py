"""A collection brought up to date after a re-crawl: of every page the newest version, stored or captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift import schemas
from sitesift.functions.times import stored_seconds
from sitesift.functions.urls import normalize_url
from sitesift.plans.documents import DOC_COLUMNS, DocumentConfig, documents_from_pages
from sitesift.plans.pages import extracted_pages
from sitesift.session import materialize
from sitesift.sources.captures import successful_pages
from sitesift.sources.runs import finish_run, finished_runs, new_run


def refreshed_documents(stored: DataFrame, raw: DataFrame, cfg: DocumentConfig) -> DataFrame:
    """One document for every url, with ``action`` and ``source_id`` before the document's columns.

    stored: documents with line_id. raw: captures. Urls are compared in normalised form, times in whole seconds; a
    stored time that is none counts as the oldest. On equal times a stored document stays, then the smallest id
    wins. ``action`` is 'kept' for a stored document, 'replaced' or 'added' for a capture; ``source_id`` is its
    line_id or capture_id. Only captures later than the stored document of their url are extracted.
    """
    stored = stored.filter("url is not null").withColumn("norm_url", normalize_url(F.col("url")))
    dated = stored.select("norm_url", "line_id", F.coalesce(stored_seconds(F.col("fetched_at")), F.lit(-(2**62))).alias("time"))
    newest = materialize(
        dated.groupBy("norm_url").agg(F.max(F.struct("time", -F.col("line_id"))).alias("m")).select("norm_url", "m.time", (-F.col("m.col2")).alias("line_id"))
    )
    seconds = F.unix_seconds("fetched_at")
    later = materialize(
        successful_pages(raw).join(newest.select("norm_url", "time"), "norm_url", "left").filter(F.col("time").isNull() | (seconds > F.col("time")))
        .select("capture_id", "url", "norm_url", "fetched_at", "html", F.col("time").isNotNull().alias("replaces"))
    )
    bodies = extracted_pages(later.select("capture_id", "url", "html"), cfg.rules).filter("body_text != ''")
    full = later.drop("html").join(bodies, "capture_id")
    best = full.groupBy("norm_url").agg(F.max_by("capture_id", F.struct(seconds, -F.col("capture_id"))).alias("capture_id"))
    chosen = materialize(full.join(best.select("capture_id"), "capture_id", "left_semi"))

    kept = stored.join(newest.select("line_id"), "line_id", "left_semi").join(chosen.select("norm_url"), "norm_url", "left_anti")
    kept = kept.select(F.lit("kept").alias("action"), F.col("line_id").alias("source_id"), F.col("norm_url").alias("url"), *DOC_COLUMNS[1:])
    action = F.when(F.col("replaces"), "replaced").otherwise("added").alias("action")
    new = documents_from_pages(chosen, cfg).join(chosen.select("capture_id", action), "capture_id")
    return kept.unionByName(new.withColumnRenamed("capture_id", "source_id"))


def refresh_collection(stored: DataFrame, raw: DataFrame, cfg: DocumentConfig, path: str) -> str:
    """Write the refreshed collection as a new version under ``path`` and return its folder.

    ``stored`` is the collection to start from; it is used only until ``path`` has a finished version, which then
    takes its place. A version counts once its report (kept, replaced and added documents) is written, so a
    stop midway leaves the collection as it was.
    """
    spark = raw.sparkSession
    current = current_collection(spark, path)
    if current is not None:
        stored = materialize(current.withColumn("line_id", F.monotonically_increasing_id()))
    run = new_run(spark, path)
    documents = materialize(refreshed_documents(stored, raw, cfg))
    documents.select("action", "source_id", "url", "body_text").write.parquet(f"{run}/changes")
    documents.select(*DOC_COLUMNS).write.option("ignoreNullFields", "false").json(f"{run}/documents")
    actions = [F.count_if(F.col("action") == a).alias(a) for a in ("kept", "replaced", "added")]
    finish_run(run, documents.agg(*actions))
    return run


def current_collection(spark: SparkSession, path: str) -> DataFrame | None:
    """The documents of the newest finished version, or None."""
    versions = finished_runs(spark, path)
    return spark.read.schema(schemas.DOCUMENT).json(f"{versions[-1]}/documents") if versions else None
