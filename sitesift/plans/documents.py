"""The document job: captured pages in, new collection documents out.

Order of work (the costly step last):
1. known urls of the collection (and of earlier output) form the resume set;
2. successful captures whose normalised url is known are dropped *before* extraction;
3. the remaining captures are extracted; per url the first capture by (fetched_at, capture_id)
   with a non-empty body gives the document;
4. keywords, language and enrichment run only on those chosen pages;
5. documents are appended as JSON lines; a rerun finds them in the resume set and writes nothing.

``run_document_job`` does all of this as one run whose documents, quarantine and counts become visible together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift import schemas
from sitesift.functions.urls import normalize_url
from sitesift.operators import enrich as E
from sitesift.operators import keywords as K
from sitesift.operators.language import detect_language
from sitesift.plans.pages import extracted_pages
from sitesift.session import materialize, store_texts
from sitesift.sources.captures import distinct_captures
from sitesift.sources.collection import collection_urls
from sitesift.sources.rules import Rules, StopWords
from sitesift.sources.runs import finish_run, finished_runs, new_run
from sitesift.sources.tables import is_success

DOC_COLUMNS = [name for name, _ in schemas.DOCUMENT_FIELDS]


@dataclass(frozen=True)
class DocumentConfig:
    rules: Rules
    stops: StopWords
    profiles: DataFrame


def candidate_captures(raw: DataFrame, known_urls: DataFrame) -> DataFrame:
    """Successful distinct captures whose normalised url is not yet known (resume filter).

    Urls are compared in narrow rows: all captures of a url meet in one task, and their html must not meet there.
    """
    named = raw.select("capture_id", normalize_url(F.col("url")).alias("norm_url"))
    fresh = named.join(known_urls.select(F.col("url").alias("norm_url")), "norm_url", "left_anti").select("capture_id")
    ok = raw.filter(is_success(F.col("status"), F.col("html"))).join(fresh, "capture_id", "left_semi")
    return distinct_captures(ok).withColumn("norm_url", normalize_url(F.col("url")))


def choose_documents(cands: DataFrame, extracted: DataFrame, order_col: str = "fetched_at") -> DataFrame:
    """Per url, the first capture by (order_col, capture_id) whose body text is non-empty."""
    cols = ["capture_id", "norm_url", "fetched_at", "url"] + ([order_col] if order_col != "fetched_at" else [])
    good = extracted.filter(F.length(F.col("body_text")) > 0).join(cands.select(*cols), "capture_id")
    first = good.groupBy("norm_url").agg(F.min(F.struct(order_col, "capture_id")).alias("f"))
    return good.join(
        first.select("norm_url", F.col("f.capture_id").alias("capture_id")), ["norm_url", "capture_id"], "left_semi"
    )


def documents_from_pages(chosen: DataFrame, cfg: DocumentConfig) -> DataFrame:
    """Enrich chosen pages (capture_id, norm_url, url, fetched_at, title, body_text, images) into documents."""
    enriched = E.enrich(chosen, cfg.rules)
    texts = enriched.select("capture_id", "full_text")
    rake = K.rake_keywords(texts, cfg.stops.phrase)
    kws = K.keyword_lists(texts, rake)
    langs = detect_language(texts, cfg.profiles)
    j = enriched.join(kws, "capture_id", "left").join(langs, "capture_id", "left")
    return j.select(
        "capture_id", F.col("norm_url").alias("url"), "title", "body_text",
        F.coalesce(F.col("keywords"), F.array().cast("array<string>")).alias("keywords"),
        "word_count", "char_count",
        F.coalesce(F.col("language"), F.lit("unknown")).alias("language"),
        "content_type", E.iso_utc(F.col("fetched_at")).alias("fetched_at"),
        "reading_time_minutes", "images", "has_code", "has_images",
    )


def build_documents(raw: DataFrame, known_urls: DataFrame, cfg: DocumentConfig,
                    order_col: str = "fetched_at") -> DataFrame:
    """New documents for urls not yet in the collection, one per url.

    ``order_col`` picks which capture of a url comes first (fetch time for batch runs, arrival
    time for the stream).
    """
    cands = candidate_captures(raw, known_urls)
    extracted = extracted_pages(cands.select("capture_id", "url", "html"), cfg.rules)
    # Four branches (enrichment, phrases, keyword lists, language) read the chosen pages: write
    # them once so the extraction behind them runs once.
    chosen = store_texts(choose_documents(cands, extracted, order_col))
    return documents_from_pages(chosen, cfg).select(*DOC_COLUMNS)


def run_document_job(raw: DataFrame, collection_urls: DataFrame, cfg: DocumentConfig, path: str) -> str:
    """Append the new documents of ``raw`` to ``path`` as one run and return the run's folder.

    The folder holds ``documents`` (JSON lines), ``quarantine`` (capture_id, url, reason; captures of known urls
    are not looked at) and the ``report`` with the counts collected, successful, failed and skipped. Urls of the
    collection and of earlier finished runs are skipped before extraction. A run that is stopped midway does not
    count: the next one writes its documents again, and no url stands in two finished runs.
    """
    spark = raw.sparkSession
    known = materialize(collection_urls.select("url").unionByName(finished_documents(spark, path).select("url")).distinct())
    run = new_run(spark, path)
    cands = candidate_captures(raw, known)
    extracted = extracted_pages(cands.select("capture_id", "url", "html"), cfg.rules)
    chosen = store_texts(choose_documents(cands, extracted))
    append_documents(documents_from_pages(chosen, cfg), f"{run}/documents")
    fresh = raw.join(known, normalize_url(raw["url"]) == known["url"], "left_anti")
    require_body(fresh, extracted).write.parquet(f"{run}/quarantine")
    counts = run_summary(raw, known, spark.read.schema(schemas.DOCUMENT).json(f"{run}/documents"), None)
    finish_run(run, counts.drop("total_written"))
    return run


def finished_documents(spark, path: str) -> DataFrame:
    """The documents of all finished runs under ``path``."""
    runs = [f"{run}/documents" for run in finished_runs(spark, path)]
    return spark.read.schema(schemas.DOCUMENT).json(runs) if runs else spark.createDataFrame([], schemas.DOCUMENT)


def require_body(raw: DataFrame, extracted: DataFrame) -> DataFrame:
    """Captures that yield no document body, with the first reason that holds."""
    filled = F.coalesce(F.length("html") > 0, F.lit(False)).alias("has_html")
    j = distinct_captures(raw.select("capture_id", "url", "status", filled)).join(
        extracted.select("capture_id", "body_text"), "capture_id", "left"
    )
    st = F.col("status")
    reason = (
        F.when(st.isNull(), F.lit("no_response"))
        .when((st < 200) | (st >= 300), F.lit("http_error"))
        .when(~F.col("has_html"), F.lit("empty_html"))
        .when(F.col("body_text").isNull() | (F.length(F.col("body_text")) == 0), F.lit("empty_body"))
    )
    return j.select("capture_id", "url", reason.alias("reason")).filter(F.col("reason").isNotNull())


def run_summary(raw: DataFrame, known_urls: DataFrame, written: DataFrame, prior_written: DataFrame | None) -> DataFrame:
    """collected, successful, failed, skipped and total_written of one document run.

    prior_written: one row with column ``written`` (non-blank lines already in the output), or None.
    """
    urls = raw.select(normalize_url(F.col("url")).alias("url")).distinct()
    marked = urls.join(known_urls.select("url", F.lit(True).alias("known")), "url", "left")
    counts = marked.agg(
        F.count("*").cast("bigint").alias("collected"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).cast("bigint").alias("skipped"),
    ).withColumn("k", F.lit(1))
    succ = written.agg(F.count("*").cast("bigint").alias("successful")).withColumn("k", F.lit(1))
    if prior_written is None:
        prior_written = written.limit(0).select(F.lit(0).alias("written"))
    prior = prior_written.agg(F.coalesce(F.sum("written"), F.lit(0)).cast("bigint").alias("prior")).withColumn("k", F.lit(1))
    j = counts.join(succ, "k").join(prior, "k")
    return j.select(
        "collected", "successful",
        (F.col("collected") - F.col("skipped") - F.col("successful")).alias("failed"),
        "skipped", (F.col("prior") + F.col("successful")).alias("total_written"),
    )


def append_documents(docs: DataFrame, path: str) -> None:
    """Append documents as JSON lines (field order as the document schema, nulls written as null,
    non-ASCII unescaped). Documents without a url are refused."""
    docs.filter(F.col("url").isNotNull()).select(*DOC_COLUMNS).write.mode("append").option(
        "ignoreNullFields", "false"
    ).json(path)


def read_documents(spark, path: str) -> DataFrame:
    """Documents previously written by ``append_documents`` (fixed schema)."""
    return spark.read.schema(schemas.DOCUMENT).json(path)


def known_urls_of(collection_docs: DataFrame, output_docs: DataFrame | None = None) -> DataFrame:
    """The resume set: urls of the collection plus urls already written to the output."""
    known = collection_urls(collection_docs)
    if output_docs is not None:
        known = known.unionByName(collection_urls(output_docs)).distinct()
    return known


def compacted_documents(docs: DataFrame) -> DataFrame:
    """The collection with one document per url: the first written one (smallest line_id).

    docs: typed collection documents with line_id (``read_collection``). Documents without a url
    are left out. The grouping is by url, so a url repeated many times is still one small group.
    """
    kept = docs.filter(F.col("url").isNotNull()).groupBy("url").agg(F.min("line_id").alias("line_id"))
    return docs.join(kept.select("line_id"), "line_id", "left_semi")


def write_compacted(docs: DataFrame, path: str) -> None:
    """Write the compacted collection as JSON lines to a new folder (an existing one is an error)."""
    compacted_documents(docs).select(*DOC_COLUMNS).write.mode("errorifexists").option(
        "ignoreNullFields", "false"
    ).json(path)
