"""Named jobs over a folder of stored tables: each takes ``(spark, table_dir)`` and returns a DataFrame.

These are the entry points a data team schedules. Every job reads the stored tables (or data that
Spark derives from them) in full; none uses a sample or a subset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesift.functions.times import utc_clock, utc_date
from sitesift.functions.entities import decode_reference, is_known_reference, references
from sitesift.functions.text import char_count, clean_text, reading_time, word_count
from sitesift.functions.urls import URL_PARTS_SQL, netloc, normalize_url, split_url
from sitesift.operators import analytics as A
from sitesift.operators import crawl as C
from sitesift.operators import enrich as E
from sitesift.operators import extract as X
from sitesift.operators import keywords as K
from sitesift.operators import language as L
from sitesift.operators import links as LK
from sitesift.operators import link_texts as LT
from sitesift.operators import ranks as R
from sitesift.operators import redirects as RD
from sitesift.operators import revisits as RV
from sitesift.operators import versions as V
from sitesift.operators import word_index as W
from sitesift.operators.html import html_elements, html_tokens
from sitesift.plans import documents as D
from sitesift.plans import pages as P
from sitesift.plans.merge import merge_pages
from sitesift.plans.refresh import refresh_collection as refresh
from sitesift.session import ensure_checkpoint_dir, materialize, spread_pages, store_texts
from sitesift.sources import collection as COL
from sitesift.sources import tables as T
from sitesift.sources.captures import distinct_captures, first_fetches, successful_pages
from sitesift.sources.collection import VALID_DOCUMENTS_SQL
from sitesift.sources.rules import Rules, StopWords, load_rules, load_stop_words
from sitesift.sources.runs import write_named_files
from sitesift.sources.validation import violations
from sitesift.streaming.crawl_health import current_health, start_health_stream
from sitesift.streaming.documents import start_document_stream, streamed_documents
from sitesift.streaming.frontier import frontier, start_frontier_stream


# ----------------------------------------------------------------------------- shared inputs

def _rules(spark: SparkSession, d: str) -> Rules:
    return load_rules(T.read_rules(spark, d))


def _stops(spark: SparkSession, d: str) -> StopWords:
    return load_stop_words(T.read_stop_words(spark, d))


def _docs(spark: SparkSession, d: str) -> DataFrame:
    return COL.read_collection(T.read_collection_lines(spark, d))


def _texts(spark: SparkSession, d: str, rules: Rules | None = None) -> DataFrame:
    return P.page_texts(T.read_captures(spark, d), rules or _rules(spark, d))


def _pages(spark: SparkSession, d: str) -> DataFrame:
    return successful_pages(T.read_captures(spark, d))


def _links(spark: SparkSession, d: str) -> DataFrame:
    return LK.extract_links(_pages(spark, d))


def _ok_urls(spark: SparkSession, d: str) -> DataFrame:
    return first_fetches(T.read_captures(spark, d)).select("url")


def _profiles(spark: SparkSession, d: str) -> DataFrame:
    return L.train_language_profiles(T.read_lang_samples(spark, d))


def document_config(spark: SparkSession, d: str) -> D.DocumentConfig:
    """The rules, stop words and language profiles that document jobs need."""
    return D.DocumentConfig(_rules(spark, d), _stops(spark, d), _profiles(spark, d))


def known_urls(spark: SparkSession, d: str) -> DataFrame:
    """The urls that the stored collection holds."""
    return COL.collection_urls(_docs(spark, d))


def _edges(spark: SparkSession, d: str, rules: Rules) -> DataFrame:
    raw = T.read_captures(spark, d)
    return LK.link_graph(T.read_seeds(spark, d), first_fetches(raw), LK.extract_links(successful_pages(raw)), rules)


def _crawl(spark: SparkSession, d: str, rules: Rules | None = None) -> DataFrame:
    rules = rules or _rules(spark, d)
    return C.crawl_sites(T.read_seeds(spark, d), _edges(spark, d, rules), _ok_urls(spark, d), rules)


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


# ----------------------------------------------------------------------------- collection analytics

def total_documents(spark: SparkSession, d: str) -> DataFrame:
    """Number of documents in the collection."""
    return A.total_documents(_docs(spark, d))


def word_count_stats(spark: SparkSession, d: str) -> DataFrame:
    """Average, minimum and maximum word count of the collection."""
    return A.word_count_stats(_docs(spark, d))


def char_count_stats(spark: SparkSession, d: str) -> DataFrame:
    """Average character count of the collection."""
    return A.char_count_stats(_docs(spark, d))


def reading_time_stats(spark: SparkSession, d: str) -> DataFrame:
    """Average reading time of the collection."""
    return A.reading_time_stats(_docs(spark, d))


def language_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Documents per language of the collection."""
    return A.distribution(_docs(spark, d), "language")


def content_type_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Documents per content type of the collection."""
    return A.distribution(_docs(spark, d), "content_type")


def distribution_shares(spark: SparkSession, d: str) -> DataFrame:
    """Both distributions with percentages, in report order."""
    return A.distribution_shares(materialize(_docs(spark, d).select("language", "content_type")))


def signal_counts(spark: SparkSession, d: str) -> DataFrame:
    """Documents with code and with images."""
    return A.signal_counts(_docs(spark, d))


def date_range(spark: SparkSession, d: str) -> DataFrame:
    """Earliest and latest fetch time stored in the collection."""
    return A.date_range(_docs(spark, d))


def _measures(spark: SparkSession, d: str) -> DataFrame:
    """What the summaries count, parsed once: every document without its texts and lists."""
    return materialize(_docs(spark, d).drop("title", "body_text", "keywords", "images"))


def collection_stats(spark: SparkSession, d: str) -> DataFrame:
    """One-row summary of the collection."""
    return A.collection_stats(_measures(spark, d))


def stats_report(spark: SparkSession, d: str) -> DataFrame:
    """The collection summary as ordered report lines."""
    return A.stats_report(A.collection_stats(_measures(spark, d)))


def word_count_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th percentile of word count per content type."""
    return A.word_count_quantiles(_docs(spark, d))


def compact_collection(spark: SparkSession, d: str) -> DataFrame:
    """One document per url, the first written one."""
    return A.compact_collection(_docs(spark, d))


# ----------------------------------------------------------------------------- collection I/O

def read_collection(spark: SparkSession, d: str) -> DataFrame:
    """Typed documents of the collection's valid lines."""
    return _docs(spark, d)


def bad_lines(spark: SparkSession, d: str) -> DataFrame:
    """Quarantined collection lines with the reason."""
    return COL.bad_lines(T.read_collection_lines(spark, d))


def count_written(spark: SparkSession, d: str) -> DataFrame:
    """Written and blank lines per output file."""
    return COL.count_written(T.read_collection_lines(spark, d))


def clean_keyword(spark: SparkSession, d: str) -> DataFrame:
    """Keyword cleaning applied to every stored keyword of the collection."""
    docs = _docs(spark, d)
    return docs.select("line_id", F.posexplode("keywords").alias("pos", "keyword")).filter(
        F.col("keyword").isNotNull()
    ).select("line_id", F.col("pos").cast("int"), "keyword", K.clean_keyword(F.col("keyword")).alias("cleaned"))


def run_output_name(spark: SparkSession, d: str) -> DataFrame:
    """Run-stamped output file name per crawl request."""
    seeds = T.read_seeds(spark, d)
    stamp = F.concat(F.date_format(utc_date(F.col("requested_at")), "yyyyMMdd"), F.lit("_"), utc_clock(F.col("requested_at"), ""))
    run_id = F.substring(F.md5(stamp), 1, 8)
    return seeds.select("seed_id", run_id.alias("run_id"),
                        F.concat(F.lit("output_"), run_id, F.lit(".jsonl")).alias("file_name"))


def validate_collection(spark: SparkSession, d: str) -> DataFrame:
    """Every field of the collection's documents that breaks the document schema, with the problem."""
    return violations(T.read_collection_lines(spark, d))


def _kept_documents(spark: SparkSession, d: str) -> DataFrame:
    return D.compacted_documents(_docs(spark, d))


def search_index(spark: SparkSession, d: str) -> DataFrame:
    """The word index over the collection, written to a folder of its own and read back."""
    path = _scratch(spark, "search_index")
    W.write_index(W.word_weights(materialize(_kept_documents(spark, d).select("url", "title", "body_text"))), path)
    return W.read_index(spark, path)


# ----------------------------------------------------------------------------- text functions

def clean_text_samples(spark: SparkSession, d: str) -> DataFrame:
    """Text cleaning applied to the labelled sample texts."""
    s = T.read_lang_samples(spark, d).filter(F.col("text").isNotNull())
    return s.select("sample_id", clean_text(F.col("text")).alias("cleaned"))


def text_counts(spark: SparkSession, d: str) -> DataFrame:
    """Word and character counts of sample texts and of page full texts."""
    s = T.read_lang_samples(spark, d).select(
        F.lit("sample").alias("source"), F.col("sample_id").alias("id"),
        word_count(F.col("text")).alias("word_count"), char_count(F.col("text")).alias("char_count"),
    )
    p = _texts(spark, d).select(
        F.lit("page").alias("source"), F.col("capture_id").alias("id"),
        word_count(F.col("full_text")).alias("word_count"), char_count(F.col("full_text")).alias("char_count"),
    )
    return s.unionByName(p)


# ----------------------------------------------------------------------------- URLs

def _distinct_urls(spark: SparkSession, d: str) -> DataFrame:
    return T.read_captures(spark, d).select("url").distinct()


def split_url_job(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct captured url split into its parts."""
    return _distinct_urls(spark, d).select("url", split_url(F.col("url")).alias("p")).select("url", "p.*")


def normalize_url_job(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct captured url with its normalised form."""
    return _distinct_urls(spark, d).select("url", normalize_url(F.col("url")).alias("normalized"))


def resolve_url_job(spark: SparkSession, d: str) -> DataFrame:
    """Every link href resolved against its page url."""
    return _links(spark, d).select("capture_id", "link_pos", "href", "resolved")


def same_site(spark: SparkSession, d: str) -> DataFrame:
    """Whether each captured url belongs to the site of the crawl that fetched it."""
    caps = T.read_captures(spark, d).filter(F.col("seed_id").isNotNull()).select("seed_id", "url").distinct()
    seeds = T.read_seeds(spark, d).select("seed_id", netloc(F.col("start_url")).alias("host"))
    return caps.join(seeds, "seed_id").select("seed_id", "url", (netloc(F.col("url")) == F.col("host")).alias("same_site"))


def skip_url(spark: SparkSession, d: str) -> DataFrame:
    """Skip flag and first matching rule of every distinct link target."""
    return LK.skip_flags(_links(spark, d), _rules(spark, d))


def skipped_link_reasons(spark: SparkSession, d: str) -> DataFrame:
    """Links and targets removed by each skip rule."""
    return LK.skipped_link_reasons(T.read_rules(spark, d), _links(spark, d), _rules(spark, d))


def url_pattern_filter(spark: SparkSession, d: str) -> DataFrame:
    """Each crawl's url pattern applied to the link targets of its site."""
    return LK.url_pattern_filter(T.read_seeds(spark, d), _links(spark, d))


def url_variants(spark: SparkSession, d: str) -> DataFrame:
    """Raw url variants, captures and successful fetches per normalised url."""
    ok = F.coalesce(T.is_success(F.col("status"), F.col("html")), F.lit(False)).alias("ok")
    caps = distinct_captures(T.read_captures(spark, d).select("capture_id", "url", "fetched_at", ok))
    return caps.groupBy(normalize_url(F.col("url")).alias("url")).agg(
        F.countDistinct("url").cast("bigint").alias("variants"),
        F.count("*").cast("bigint").alias("captures"),
        F.count_if("ok").cast("bigint").alias("successful"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def dedupe_within_run(spark: SparkSession, d: str) -> DataFrame:
    """The first successful capture of each normalised url."""
    return first_fetches(T.read_captures(spark, d))


# Reference SQL (DuckDB): captured urls not in the collection, and per-site coverage.
RESUME_FILTER_SQL = f"""
SELECT DISTINCT normalized AS url FROM ({URL_PARTS_SQL.format(source="SELECT url FROM web_captures")})
WHERE normalized NOT IN (SELECT url FROM ({VALID_DOCUMENTS_SQL}) WHERE url IS NOT NULL)"""

COLLECTION_COVERAGE_SQL = f"""
WITH ok AS (
  SELECT DISTINCT normalized AS url, netloc AS host
  FROM ({URL_PARTS_SQL.format(source="SELECT url, status, html FROM web_captures")})
  WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL AND length(html) > 0
), known AS (SELECT DISTINCT url FROM ({VALID_DOCUMENTS_SQL}) WHERE url IS NOT NULL)
SELECT host, CAST(count(*) AS BIGINT) AS captured,
  CAST(count(known.url) AS BIGINT) AS in_collection, CAST(count(*) - count(known.url) AS BIGINT) AS missing
FROM ok LEFT JOIN known ON ok.url = known.url GROUP BY host"""


def resume_filter(spark: SparkSession, d: str) -> DataFrame:
    """Captured urls not yet in the collection."""
    urls = T.read_captures(spark, d).select(normalize_url(F.col("url")).alias("url")).distinct()
    return urls.join(COL.collection_urls(_docs(spark, d)), "url", "left_anti")


# ----------------------------------------------------------------------------- HTML and extraction

def html_elements_job(spark: SparkSession, d: str) -> DataFrame:
    """Flat element table of every successful page."""
    el = html_elements(spread_pages(_pages(spark, d).select("capture_id", "html")))
    return el.filter(F.col("kind").isin("start", "raw")).select(
        "capture_id", "pos", "end", "tag", "id", "classes", "role", "matched"
    )


def decode_entities_job(spark: SparkSession, d: str) -> DataFrame:
    """Character references in page text: how often, on how many pages, and what they decode to."""
    tokens = html_tokens(spread_pages(_pages(spark, d).select("capture_id", "html")))
    refs = tokens.filter(F.col("kind") == "text").select(
        "capture_id", F.explode(references(F.col("raw"))).alias("entity")
    ).filter(is_known_reference(F.col("entity")))
    counts = refs.groupBy("entity").agg(
        F.count("*").cast("bigint").alias("occurrences"), F.countDistinct("capture_id").cast("bigint").alias("pages")
    )
    return counts.select("entity", decode_reference(F.col("entity")).alias("decoded"), "occurrences", "pages")


def _model(spark: SparkSession, d: str, rules: Rules) -> DataFrame:
    return X.page_model(_pages(spark, d), rules, "url")


def extract_title(spark: SparkSession, d: str) -> DataFrame:
    """Page title by the fallback cascade, with the branch that gave it."""
    return _model(spark, d, _rules(spark, d)).select("capture_id", X.title().alias("title")).select("capture_id", "title.*")


def prune_boilerplate(spark: SparkSession, d: str) -> DataFrame:
    """Page text without boilerplate subtrees, and how many elements were removed."""
    rules = _rules(spark, d)
    return _model(spark, d, rules).select("capture_id", X.pruned_elements(rules).alias("removed"), X.pruned_text().alias("pruned_text"))


def main_container(spark: SparkSession, d: str) -> DataFrame:
    """The element holding each page's main content and the strategy that chose it."""
    rules = _rules(spark, d)
    return X.with_containers(_model(spark, d, rules), rules).select(
        "capture_id", "container.strategy", "container.tag", F.col("container.text_len").alias("text_length")
    )


def main_text(spark: SparkSession, d: str) -> DataFrame:
    """Raw text of each page's main content container."""
    rules = _rules(spark, d)
    return X.with_containers(_model(spark, d, rules), rules).select("capture_id", X.main_text().alias("text"))


def extract_tables(spark: SparkSession, d: str) -> DataFrame:
    """Rows and cells of every table."""
    found = _model(spark, d, _rules(spark, d)).select("capture_id", F.explode_outer(X.tables()).alias("table"))
    rows = found.select("capture_id", "table.table_idx", F.posexplode_outer("table.rows").alias("row_idx", "cells"))
    return rows.filter("cells is not null")


def table_content(spark: SparkSession, d: str) -> DataFrame:
    """Each page's tables as pipe-separated text."""
    model = _model(spark, d, _rules(spark, d)).select("capture_id", X.tables().alias("tables"))
    return model.select("capture_id", X.table_content().alias("table_content"))


def extract_images(spark: SparkSession, d: str) -> DataFrame:
    """Ordered, unique, absolute image urls per page."""
    return _model(spark, d, _rules(spark, d)).select("capture_id", X.images().alias("images"))


def body_text(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned main text with table text appended."""
    return P.extracted_pages(_pages(spark, d), _rules(spark, d)).select("capture_id", "body_text", "too_short")


def extract_page(spark: SparkSession, d: str) -> DataFrame:
    """Full extraction per capture; failures give nulls."""
    return P.extract_page(T.read_captures(spark, d), _rules(spark, d))


def require_body(spark: SparkSession, d: str) -> DataFrame:
    """Captures that yield no document body, with the reason."""
    raw = T.read_captures(spark, d)
    ext = P.extracted_pages(successful_pages(raw), _rules(spark, d))
    return D.require_body(raw, ext)


def full_text(spark: SparkSession, d: str) -> DataFrame:
    """Title and body joined for counting and language detection."""
    return _texts(spark, d).select("capture_id", "full_text")


# ----------------------------------------------------------------------------- enrichment

def _enriched(spark: SparkSession, d: str) -> DataFrame:
    rules = _rules(spark, d)
    return E.enrich(_texts(spark, d, rules).drop("full_text"), rules)


def reading_time_job(spark: SparkSession, d: str) -> DataFrame:
    """Reading time of each page at 200 words per minute."""
    t = _texts(spark, d).select("capture_id", word_count(F.col("full_text")).alias("word_count"))
    return t.select("capture_id", "word_count", reading_time(F.col("word_count")).alias("reading_time_minutes"))


def classify_content_type(spark: SparkSession, d: str) -> DataFrame:
    """Page type from url path and body length."""
    rules = _rules(spark, d)
    t = _texts(spark, d, rules)
    return t.select("capture_id", E.content_type(F.col("url"), F.col("body_text"), rules).alias("content_type"))


def has_code_job(spark: SparkSession, d: str) -> DataFrame:
    """Whether each page's body text holds program code."""
    return _texts(spark, d).select("capture_id", E.has_code(F.col("body_text")).alias("has_code"))


def has_images_job(spark: SparkSession, d: str) -> DataFrame:
    """Image count and flag of each page."""
    t = _texts(spark, d)
    n = F.coalesce(F.size("images"), F.lit(0)).cast("int")
    return t.select("capture_id", n.alias("image_count"), (n > 0).alias("has_images"))


def enrich(spark: SparkSession, d: str) -> DataFrame:
    """All enrichment fields of every extracted page."""
    e = _enriched(spark, d)
    langs = L.detect_language(e.select("capture_id", "full_text"), _profiles(spark, d))
    return e.join(langs, "capture_id", "left").select(
        "capture_id", "word_count", "char_count", "reading_time_minutes", "language", "content_type",
        "has_code", "has_images", "images", E.iso_utc(F.col("fetched_at")).alias("fetched_at"),
    )


def train_language_profiles(spark: SparkSession, d: str) -> DataFrame:
    """Per-language token profiles learned from the labelled samples."""
    return _profiles(spark, d)


def detect_language_job(spark: SparkSession, d: str) -> DataFrame:
    """Language code of every extracted page."""
    return L.detect_language(_texts(spark, d).select("capture_id", "full_text"), _profiles(spark, d))


def language_accuracy(spark: SparkSession, d: str) -> DataFrame:
    """Held-out accuracy of the language detector per language."""
    samples = T.read_lang_samples(spark, d)
    return L.language_accuracy(samples, L.train_language_profiles(samples))


# ----------------------------------------------------------------------------- keywords

def rake_keywords(spark: SparkSession, d: str) -> DataFrame:
    """Top ten RAKE phrases with scores per page."""
    return K.rake_keywords(_texts(spark, d).select("capture_id", "full_text"), _stops(spark, d).phrase)


def keywords(spark: SparkSession, d: str) -> DataFrame:
    """Final keyword list per page."""
    t = _texts(spark, d).select("capture_id", "full_text")
    return K.keyword_lists(t, K.rake_keywords(t, _stops(spark, d).phrase))


def frequency_keywords(spark: SparkSession, d: str) -> DataFrame:
    """Ten most frequent non-stop words per page."""
    return K.frequency_keywords(_texts(spark, d).select("capture_id", "full_text"), _stops(spark, d).fallback)


# ----------------------------------------------------------------------------- links and crawls

def extract_links(spark: SparkSession, d: str) -> DataFrame:
    """Every hyperlink of every successful capture, resolved and normalised."""
    return _links(spark, d).select("capture_id", "link_pos", "src_url", "href", "dst_url")


def link_graph(spark: SparkSession, d: str) -> DataFrame:
    """Followable same-site edges per crawl."""
    return _edges(spark, d, _rules(spark, d))


def link_degrees(spark: SparkSession, d: str) -> DataFrame:
    """In- and out-degree of every page of the link graph."""
    return LK.link_degrees(_links(spark, d), _ok_urls(spark, d))


def broken_links(spark: SparkSession, d: str) -> DataFrame:
    """Same-host links to pages never captured or never fetched successfully."""
    all_urls = T.read_captures(spark, d).select(normalize_url(F.col("url")).alias("url")).distinct()
    return LK.broken_links(_links(spark, d), all_urls, _ok_urls(spark, d))


def external_link_hosts(spark: SparkSession, d: str) -> DataFrame:
    """Other hosts each site links to."""
    return LK.external_link_hosts(_links(spark, d))


def crawl_sites(spark: SparkSession, d: str) -> DataFrame:
    """Bounded breadth-first crawl of every seed: visit order and depth."""
    return _crawl(spark, d)


def crawl_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl request: collected, fetched, failed, deepest level, capped."""
    return C.crawl_summary(T.read_seeds(spark, d), _crawl(spark, d))


def depth_of(spark: SparkSession, d: str) -> DataFrame:
    """Crawl depth of every capture within its own crawl."""
    return C.depth_of(T.read_captures(spark, d), T.read_seeds(spark, d), _crawl(spark, d))


def shortest_depth(spark: SparkSession, d: str) -> DataFrame:
    """Fewest link hops from each seed's start url to every reachable page."""
    rules = _rules(spark, d)
    return C.shortest_depth(T.read_seeds(spark, d), _edges(spark, d, rules), rules)


def unreachable_pages(spark: SparkSession, d: str) -> DataFrame:
    """Successfully captured pages of a crawl that its own bounded crawl does not reach."""
    caps = T.read_captures(spark, d).filter(
        F.col("seed_id").isNotNull() & T.is_success(F.col("status"), F.col("html"))
    ).select("seed_id", normalize_url(F.col("url")).alias("url")).distinct()
    return caps.join(_crawl(spark, d).select("seed_id", "url"), ["seed_id", "url"], "left_anti")


def resolve_redirects(spark: SparkSession, d: str) -> DataFrame:
    """Where every redirected url ends, and what was captured there."""
    captures = T.read_captures(spark, d)
    ends = RD.follow_redirects(RD.redirect_targets(T.read_redirects(spark, d)))
    return RD.redirect_outcomes(ends, captures.select(normalize_url(F.col("url")).alias("url")), first_fetches(captures))


def rank_pages(spark: SparkSession, d: str) -> DataFrame:
    """Every captured page's rank by the links that lead to it."""
    pages = materialize(_ok_urls(spark, d))
    return R.rank_pages(pages, R.page_links(_links(spark, d), pages))


def link_texts(spark: SparkSession, d: str) -> DataFrame:
    """What other pages call each page, captured or not."""
    first = materialize(first_fetches(T.read_captures(spark, d)).select("url", "capture_id"))
    return LT.link_texts(_pages(spark, d).join(first.select("capture_id"), "capture_id", "left_semi"), first)


def stream_frontier(spark: SparkSession, d: str) -> DataFrame:
    """The urls still to fetch, from the stream over the captures."""
    base = _scratch(spark, "frontier")
    tables = os.path.join(base, "tables")
    # A pattern: file streams take a folder of part files or a pattern, but not the path of one file.
    start_frontier_stream(spark, f"{d}/[w]eb_captures.parquet", tables, os.path.join(base, "checkpoint"), _rules(spark, d)).awaitTermination()
    return frontier(spark, tables)


def stream_crawl_health(spark: SparkSession, d: str) -> DataFrame:
    """Fetch outcomes for every host and hour, counted by the stream over the captures."""
    base = _scratch(spark, "crawl_health")
    counts = os.path.join(base, "counts")
    # A pattern: file streams take a folder of part files or a pattern, but not the path of one file.
    start_health_stream(spark, f"{d}/[w]eb_captures.parquet", counts, os.path.join(base, "checkpoint")).awaitTermination()
    return current_health(spark, counts)


# ----------------------------------------------------------------------------- versions and copies of pages

def page_changes(spark: SparkSession, d: str) -> DataFrame:
    """How every page's body changed from one successful capture to the next."""
    pages = _pages(spark, d)
    bodies = P.extracted_pages(pages, _rules(spark, d)).select("capture_id", F.coalesce("body_text", F.lit("")).alias("body_text"))
    named = pages.select("capture_id", F.col("norm_url").alias("url"), "fetched_at")
    return V.page_changes(store_texts(named.join(bodies, "capture_id")))


def _all_visits(own: DataFrame, other: DataFrame, other_id: str) -> DataFrame:
    """Successful rows of both tables with one capture_id: numbers of the two overlap, so it is twice the number, plus one for ``other``."""
    columns = ["url", "status", "fetched_at", "html"]
    both = own.select((F.col("capture_id") * 2).alias("capture_id"), *columns).unionByName(other.select((F.col(other_id) * 2 + 1).alias("capture_id"), *columns))
    return successful_pages(both)


def _page_versions(spark: SparkSession, d: str) -> DataFrame:
    """The page of every url that own or partner captures hold with a body: capture_id, url, norm_url, fetched_at and what was extracted.

    A url's earliest successful capture is taken, an own one before a partner's, then the one with the
    smallest number.
    """
    every = _all_visits(T.read_captures(spark, d), T.read_partner_captures(spark, d), "partner_id")
    order = F.struct("fetched_at", F.col("capture_id") % 2, "capture_id")
    first = every.groupBy("norm_url").agg(F.min_by("capture_id", order).alias("capture_id"))
    chosen = every.join(first.select("capture_id"), "capture_id", "left_semi")
    return P.extracted_pages(chosen, _rules(spark, d), "url", "norm_url", "fetched_at").filter("body_text != ''")


def duplicate_bodies(spark: SparkSession, d: str) -> DataFrame:
    """Groups of urls, own and partners', whose pages have the same body."""
    return V.same_bodies(_page_versions(spark, d).select(F.col("norm_url").alias("url"), "body_text"))


def merge_sources(spark: SparkSession, d: str) -> DataFrame:
    """Every address of the collection merged from own and partner captures, with the document it leads to."""
    ends = RD.follow_redirects(RD.redirect_targets(T.read_redirects(spark, d)))
    run = merge_pages(_page_versions(spark, d), ends, document_config(spark, d), _scratch(spark, "merged"))
    return spark.read.parquet(f"{run}/addresses")


def recrawl_plan(spark: SparkSession, d: str) -> DataFrame:
    """How fast every page's site changes, and how likely the page has changed since its last visit."""
    pages = materialize(_all_visits(T.read_captures(spark, d), T.read_revisits(spark, d), "revisit_id"))
    bodies = P.extracted_pages(pages.select("capture_id", "url", "html"), _rules(spark, d))
    digest = F.sha2(F.coalesce("body_text", F.lit("")).cast("binary"), 256).alias("digest")
    visits = pages.select("capture_id", F.col("norm_url").alias("url"), "fetched_at").join(bodies.select("capture_id", digest), "capture_id", "left")
    return RV.recrawl_plan(materialize(visits.withColumnRenamed("capture_id", "visit_id")))


# ----------------------------------------------------------------------------- document jobs

def build_documents(spark: SparkSession, d: str) -> DataFrame:
    """New documents for captured urls the collection does not hold yet, as a run of the document job writes them."""
    path = _scratch(spark, "documents")
    D.run_document_job(T.read_captures(spark, d), COL.collection_urls(_docs(spark, d)), document_config(spark, d), path)
    return D.finished_documents(spark, path)


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    """Outcome counts of the document job.

    A url is successful when one of its captures has a body, so no keywords or languages are worked out.
    """
    raw = T.read_captures(spark, d)
    known = materialize(COL.collection_urls(_docs(spark, d)))
    fresh = D.candidate_captures(raw, known)
    bodies = P.extracted_pages(fresh.select("capture_id", "url", "html"), _rules(spark, d)).filter("body_text != ''")
    written = fresh.select("capture_id", "norm_url").join(bodies.select("capture_id"), "capture_id").select("norm_url").distinct()
    return D.run_summary(raw, known, written, COL.count_written(T.read_collection_lines(spark, d)))


def refresh_collection(spark: SparkSession, d: str) -> DataFrame:
    """The newest version of every page, stored or captured, as the refresh writes it to a new collection."""
    run = refresh(_docs(spark, d), T.read_captures(spark, d), document_config(spark, d), _scratch(spark, "refresh"))
    return spark.read.parquet(f"{run}/changes").select("url", "action", "source_id", "body_text")


def write_site_files(spark: SparkSession, d: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Scrape every seed's site as a fresh run into the run's own file in ``path``.

    Returns the documents of all runs and, for each seed, how many urls were collected, successful and failed. A
    run that has its file already is not written again.
    """
    cfg = document_config(spark, d)
    visited = materialize(_crawl(spark, d, cfg.rules).select("seed_id", "url"))
    raw = T.read_captures(spark, d)
    fetched = successful_pages(raw).join(visited.select(F.col("url").alias("norm_url")).distinct(), "norm_url", "left_semi")
    chosen = materialize(D.choose_documents(fetched, P.extracted_pages(fetched.select("capture_id", "url", "html"), cfg.rules)))
    documents = D.documents_from_pages(chosen, cfg)
    runs = materialize(visited.join(documents, "url").join(run_output_name(spark, d).select("seed_id", "file_name"), "seed_id"))
    write_named_files(runs.select("file_name", *D.DOC_COLUMNS), "file_name", path)
    counts = visited.join(runs.select("seed_id", "url", F.lit(1).alias("ok")), ["seed_id", "url"], "left").groupBy("seed_id").agg(
        F.count("*").alias("collected"), F.count("ok").alias("successful"), F.count_if(F.col("ok").isNull()).alias("failed")
    )
    return runs, counts


def site_run_files(spark: SparkSession, d: str) -> DataFrame:
    """The documents of every seed's fresh run, with the file that each is written to."""
    runs, _ = write_site_files(spark, d, _scratch(spark, "site_runs"))
    return runs.select("file_name", "seed_id", "url", "capture_id", "title", "body_text", "word_count", "content_type")


def _scrape_outcomes(spark: SparkSession, d: str) -> DataFrame:
    rules = _rules(spark, d)
    visited = _crawl(spark, d, rules)
    known = COL.collection_urls(_docs(spark, d)).select("url", F.lit(True).alias("known"))
    texts = P.page_texts(T.read_captures(spark, d), rules)
    writable = texts.select(normalize_url(F.col("url")).alias("url")).distinct().withColumn("writable", F.lit(True))
    j = visited.select("seed_id", "url", "fetched_ok").join(known, "url", "left").join(writable, "url", "left")
    can_write = ~F.coalesce(F.col("known"), F.lit(False)) & F.coalesce(F.col("writable"), F.lit(False))
    first_seed = F.min(F.when(can_write, F.col("seed_id"))).over(Window.partitionBy("url"))
    outcome = (
        F.when(F.coalesce(F.col("known"), F.lit(False)), F.lit("skipped"))
        .when(can_write & (F.col("seed_id") == first_seed), F.lit("written"))
        .when(can_write, F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )
    return j.select("seed_id", "url", outcome.alias("outcome"))


def scrape_sites(spark: SparkSession, d: str) -> DataFrame:
    """Whole site job: each visited url's outcome (written, skipped or failed)."""
    return _scrape_outcomes(spark, d)


def run_site_job(spark: SparkSession, d: str, out_path: str) -> DataFrame:
    """Run the whole site job: crawl every seed, append the documents of the urls it writes to
    ``out_path`` as JSON lines, and return the per-url outcomes.

    The outcomes are written once (reliable checkpoint) so the documents and the returned rows
    agree. Urls already in the collection or in ``out_path`` are skipped before extraction, so a
    rerun appends nothing.
    """
    outcomes = materialize(_scrape_outcomes(spark, d))
    written = outcomes.filter(F.col("outcome") == "written").select("url")
    raw = T.read_captures(spark, d)
    chosen = raw.withColumn("_n", normalize_url(F.col("url"))).join(
        written.select(F.col("url").alias("_n")), "_n", "left_semi").drop("_n")
    known = D.known_urls_of(_docs(spark, d), D.read_documents(spark, out_path) if _exists(spark, out_path) else None)
    D.append_documents(D.build_documents(chosen, known, document_config(spark, d)), out_path)
    return outcomes


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def seed_run_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl request: visited, written, failed and skipped urls of the site job."""
    o = _scrape_outcomes(spark, d).groupBy("seed_id").agg(
        F.count("*").alias("visited"),
        F.count_if(F.col("outcome") == "written").alias("written"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
    )
    j = T.read_seeds(spark, d).select("seed_id").join(o, "seed_id", "left")
    return j.select("seed_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("visited", "written", "failed", "skipped")])


def stream_documents(spark: SparkSession, d: str) -> DataFrame:
    """Documents appended by the streaming job over the captures, read back from its sink."""
    cfg = document_config(spark, d)
    base = _scratch(spark, "stream_documents")
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    # A pattern: file streams take a folder of part files or a pattern, but not the path of one file.
    q = start_document_stream(spark, f"{d}/[w]eb_captures.parquet", _docs(spark, d), sink, ckpt, cfg)
    q.awaitTermination()
    return streamed_documents(spark, sink)


# ----------------------------------------------------------------------------- site reports

# Reference SQL (DuckDB) of the capture reports: replays count once (capture_id rows are copies).
_CAPTURES_SQL = "SELECT DISTINCT ON (capture_id) * FROM web_captures"
_CAPTURE_URLS_SQL = URL_PARTS_SQL.format(source=_CAPTURES_SQL)

CAPTURE_STATUS_SUMMARY_SQL = f"""
SELECT seed_id, CAST(count(*) AS BIGINT) AS captures,
  CAST(count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL AND length(html) > 0) AS BIGINT) AS ok,
  CAST(count(*) FILTER (WHERE status IS NOT NULL AND NOT (status BETWEEN 200 AND 299)) AS BIGINT) AS http_error,
  CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS timeout,
  CAST(count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND (html IS NULL OR length(html) = 0)) AS BIGINT) AS empty,
  CAST(count(DISTINCT normalized) AS BIGINT) AS urls
FROM ({_CAPTURE_URLS_SQL}) GROUP BY seed_id"""

LATE_CAPTURES_SQL = f"""
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, CAST(count(*) AS BIGINT) AS captures,
  CAST(count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(fetched_at) > 86400000000) AS BIGINT) AS late,
  CAST(max(floor((epoch_us(arrived_at) - epoch_us(fetched_at)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM ({_CAPTURES_SQL}) GROUP BY 1"""

URL_VARIANTS_SQL = f"""
SELECT normalized AS url, CAST(count(DISTINCT url) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS captures,
  CAST(count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL AND length(html) > 0) AS BIGINT) AS successful,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ({_CAPTURE_URLS_SQL}) GROUP BY normalized"""

DEDUPE_WITHIN_RUN_SQL = f"""
SELECT normalized AS url, arg_min(capture_id, (fetched_at, capture_id)) AS capture_id, min(fetched_at) AS fetched_at,
  CAST(count(*) AS BIGINT) AS fetches
FROM ({_CAPTURE_URLS_SQL})
WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL AND length(html) > 0 GROUP BY normalized"""

SAME_SITE_SQL = f"""
SELECT c.seed_id, c.url, c.netloc = s.netloc AS same_site
FROM ({URL_PARTS_SQL.format(source="SELECT DISTINCT seed_id, url FROM web_captures WHERE seed_id IS NOT NULL")}) c
JOIN ({URL_PARTS_SQL.format(source="SELECT seed_id, start_url AS url FROM crawl_seeds")}) s ON c.seed_id = s.seed_id"""

RUN_OUTPUT_NAME_SQL = """
SELECT seed_id, substr(md5(strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S')), 1, 8) AS run_id,
  'output_' || substr(md5(strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S')), 1, 8) || '.jsonl' AS file_name
FROM crawl_seeds"""


def capture_status_summary(spark: SparkSession, d: str) -> DataFrame:
    """Fetch outcomes per crawl request."""
    filled = F.coalesce(F.length("html") > 0, F.lit(False)).alias("has_html")
    caps = distinct_captures(T.read_captures(spark, d).select("capture_id", "seed_id", "url", "status", filled))
    st, has_html = F.col("status"), F.col("has_html")
    is2xx = (st >= 200) & (st < 300)
    return caps.groupBy("seed_id").agg(
        F.count("*").cast("bigint").alias("captures"),
        F.count_if(F.coalesce(is2xx & has_html, F.lit(False))).cast("bigint").alias("ok"),
        F.count_if(F.coalesce(st.isNotNull() & ~is2xx, F.lit(False))).cast("bigint").alias("http_error"),
        F.count_if(st.isNull()).cast("bigint").alias("timeout"),
        F.count_if(F.coalesce(is2xx & ~has_html, F.lit(False))).cast("bigint").alias("empty"),
        F.countDistinct(normalize_url(F.col("url"))).cast("bigint").alias("urls"),
    )


def late_captures(spark: SparkSession, d: str) -> DataFrame:
    """Captures per fetch day and how many reached the store more than a day late."""
    caps = distinct_captures(T.read_captures(spark, d).select("capture_id", "fetched_at", "arrived_at"))
    lag = F.unix_micros("arrived_at") - F.unix_micros("fetched_at")
    return caps.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count("*").cast("bigint").alias("captures"),
        F.count_if(lag > 24 * 3600 * 1_000_000).cast("bigint").alias("late"),
        F.max(F.floor(lag / 1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def collection_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per site: successfully captured urls, how many the collection holds, how many are missing."""
    ok = _ok_urls(spark, d)
    known = COL.collection_urls(_docs(spark, d)).select("url", F.lit(True).alias("known"))
    j = ok.join(known, "url", "left")
    return j.groupBy(netloc(F.col("url")).alias("host")).agg(
        F.count("*").cast("bigint").alias("captured"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).cast("bigint").alias("in_collection"),
    ).withColumn("missing", F.col("captured") - F.col("in_collection"))


def distinct_url_estimate(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct normalised urls per host (HyperLogLog++), exact capture counts."""
    caps = T.read_captures(spark, d).select("capture_id", normalize_url(F.col("url")).alias("url"))
    return caps.groupBy(netloc(F.col("url")).alias("host")).agg(
        F.approx_count_distinct("url", 0.01).cast("bigint").alias("urls_estimate"),
        F.countDistinct("capture_id").cast("bigint").alias("captures"),
    )


def _chosen_pages(spark: SparkSession, d: str, rules: Rules) -> DataFrame:
    """The first successful capture of each url whose extraction is ok, with its texts."""
    raw = T.read_captures(spark, d)
    first = first_fetches(raw).select("capture_id")
    texts = P.page_texts(raw, rules)
    return texts.join(first, "capture_id", "left_semi")


def site_content_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per site: pages, words, page-type mix and content signals."""
    rules = _rules(spark, d)
    e = E.enrich(_chosen_pages(spark, d, rules).drop("full_text"), rules).withColumn(
        "host", netloc(normalize_url(F.col("url"))))
    types = e.groupBy("host", "content_type").agg(F.count("*").alias("n")).groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("content_type", "n"))).alias("content_types"))
    base = e.groupBy("host").agg(
        F.count("*").cast("bigint").alias("pages"),
        F.sum("word_count").cast("bigint").alias("words"),
        F.count_if(F.col("has_code")).cast("bigint").alias("with_code"),
        F.count_if(F.col("has_images")).cast("bigint").alias("with_images"),
        F.count_if(F.col("table_content").isNotNull()).cast("bigint").alias("with_tables"),
    )
    return base.join(types, "host").select(
        "host", "pages", "words", (F.col("words") / F.col("pages")).alias("avg_words"),
        F.col("content_types").cast("map<string,bigint>").alias("content_types"),
        "with_code", "with_images", "with_tables",
    )


def language_by_site(spark: SparkSession, d: str) -> DataFrame:
    """Language mix of each site's pages."""
    rules = _rules(spark, d)
    pages = _chosen_pages(spark, d, rules)
    langs = L.detect_language(pages.select("capture_id", "full_text"), _profiles(spark, d))
    j = pages.select("capture_id", netloc(normalize_url(F.col("url"))).alias("host")).join(langs, "capture_id")
    counts = j.groupBy("host", "language").agg(F.count("*").cast("bigint").alias("pages"))
    return counts.withColumn("share", F.col("pages") / F.sum("pages").over(Window.partitionBy("host")))


def top_keywords_by_site(spark: SparkSession, d: str) -> DataFrame:
    """The 20 keywords found on most pages of each site."""
    rules = _rules(spark, d)
    pages = _chosen_pages(spark, d, rules)
    texts = pages.select("capture_id", "full_text")
    kws = K.keyword_lists(texts, K.rake_keywords(texts, _stops(spark, d).phrase))
    per_page = kws.select("capture_id", F.explode(F.array_distinct("keywords")).alias("keyword")).join(
        pages.select("capture_id", netloc(normalize_url(F.col("url"))).alias("host")), "capture_id")
    counts = per_page.groupBy("host", "keyword").agg(F.count("*").cast("bigint").alias("pages"))
    return top_per_group(counts, "host", [F.col("pages").desc(), F.col("keyword")], 20).select(
        "host", "rank", "keyword", "pages")


def top_per_group(df: DataFrame, key: str, order: list, k: int, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per ``key`` under ``order``, with a 1-based ``rank``; exact.

    Rows are spread over ``buckets`` salted sub-groups (by hash of the whole row), each keeps its own
    first k, and the final ranking sees at most buckets * k rows per key. A key holding a third of
    all rows is thus never sorted in one task.
    """
    salted = df.withColumn("_salt", F.abs(F.xxhash64(*df.columns)) % buckets)
    local = Window.partitionBy(key, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_salt", "_r")
    final = Window.partitionBy(key).orderBy(*order)
    return kept.withColumn("rank", F.row_number().over(final).cast("int")).filter(F.col("rank") <= k)


def crawl_page_types(spark: SparkSession, d: str) -> DataFrame:
    """Page-type mix of the pages each crawl reaches, by depth."""
    rules = _rules(spark, d)
    visited = _crawl(spark, d, rules).filter(F.col("fetched_ok"))
    first = first_fetches(T.read_captures(spark, d)).select("url", "capture_id")
    texts = P.page_texts(T.read_captures(spark, d), rules)
    types = texts.select("capture_id", E.content_type(F.col("url"), F.col("body_text"), rules).alias("content_type"))
    j = visited.join(first, "url", "left").join(types, "capture_id", "left")
    ct = F.coalesce(F.col("content_type"), F.lit("failed"))
    return j.groupBy("seed_id", "depth", ct.alias("content_type")).agg(F.count("*").cast("bigint").alias("pages"))


