"""The link, crawl and report jobs over a site of four pages, made up for the test, with all rows written out."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sitesift import jobs, schemas
from sitesift.plans.documents import require_body, run_summary

H = "http://h.example"
START = """<title>Harbour</title><body><main>Welcome to the harbour.<a href="/a">A</a><a href=" /b ">B</a><a href="/gone">g</a>
<a href="/login">l</a><a href="http://o.example/x">o</a><a href="mailto:me@h.example">m</a><a href=" ">none</a><a href="/a">again</a></main></body>"""
PAGE_A = "<body><main>Ships leave at noon.<a href='/'>home</a><a href='/a'>here</a><a href='/a/c#top'>c</a></main></body>"
DAY = dt.datetime(2026, 3, 1, 12)


@pytest.fixture(scope="module")
def site(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site"))
    captures = [
        (1, 1, f"{H}/", 200, START), (2, 1, f"{H}/a", 200, PAGE_A), (2, 1, f"{H}/a", 200, PAGE_A), (3, 1, f"{H}/b/", 404, "<p>none</p>"),
        (4, 1, f"{H}/island", 200, "<body><main>Nobody links here.</main></body>"),
    ]
    seeds = [(1, f"{H}/", 10, 5, None, DAY), (2, f"{H}/a", 2, 1, "/a", DAY), (3, f"{H}/login", 10, 5, None, DAY)]
    lines = [(1, "f", 1, '{"url": "http://h.example/a", "word_count": 1200, "content_type": "article", "language": "en", "fetched_at": ""}'),
             (2, "f", 2, '{"url": "u", "word_count": 2, "has_code": true, "reading_time_minutes": 1.5, "fetched_at": "2026-01-01T00:00:00Z"}')]
    tables = {"web_captures": [(i, s, u, st, DAY, DAY, html) for i, s, u, st, html in captures], "crawl_seeds": seeds, "collection_lines": lines}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    for name in ("extract_rules", "stop_words", "lang_samples"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return {tuple(r) for r in df.collect()}


def short(df):
    """Rows with the site's address left out."""
    return {tuple(v.removeprefix(H) if isinstance(v, str) else v for v in r) for r in df.collect()}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    "prune_boilerplate",
    "main_text",
    "table_content",
    "extract_tables",
])
def test_html_is_dealt_before_it_is_sorted(spark, site, job):
    steps = plan(getattr(jobs, job)(spark, site))
    assert steps.count("Exchange ") == 1 and "Sort" not in steps[steps.index("Exchange "):]


@pytest.mark.parametrize("job", [
    "has_code_job",
    "classify_content_type",
    "text_counts",
])
def test_texts_are_not_joined_with_their_captures(spark, site, job):
    assert plan(getattr(jobs, job)(spark, site)).count("Join ") == 0


def test_links(spark, site):
    assert short(jobs.extract_links(spark, site)) == {
        (1, 0, "/", "/a", "/a"), (1, 1, "/", "/b", "/b"), (1, 2, "/", "/gone", "/gone"), (1, 3, "/", "/login", "/login"),
        (1, 4, "/", "http://o.example/x", "http://o.example/x"), (1, 5, "/", "mailto:me@h.example", "mailto://me@h.example"), (1, 6, "/", "/a", "/a"),
        (2, 0, "/a", "/", "/"), (2, 1, "/a", "/a", "/a"), (2, 2, "/a", "/a/c#top", "/a/c"),
    }
    assert short(jobs.broken_links(spark, site)) == {
        ("/", "/b", "failed"), ("/", "/gone", "never_captured"), ("/", "/login", "never_captured"), ("/a", "/a/c", "never_captured")}
    assert rows(jobs.external_link_hosts(spark, site)) == {("h.example", "o.example", 1, 1)}
    degrees = short(jobs.link_degrees(spark, site))
    assert len(degrees) == 8 and degrees >= {("/", 6, 1, True), ("/a", 2, 1, True), ("/b", 0, 1, False), ("/a/c", 0, 1, False)}
    reasons = {(r.value, r.links, r.urls) for r in jobs.skipped_link_reasons(spark, site).collect()}
    assert len(reasons) == 11 and {r for r in reasons if r[1]} == {("/login", 1, 1), ("mailto:", 1, 1)}


def test_link_graph_and_patterns(spark, site):
    all_links = {("/", "/a", 0), ("/", "/b", 1), ("/", "/gone", 2), ("/a", "/", 0), ("/a", "/a", 1), ("/a", "/a/c", 2)}
    want = {(s, *link) for s in (1, 3) for link in all_links} | {(2, *link) for link in all_links if "/a" in link[1]}
    assert short(jobs.link_graph(spark, site)) == want
    kept = short(jobs.url_pattern_filter(spark, site))
    assert len(kept) == 3 * 8 and {r[1] for r in kept if r[0] == 2 and r[2]} == {"/a", "/a/c"} and all(r[2] for r in kept if r[0] != 2)


def test_crawls(spark, site):
    assert rows(jobs.crawl_summary(spark, site)) == {(1, 5, 2, 3, 2, False), (2, 2, 1, 1, 1, True), (3, 0, 0, 0, None, False)}
    assert rows(jobs.depth_of(spark, site)) == {(1, 1, 0, True), (2, 1, 1, True), (3, 1, 1, True), (4, 1, 0, False)}
    assert short(jobs.unreachable_pages(spark, site)) == {(1, "/island")}


def test_site_job_outcomes(spark, site):
    assert rows(jobs.seed_run_summary(spark, site)) == {(1, 5, 1, 3, 1), (2, 2, 0, 1, 1), (3, 0, 0, 0, 0)}


def test_enrich(spark, site):
    got = {r.capture_id: r for r in jobs.enrich(spark, site).collect()}
    assert set(got) == {1, 2, 4}
    page = got[4]
    # without a title, the page's url stands in for it
    assert (page.content_type, page.has_code, page.has_images, page.images, page.fetched_at) == ("other", False, False, [], "2026-03-01T12:00:00Z")
    assert page.reading_time_minutes == round(page.word_count / 200 + 1e-9, 2)


def test_collection_reports(spark, site):
    report = [(r.section, r.metric, r.value) for r in jobs.stats_report(spark, site).orderBy("line_no").collect()]
    assert report == [
        ("total", "documents", "2"), ("words", "average", "601"), ("words", "min", "2"), ("words", "max", "1,200"), ("chars", "average", "0"),
        ("language", "en", "1 (50.0%)"), ("language", "unknown", "1 (50.0%)"), ("content_type", "article", "1 (50.0%)"),
        ("content_type", "unknown", "1 (50.0%)"), ("reading", "average", "0.75"), ("signals", "code", "1"), ("signals", "images", "0"),
        ("dates", "range", "2026-01-01T00:00:00Z to 2026-01-01T00:00:00Z"),
    ]
    assert rows(jobs.word_count_quantiles(spark, site)) == {("article", 1, 1200, 1200), ("unknown", 1, 2, 2)}


def test_reasons_and_counts_of_a_run(spark):
    captures = spark.createDataFrame(
        [(1, "a", None, None), (2, "b", 500, None), (3, "c", 200, ""), (4, "d/", 204, "<p>"), (5, "e", 200, "<p>x"), (5, "e", 200, "<p>x")],
        "capture_id long, url string, status int, html string")
    bodies = spark.createDataFrame([(4, ""), (5, "x")], "capture_id long, body_text string")
    assert rows(require_body(captures, bodies)) == {(1, "a", "no_response"), (2, "b", "http_error"), (3, "c", "empty_html"), (4, "d/", "empty_body")}
    known = spark.createDataFrame([("://a",), ("://z",)], "url string")
    counts = run_summary(captures, known, spark.createDataFrame([("e",)], "url string"), spark.createDataFrame([(3,), (4,)], "written long"))
    assert rows(counts) == {(5, 1, 3, 1, 8)}
