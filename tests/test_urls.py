"""URL algebra: the crawler's normalisation, same-site test, skip rules and RFC 3986 resolution."""

from __future__ import annotations

from urllib.parse import urljoin, urlparse

from pyspark.sql import functions as F

from sitesift.functions.urls import first_skip_rule, netloc, normalize_url, resolve_url, split_url


def _one(spark, col_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    return [r[0] for r in df.select(col_fn(F.col("u"))).collect()]


def test_normalize_cases(spark):
    cases = {
        "http://example.com/page/": "http://example.com/page",
        "http://example.com/page#section": "http://example.com/page",
        "http://h/": "http://h/",
        "http://h": "http://h",
        "http://h/a?q=x/": "http://h/a?q=x",
        "http://h/?q=x/": "http://h/?q=x/",
        "http://h/a?": "http://h/a",
        "http://h//": "http://h",
        "HTTP://Shop.H/a/": "http://Shop.H/a",
        "http://h/a;p?q=1#top": "http://h/a;p?q=1",
    }
    got = _one(spark, normalize_url, list(cases))
    assert got == list(cases.values())
    assert _one(spark, normalize_url, got) == got


def test_split_matches_urlparse(spark):
    urls = ["http://h/a;p?q#f", "https://user@Host:8080/x/y.html?a=1&b=2", "http://h/a b|c[x]", "//h/p", "/rel?x",
            "mailto:a@b", "http://h\t/p\n"]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(split_url(F.col("u")).alias("s")).collect()
    for u, r in zip(urls, got):
        p = urlparse(u)
        assert tuple(r.s) == (p.scheme, p.netloc, p.path, p.params, p.query, p.fragment), u


def test_same_site_is_netloc_equality(spark):
    df = spark.createDataFrame(
        [("http://example.com/page", "http://example.com"), ("http://other.com/page", "http://example.com"),
         ("https://example.com/x", "http://example.com/"), ("http://sub.example.com/", "http://example.com"),
         ("http://Example.com/", "http://example.com")], "u string, s string")
    got = [r[0] for r in df.select(netloc(F.col("u")) == netloc(F.col("s"))).collect()]
    assert got == [True, False, True, False, False]


def test_skip_rules(spark, rules):
    urls = ["http://h/login", "http://h/search?q=test", "http://h/page.pdf", "http://h/normal-page",
            "http://h/cartoons", "http://login.h/x", "http://h/a.pdf?x=1", "http://h/A.PDF"]
    got = _one(spark, lambda c: first_skip_rule(c, rules.skip_patterns).isNotNull(), urls)
    assert got == [True, True, True, False, True, True, False, True]


def test_resolve_matches_urljoin(spark):
    bases = ["http://h/a/b/c", "http://h", "http://h/a?x=1", "https://h/dir/page.html"]
    hrefs = ["/p", "p", "../p", "../../../../p", "./p/.", "?q", "#f", "//o/p", "mailto:a@b", "javascript:void(0)",
             "/a/./b/../c", "..", ".", "p?q#f", "tel:+1"]
    rows = [(b, h) for b in bases for h in hrefs]
    df = spark.createDataFrame(rows, "b string, h string")
    got = [r[0] for r in df.select(resolve_url(F.col("b"), F.col("h"))).collect()]
    assert got == [urljoin(b, h) for b, h in rows]


def test_resolve_with_an_empty_host(spark):
    rows = [("http://h/a/b?q=1#f", h) for h in ("//", "///p", "//?x", "//#z")]
    got = spark.createDataFrame(rows, "b string, h string").select(resolve_url(F.col("b"), F.col("h"))).collect()
    assert [r[0] for r in got] == ["http://h/a/b?q=1", "http://h/p", "http://h/a/b?x", "http://h/a/b?q=1#z"]
