from sitesift.llm.url_policy import canonical_links, judge_urls

RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "spam.com", "/"), ("allow", "spam.com", "/ok/")]


def judged(spark, pages, aliases):
    pages = spark.createDataFrame(pages, "page_id long, url string, verdict string")
    rows = judge_urls(pages, RULES, spark.createDataFrame(aliases, "source string, target string")).collect()
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}, len(rows)


def test_rules_and_aliases(spark):
    chain = [(f"http://c.net/{i}", f"http://c.net/{i + 1}") for i in range(40)]
    pages = [
        (1, "http://A.bad.ORG/x/1?q", "extra"), (2, "http://notbad.org/x/1", None), (3, "https://c.net/0", None),
        (4, "http://d.net/1#top", None), (5, "no url", None), (6, None, None), (7, "http://spam.com/ok/1", None), (8, "http://e.net", None),
        (9, "http://shop.net/", None),
    ]
    aliases = [
        *chain, ("http://c.net/40", "http://spam.com/a"),  # a long chain that ends at a blocked address
        ("http://d.net/1", "http://spam.com/b"), ("http://d.net/1", "http://good.org/"),  # blocked and allowed
        ("http://spam.com/c", "http://spam.com/ok/1"), (None, "http://e.net"), ("http://e.net", "nowhere"),
        *[(f"http://hub{i}.net/", "http://shop.net/") for i in range(200)],
    ]
    got, rows = judged(spark, pages, aliases)
    assert rows == len(pages)
    assert got == {
        1: ("a.bad.org", "/x/1", "bad.org/x/", "block"), 2: ("notbad.org", "/x/1", "org/", "allow"),
        3: ("c.net", "/0", None, "block"), 4: ("d.net", "/1", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("spam.com", "/ok/1", "spam.com/ok/", "allow"), 8: ("e.net", "", None, "allow"), 9: ("shop.net", "/", None, "allow"),
    }


def test_empty_tables(spark):
    assert judged(spark, [], []) == ({}, 0)
    assert judged(spark, [(1, "http://a.net/", None)], [])[0][1][3] == "allow"


def test_canonical_links(spark):
    pages = [
        ("http://a.net/p?x=1", '<html><LINK href="/p" rel="canonical"><link rel=icon href=i>'),
        ("http://b.net/", "<link rel='canonical' href='https://www.b.net/home'>"), ("http://c.net/", "canonical"), ("http://d.net/", None),
    ]
    rows = canonical_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(map(tuple, rows)) == [("http://a.net/p?x=1", "http://a.net/p"), ("http://b.net/", "https://www.b.net/home")]
