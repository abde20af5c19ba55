"""Pages are extracted where they lie: no sort, window or join over their tokens, and every page is cut once."""

import pytest

from sitesift.operators import extract as X
from sitesift.operators.extents import element_ends
from sitesift.operators.html import html_elements
from sitesift.plans.documents import candidate_captures
from sitesift.plans.pages import extracted_pages

# Made up for the test.
PAGE = "<title>Port</title><body><main>Ships<table><tr><td>a</td></tr></table><img src='/a.png'></main></body>"

PARTS = {
    "image": lambda model, rules: model.select(X.images()),
    "container": lambda model, rules: X.with_containers(model, rules).select("container"),
    "title": lambda model, rules: model.select(X.title()),
    "pruned": lambda model, rules: model.select(X.pruned_text(), X.pruned_elements(rules)),
    "main text": lambda model, rules: X.with_containers(model, rules).select(X.main_text()),
    "table": lambda model, rules: model.select(X.tables()),
}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("part", PARTS)
def test_extraction_needs_one_pass_over_the_pages(spark, rules, part):
    pages = spark.createDataFrame([(1, "http://h.example/", PAGE)], "capture_id long, url string, html string")
    steps = plan(PARTS[part](X.page_model(pages, rules, "url"), rules))
    assert not [word for word in ("Window", "Sort ", "Join", "Generate") if word in steps]
    assert steps.count("ArrowEvalPython [") == 1 and steps.count("(?is)<!--.*?") == 1 and steps.count("Exchange ") == 1


@pytest.mark.parametrize("part", PARTS)
def test_only_cut_html_is_held_for_python(spark, rules, part):
    pages = spark.createDataFrame([(1, "http://h.example/", PAGE)], "capture_id long, url string, html string")
    steps = plan(PARTS[part](X.page_model(pages, rules, "url"), rules))
    held = steps[steps.index("Project [", steps.index("ArrowEvalPython [")):]
    assert "(?is)<!--.*?" in held and "lambdafunction" not in held


def test_element_rows_cut_every_page_once(spark):
    pages = spark.createDataFrame([(1, PAGE)], "capture_id long, html string")
    steps = plan(html_elements(pages))
    assert steps.count("(?is)<!--.*?") == 1 and "Window" not in steps


def test_unclosed_elements_end_with_what_is_around_them():
    # <div><p>x<p>y</div><h1>z
    close, around, end, last = element_ends(["sdiv", "sp", "", "sp", "", "ediv", "sh1", ""])
    assert close == [5, -1, -1, -1, -1, -1, -1, -1]
    assert around == [5, 5, 5, 5, 5, -1, -1, -1]
    assert (end[0], end[1], end[3], end[6]) == (5, 3, 5, 8)
    assert (last[0], last[1], last[6]) == (5, 1, 7)


def test_known_urls_are_dropped_without_moving_html(spark):
    raw = spark.createDataFrame([(1, "http://h.example/", 200, PAGE), (2, "http://i.example/", 200, PAGE)], "capture_id long, url string, status int, html string")
    known = spark.createDataFrame([("http://i.example/",)], "url string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = candidate_captures(raw, known)
        by_url = plan(fresh).split("hashpartitioning(norm_url")[1].split("Project [")[1].split(" AS norm_url")[0]
        assert "capture_id" in by_url and "html#" not in by_url
        assert [r.capture_id for r in fresh.collect()] == [1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_extracted_texts_are_stored_compressed(spark, rules):
    pages = spark.createDataFrame([(1, "http://h.example/", PAGE)], "capture_id long, url string, html string")
    stored = extracted_pages(pages, rules, "url")
    files = stored.inputFiles()
    assert files and all(".zstd." in file for file in files)
    assert [(r.url, r.title) for r in stored.collect()] == [("http://h.example/", "Port")]
