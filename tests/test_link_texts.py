"""Texts of links to a page, on hand-made pages."""

from sitesift.operators.link_texts import anchor_texts, link_texts

H = "http://h.example"


def test_anchor_texts(spark):
    pages = [
        (1, "<p><a href='/x'> Read <b>more</b><!-- no --> &amp; <script>no</script>more </a> outside <a name=n>no link</a><a href='/y'><img src=i></a>"),
        (2, "<div><a href='/x'>never closed</div>outside"),
        (3, "".join(f"<a href='/{i}'>text {i}</a> between " for i in range(300))),
        (4, "<a href=' '>blank</a>"), (5, ""), (6, None),
        (7, "<a href='/far'>" + "<i>w</i>" * 100 + "</a>"),
    ]
    got = {(r.capture_id, r.href): r.text for r in anchor_texts(spark.createDataFrame(pages, "capture_id long, html string")).collect()}
    want = {(1, "/x"): "Read more & more", (2, "/x"): "never closed", (7, "/far"): " ".join("w" * 100)} | {(3, f"/{i}"): f"text {i}" for i in range(300)}
    assert got == want


def test_counts(spark):
    pages = [
        (1, f"{H}/a", "<a href='/start'>Home</a><a href='/start#top'> HOME </a><a href='/a'>self</a><a href='mailto:me@h.example'>mail</a>"),
        (2, f"{H}/b", "<a href='/start'>home</a><a href='/start'>|</a><a href='http://o.example/x'>Other</a>"),
        (3, "http://o.example/c", f"<a href='{H}/start'>home</a><a href='{H}/start'>the   start</a>"),
    ]
    df = spark.createDataFrame([(i, u, u, html) for i, u, html in pages], "capture_id long, url string, norm_url string, html string")
    captured = spark.createDataFrame([(f"{H}/start",)], "url string")
    assert {tuple(r) for r in link_texts(df, captured).collect()} == {
        (f"{H}/start", "home", 3, 2, True), (f"{H}/start", "the start", 1, 1, True), ("http://o.example/x", "other", 1, 1, False)}
