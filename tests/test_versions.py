"""Changes between captures of a url, and urls with the same body."""

import datetime as dt

from sitesift.operators.versions import page_changes, same_bodies


def test_page_changes(spark):
    day = dt.datetime(2026, 3, 1)
    bodies = [(1, "u", 0, "a a b"), (5, "u", 2, "c  b a"), (3, "u", 2, "b  a a"), (7, "u", 9, ""), (2, "v", 1, "x"), (4, "w", 3, "x y"), (6, "w", 3, "x y")]
    df = spark.createDataFrame([(i, u, day + dt.timedelta(n), b) for i, u, n, b in bodies], "capture_id long, url string, fetched_at timestamp, body_text string")
    got = {r["capture_id"]: (r["previous_capture_id"], r["changed"], r["words_added"], r["words_removed"]) for r in page_changes(df).collect()}
    assert got == {3: (1, True, 0, 0), 5: (3, True, 1, 1), 7: (5, True, 0, 3), 6: (4, False, 0, 0)}


def test_same_bodies(spark):
    rows = [("http://a/2", "not found"), ("http://a/1", "not found"), ("http://B/1", "not found"), ("http://a/3", "Not found"), ("http://c/1", "x"), ("http://c/2", "x")]
    got = {tuple(r) for r in same_bodies(spark.createDataFrame(rows, "url string, body_text string")).collect()}
    assert got == {(u, "http://B/1", 3, 2) for u in ("http://a/2", "http://a/1", "http://B/1")} | {(u, "http://c/1", 2, 1) for u in ("http://c/1", "http://c/2")}
