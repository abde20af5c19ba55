"""Text cleaning, counts, reading time and the full text used by counts and language."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitesift.functions.text import char_count, clean_text, full_text, reading_time, word_count


def test_clean_text(spark):
    # Made-up strings with zero-width characters, NBSP, ideographic space, pipes and bullets.
    cases = {
        "wide   gaps    between  words": "wide gaps between words",
        "a | | b |": "a  b ",
        "x​y﻿": "xy",
        "  lead　and\ttrail \n": "lead and trail",
        "one • two •• three": "one two three",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == list(cases.values()) + [""]


def test_counts_and_reading_time(spark):
    df = spark.createDataFrame(
        [("Harbour news", "The ferry leaves at noon on every second day"), ("Boats", "Row or sail"), ("T", None),
         ("Boats", "oar " * 200), (None, None)], "title string, body string")
    ft = full_text(F.col("title"), F.col("body"))
    got = df.select(word_count(ft).alias("w"), char_count(ft).alias("c"),
                    reading_time(word_count(ft)).alias("r")).collect()
    assert got[0].w == 11
    assert got[1].c == 17
    assert got[2].c == 2
    assert 0.9 <= got[3].r <= 1.1
    assert (got[4].w, got[4].c) == (0, 0)


def test_reading_time_rounds_half_up(spark):
    df = spark.range(0, 2001).select(F.col("id").alias("w"))
    got = {r.w: r.r for r in df.select("w", reading_time(F.col("w")).alias("r")).collect()}
    for w, r in got.items():
        want = int(w * 100 / 200 + 0.5 + 1e-9) / 100 if w % 2 else w / 200
        assert abs(r - want) < 1e-9, (w, r, want)


def test_character_references(spark):
    from sitesift.functions.entities import decode_entities, decode_reference, is_known_reference

    df = spark.createDataFrame([("&amp;",), ("&eacute;",), ("&#233;",), ("&#xE9;",), ("&#150;",), ("&nosuch;",)], "r string")
    got = df.select(decode_reference(F.col("r")).alias("d"), is_known_reference(F.col("r")).alias("k")).collect()
    assert [r.d for r in got] == ["&", "é", "é", "é", "–", "&nosuch;"]
    assert [r.k for r in got] == [True, True, True, True, True, False]
    text = spark.createDataFrame([("a &amp; b &copy; &nosuch; &#x41;",)], "t string")
    assert text.select(decode_entities(F.col("t"))).first()[0] == "a & b © &nosuch; A"
    zeros = spark.createDataFrame([("&#00000000000065; &#x00000000041; &#99999999999999999999;",)], "t string")
    assert zeros.select(decode_entities(F.col("t"))).first()[0] == "A A \ufffd"
