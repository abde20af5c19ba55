"""The JSON-lines collection: typed parsing with quarantine, written-line counts, the writer's
round trip and the resume rule that makes a rerun write nothing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sitesift import schemas
from sitesift.plans.documents import append_documents, known_urls_of, read_documents
from sitesift.sources.collection import bad_lines, count_written, read_collection

# Made-up collection lines: blank, broken, wrong types, missing keys, non-ASCII and a repeat.
LINES = [
    (1, "output_aaaa0001.jsonl", 1, '{"url": "http://h/a", "title": "A", "word_count": 12, "language": "en"}'),
    (2, "output_aaaa0001.jsonl", 2, "   "),
    (3, "output_aaaa0001.jsonl", 3, '{"url": "http://h/b", "word_count": "12", "reading_time_minutes": 3}'),
    (4, "output_aaaa0001.jsonl", 4, '{"url": "http://h/c", "title": "trunc'),
    (5, "output_aaaa0002.jsonl", 1, '{"url": null, "title": "Caf\\u00e9 über", "keywords": ["x", 1]}'),
    (6, "output_aaaa0002.jsonl", 2, '[1, 2]'),
    (7, "output_aaaa0002.jsonl", 3, '{"url": "http://h/a", "title": "A", "word_count": 12, "language": "en"}'),
    (8, "output_aaaa0002.jsonl", 4, ""),
]


def _lines(spark):
    return spark.createDataFrame(LINES, schemas.COLLECTION_LINES)


def test_read_collection_types_and_quarantine(spark):
    docs = {r.line_id: r for r in read_collection(_lines(spark)).collect()}
    assert sorted(docs) == [1, 3, 5, 7]
    assert docs[1].word_count == 12 and docs[3].word_count is None
    assert docs[3].reading_time_minutes == 3.0
    assert docs[5].url is None and docs[5].title == "Café über" and docs[5].keywords == ["x", None]
    bad = {r.line_id: r.reason for r in bad_lines(_lines(spark)).collect()}
    assert set(bad) == {4, 6}


def test_count_written(spark):
    got = {r.file_name: (r.written, r.blank) for r in count_written(_lines(spark)).collect()}
    assert got == {"output_aaaa0001.jsonl": (3, 1), "output_aaaa0002.jsonl": (3, 1)}


def test_writer_round_trip_and_resume(spark, tmp_path):
    out = str(tmp_path / "docs")
    rows = [("http://h/x", "T", "body é", ["k"], 2, 8, "en", "other", "2026-03-01T00:00:00Z", 0.01, [], False, False),
            (None, "no url", "", [], 0, 0, "unknown", "other", "", 0.0, [], False, False)]
    docs = spark.createDataFrame(rows, schemas.DOCUMENT)
    append_documents(docs, out)
    back = read_documents(spark, out).collect()
    assert len(back) == 1 and back[0].asDict() == docs.collect()[0].asDict()
    text = "".join(r.value for r in spark.read.text(out).collect())
    assert "é" in text and json.loads(text)["title"] == "T"
    known = known_urls_of(read_collection(_lines(spark)), read_documents(spark, out))
    again = docs.join(known, "url", "left_anti")
    assert again.filter(F.col("url").isNotNull()).count() == 0


def test_compacted_collection_keeps_first_line_per_url(spark, tmp_path):
    from sitesift.operators.analytics import compact_collection
    from sitesift.plans.documents import write_compacted

    docs = read_collection(_lines(spark))
    summary = {r.url: (r.kept_line_id, r.copies) for r in compact_collection(docs).collect()}
    assert summary == {"http://h/a": (1, 2), "http://h/b": (3, 1)}
    out = str(tmp_path / "compacted")
    write_compacted(docs, out)
    back = read_documents(spark, out).collect()
    assert sorted(r.url for r in back) == ["http://h/a", "http://h/b"]


def test_text_behind_the_object_is_an_error(spark):
    # Broken lines made up for the test.
    lines = ['{"url":"a"}', '{"url":"b"} rest', '{"url":"c"} {"url":"d"}', '{"url":"e"},{"url":"f"}', '["g"]', " "]
    df = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    assert [r.url for r in read_collection(df).collect()] == ["a"]
    assert sorted(r.line_id for r in bad_lines(df).collect()) == [1, 2, 3, 4]


def test_last_value_of_a_repeated_key(spark):
    line = '{"url": "u", "word_count": 1, "url": "v"}'
    rows = spark.createDataFrame([(1, "f", 1, line)], "line_id long, file_name string, line_no int, line string")
    assert [(r.url, r.word_count) for r in read_collection(rows).collect()] == [("v", 1)]
    assert bad_lines(rows).collect() == []
