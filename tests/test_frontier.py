"""The stream of urls still to fetch: equal to one pass over all captures, however it is cut, stopped and replayed."""

import os

from conftest import rows_of_spark
from pyspark.sql import functions as F

from sitesift.functions.urls import normalize_url
from sitesift.sources.rules import load_rules
from sitesift.sources.tables import read_captures, read_rules
from sitesift.streaming.frontier import frontier, site_links, start_frontier_stream


def test_stream_equals_batch_after_stops_and_replays(spark, sf001, tmp_path):
    captures, rules = read_captures(spark, sf001), load_rules(read_rules(spark, sf001))
    source, tables, checkpoint = (str(tmp_path / name) for name in ("in", "tables", "checkpoint"))
    parts = [F.col("capture_id") % 3 == i for i in range(3)]
    for number, part in enumerate([parts[0], parts[1] | parts[0], parts[2]]):  # the second delivery repeats the first
        captures.filter(part).coalesce(1).write.parquet(os.path.join(source, f"delivery{number}"))
        start_frontier_stream(spark, source + "/*", tables, checkpoint, rules, max_files_per_trigger=1).awaitTermination()
        if not number:
            early = {r.url for r in frontier(spark, tables).collect()}
    known = captures.select(normalize_url(F.col("url")).alias("url")).distinct()
    want = site_links(captures, rules).join(known, "url", "left_anti").groupBy("url").agg(
        F.countDistinct("page").alias("linking_pages"), F.min("seen_at").alias("first_seen_at"))
    got = frontier(spark, tables)
    assert rows_of_spark(got) == rows_of_spark(want) != []
    assert early - {r.url for r in got.collect()}  # urls leave the list once they are captured
