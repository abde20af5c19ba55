"""The crawl health stream: equal to one count over all captures, however the stream is cut, stopped and replayed."""

import os

from conftest import rows_of_spark
from pyspark.sql import functions as F

from sitesift.sources.tables import read_captures
from sitesift.streaming.crawl_health import current_health, health_counts, start_health_stream


def test_stream_equals_batch_after_stops_and_replays(spark, sf001, tmp_path):
    captures = read_captures(spark, sf001)
    source, counts, checkpoint = (str(tmp_path / name) for name in ("in", "counts", "checkpoint"))
    parts = [F.col("capture_id") % 3 == i for i in range(3)]
    for number, part in enumerate([parts[0], parts[1] | parts[0], parts[2]]):  # the second delivery repeats the first
        captures.filter(part).repartition(2).write.parquet(os.path.join(source, f"delivery{number}"))
        start_health_stream(spark, source + "/*", counts, checkpoint, max_files_per_trigger=1).awaitTermination()
    start_health_stream(spark, source + "/*", counts, checkpoint).awaitTermination()
    got = current_health(spark, counts)
    assert rows_of_spark(got) == rows_of_spark(health_counts(captures))
    assert got.filter("ok + http_error + timeout + empty != captures").count() == 0
    assert got.agg(F.sum("captures")).first()[0] == captures.select("capture_id").distinct().count()
