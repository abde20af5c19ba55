"""The urls still to fetch, kept current while captures arrive.

Every micro-batch adds a part to two narrow tables: ``urls``, all urls that were captured, and ``links``, the
followable links to urls that no earlier batch has captured. The list is what ``links`` holds and ``urls``
lacks, so a url leaves it however late its capture arrives, and nothing is dropped for lateness. A batch that is
repeated after a stop overwrites its parts; a replayed capture adds the same links again, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitesift import schemas
from sitesift.functions.urls import first_skip_rule, netloc, normalize_url
from sitesift.operators.links import extract_links
from sitesift.sources.captures import successful_pages
from sitesift.sources.rules import Rules
from sitesift.sources.runs import is_complete

URLS = "url string"
LINKS = "url string, page string, seen_at timestamp"


def _stored(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch long").parquet(f"{path}/{name}")


def site_links(captures: DataFrame, rules: Rules) -> DataFrame:
    """Links that a crawler of the page's own host follows: url, page, seen_at (earliest), one row for each pair."""
    pages = successful_pages(captures)
    links = extract_links(pages).filter(
        (netloc(F.col("dst_url")) == netloc(F.col("src_url"))) & first_skip_rule(F.col("dst_url"), rules.skip_patterns).isNull()
    )
    dated = links.select("capture_id", "src_url", "dst_url").distinct().join(pages.select("capture_id", "fetched_at"), "capture_id")
    return dated.groupBy(F.col("dst_url").alias("url"), F.col("src_url").alias("page")).agg(F.min("fetched_at").alias("seen_at"))


def process_batch(captures: DataFrame, batch: int, path: str, rules: Rules) -> None:
    """Write the captured urls and the new links of one micro-batch."""
    urls = captures.select(normalize_url(F.col("url")).alias("url")).distinct()
    urls.write.mode("overwrite").parquet(f"{path}/urls/batch={batch}")
    known = _stored(captures.sparkSession, path, "urls", URLS).filter(F.col("batch") <= batch)
    site_links(captures, rules).join(known, "url", "left_anti").write.mode("overwrite").parquet(f"{path}/links/batch={batch}")


def start_frontier_stream(
    spark: SparkSession, source: str, path: str, checkpoint_path: str, rules: Rules, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Follow the captures in the parquet files at ``source`` (a folder or a pattern) and keep the tables in ``path``.

    Restarted with the same paths, the stream goes on where it stopped.
    """
    for name, schema in (("urls", URLS), ("links", LINKS)):
        if not is_complete(spark, f"{path}/{name}/batch=-1"):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{name}/batch=-1")
    reader = spark.readStream.schema(schemas.CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(lambda captures, batch: process_batch(captures, batch, path, rules)).trigger(**trigger).start()


def frontier(spark: SparkSession, path: str) -> DataFrame:
    """The list as it is now: url, linking_pages, first_seen_at."""
    open_links = _stored(spark, path, "links", LINKS).join(_stored(spark, path, "urls", URLS).select("url"), "url", "left_anti")
    pairs = open_links.groupBy("url", "page").agg(F.min("seen_at").alias("seen_at"))
    return pairs.groupBy("url").agg(F.count("*").alias("linking_pages"), F.min("seen_at").alias("first_seen_at"))
