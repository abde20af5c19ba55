"""Crawl health kept current while captures arrive: fetch outcomes for every host and hour.

Captures can be replayed any time later, so the stream remembers every capture id it has counted, without a
watermark: the ids lie in the checkpointed state store, on disk with RocksDB, and grow with the captures. Late
rows count in the hour in which they were fetched. Each micro-batch writes the counts that it changed to a
folder of its own; a batch that is repeated after a stop overwrites that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitesift import schemas
from sitesift.functions.urls import netloc

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
COUNTS = ["captures", "ok", "http_error", "timeout", "empty"]


def health_counts(captures: DataFrame) -> DataFrame:
    """host, hour (start, UTC), captures, ok, http_error, timeout, empty; each capture id counts once."""
    status, filled = F.col("status"), F.coalesce(F.length("html") > 0, F.lit(False))
    good = (status >= 200) & (status < 300)
    outcome = F.when(status.isNull(), "timeout").when(~good, "http_error").when(filled, "ok").otherwise("empty")
    # whole hours since 1970 are UTC hours in every session time zone
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    once = captures.select("capture_id", netloc(F.col("url")).alias("host"), hour.alias("hour"), outcome.alias("outcome")).dropDuplicates(["capture_id"])
    return once.groupBy("host", "hour").agg(
        F.count("*").alias("captures"), *[F.count_if(F.col("outcome") == name).alias(name) for name in COUNTS[1:]]
    )


def start_health_stream(
    spark: SparkSession, source: str, counts_path: str, checkpoint_path: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Count the captures in the parquet files at ``source`` (a folder or a pattern) into ``counts_path``.

    Restarted with the same paths, the stream goes on where it stopped.
    """
    reader = spark.readStream.schema(schemas.CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{counts_path}/batch={batch}")

    writer = health_counts(reader.parquet(source)).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.foreachBatch(save).trigger(**trigger).start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def current_health(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest counts of every host and hour."""
    every = spark.read.parquet(counts_path)
    latest = every.groupBy("host", "hour").agg(F.max_by(F.struct(*COUNTS), "batch").alias("now"))
    return latest.select("host", "hour", "now.*")
