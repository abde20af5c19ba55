"""The document job on Structured Streaming: captures arrive as files, documents are appended.

The sink holds two folders with a part for each micro-batch: ``documents`` (JSON lines) and ``urls``, a narrow
table of the known urls that starts with those of the collection. A batch skips the urls of all earlier
batches, so neither the collection nor the documents are parsed again, and then writes its own parts. A batch
that is repeated after a stop overwrites them and gives the same documents.

Within a batch the first capture by arrival time (then capture_id) of each url wins, which makes the whole stream
equal to the batch job with captures ordered by arrival. Nothing is dropped for lateness: the only state is the
set of known urls, so there is no watermark to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitesift import schemas
from sitesift.plans.documents import DOC_COLUMNS, DocumentConfig, build_documents
from sitesift.sources.collection import collection_urls
from sitesift.sources.runs import is_complete


def known_urls(spark: SparkSession, sink_path: str, before: int) -> DataFrame:
    """The urls of the collection and of all micro-batches before the given one."""
    return spark.read.schema("url string, batch long").parquet(f"{sink_path}/urls").filter(F.col("batch") < before).select("url")


def process_batch(captures: DataFrame, batch: int, sink_path: str, cfg: DocumentConfig) -> None:
    """Write the new documents of one micro-batch and their urls."""
    spark = captures.sparkSession
    docs = build_documents(captures, known_urls(spark, sink_path, batch), cfg, order_col="arrived_at")
    part = f"{sink_path}/documents/batch={batch}"
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(part)
    spark.read.schema(schemas.DOCUMENT).json(part).select("url").write.mode("overwrite").parquet(f"{sink_path}/urls/batch={batch}")


def streamed_documents(spark: SparkSession, sink_path: str) -> DataFrame:
    """All documents that the stream has written to the sink."""
    return spark.read.schema(schemas.DOCUMENT).json(f"{sink_path}/documents").select(*DOC_COLUMNS)


def start_document_stream(
    spark: SparkSession,
    source_dir: str,
    collection_docs: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    cfg: DocumentConfig,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> StreamingQuery:
    """Start the stream of captures (parquet files named by ``file_glob`` landing in ``source_dir``)
    into ``sink_path``.

    Progress is checkpointed in ``checkpoint_path``; restarting with the same paths resumes where
    the last committed micro-batch ended, and a replayed micro-batch writes nothing new. The collection's urls are
    taken over when the stream starts for the first time.
    """
    first = f"{sink_path}/urls/batch=-1"
    if not is_complete(spark, first):
        collection_urls(collection_docs).write.mode("overwrite").parquet(first)
        spark.createDataFrame([], schemas.DOCUMENT).write.mode("overwrite").json(f"{sink_path}/documents/batch=-1")
    reader = spark.readStream.schema(schemas.CAPTURES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch: process_batch(df, batch, sink_path, cfg)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
