"""Reading stored tables and keeping intermediates where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesift.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from those files.

    Spark removes the files when the frame is no longer referenced if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
