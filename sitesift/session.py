"""Session helpers: a tuned local session for tests and tools, and checkpoint-directory handling."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sitesift") -> SparkSession:
    """A local session with the settings the jobs are written for (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # The jobs build thousands of Column expressions; noting the Python line of each takes seconds.
        .config("spark.sql.dataFrameQueryContext.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint directory, configuring it from the session when needed.

    On a cluster the directory must be a shared folder named by ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitesift-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a shared folder so iterative jobs can cut lineage"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a reused intermediate to the reliable checkpoint folder and continue from it.

    The rows are computed once. The plan then starts from the written files, so a lost executor
    reads them again instead of working from the raw input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_texts(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for rows with long texts: they are written compressed, and readers take only the columns they need."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/texts-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_pages(pages: DataFrame, key: str = "capture_id") -> DataFrame:
    """Hash-partition pages by ``key`` into ``spark.sql.shuffle.partitions`` parts.

    Tokenising html multiplies a row into hundreds of tokens, so the work per input byte is high.
    A fixed partition count keeps adaptive execution from merging the small html input into a
    single task, and the per-page windows that follow reuse this partitioning without a shuffle.
    """
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(n, key)

