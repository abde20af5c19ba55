"""An inverted index of the collection: which documents hold a word, and how much the word weighs in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.operators.keywords import WORD

BUCKETS = 256


def _bucket(word):
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_weights(docs: DataFrame) -> DataFrame:
    """word, url, occurrences, documents, weight: one row for each word of each document.

    docs: url (unique), title, body_text. Words are runs of letters, digits and '_' in any script, in lower
    case. The weight is occurrences * ln(N / documents) with N the number of all documents.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("body_text", F.lit("")))
    words = docs.select("url", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")).withColumn("word", F.lower("word"))
    found = words.groupBy("word", "url").agg(F.count("*").alias("occurrences"))
    held = found.groupBy("word").agg(F.count("*").alias("documents"))
    total = docs.agg(F.count("*").alias("total"))
    # One row of totals; a word that stands nearly everywhere is a large key, which adaptive execution splits.
    return found.join(held, "word").join(F.broadcast(total)).select(
        "word", "url", "occurrences", "documents", (F.col("occurrences") * F.ln(F.col("total") / F.col("documents"))).alias("weight")
    )


def write_index(weights: DataFrame, path: str) -> None:
    """Write the index to a new folder, in buckets by word and in each bucket sorted by word.

    Rows are dealt by (bucket, word, url): a word in very many documents fills several files, and a reader of
    one word skips all other buckets and, by the statistics in the files, nearly all other rows.
    """
    rows = weights.withColumn("bucket", _bucket("word"))
    rows.repartitionByRange("bucket", "word", "url").sortWithinPartitions("bucket", "word", "url").write.partitionBy("bucket").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index."""
    return spark.read.parquet(path).drop("bucket")


def documents_with(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The rows of one word, in any letter case, from the files of its bucket only."""
    number = spark.range(1).select(_bucket(F.lower(F.lit(word)))).first()[0]
    return spark.read.parquet(path).filter((F.col("bucket") == number) & (F.col("word") == F.lower(F.lit(word)))).drop("bucket")
