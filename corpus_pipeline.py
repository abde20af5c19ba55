"""From collected documents to packed training sequences, in five stages.

Each stage takes (spark, docs, table_dir) and returns the documents that it keeps, with the same columns;
the last returns the packed tokens. ``run`` writes every stage's result to the shared checkpoint folder and
goes on from the stored files, so a failure costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.llm import line_spread, pseudonyms, quality, queries, shingle_join
from sitesift.llm.storage import read_table
from sitesift.session import ensure_checkpoint_dir

GOOD = 0.7


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` as their text is now."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def _unused(docs: DataFrame, name: str) -> str:
    """A name for a passing column that none of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null texts are judged as empty ones; other columns stay."""
    model = queries.quality_model(docs, read_table(spark, table_dir, "labels"))
    score = _unused(docs, "quality_score")
    return quality.score_quality(docs, model, score_col=score).where(F.col(score) >= GOOD).drop(score)


def without_boilerplate(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop the lines that stand on many sites, and documents of which nothing is left. Other columns and null texts stay."""
    count = _unused(docs, "cut_lines")
    cut = line_spread.remove_spread_lines(docs, count_col=count)
    return _measured(cut.where((F.col(count) == 0) | (F.col("text") != "")).drop(count))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are told apart by id and text, so rows that repeat an id for another text are judged apart.
    """
    known = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("version"))
    groups = shingle_join.near_duplicates(docs.select(known.alias("doc_id"), "text"))
    stay = groups.where("doc_id = component_id").select("doc_id.id", "doc_id.version").distinct()
    rows = docs.select(F.struct("*").alias("row"), known.alias("known")).select("row", "known.*")
    return rows.join(stay, ["id", "version"]).dropDuplicates(["id", "version"]).select("row.*")


def with_pseudonyms(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal numbers, dates and mail addresses."""
    return _measured(pseudonyms.pseudonymize(docs, queries.pseudonym_key(spark), count_col=None))


def packed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens, a row with its ids for each piece."""
    return queries.packed_tokens(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``table_dir`` and return the packed tokens."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, table_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
