"""The operators of this package applied to stored tables, each a function of (spark, table_dir).

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names, on the
driver and on every executor.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.functions.urls import resolve_url
from sitesift.llm import bpe, exact_dedup, license_scan, line_spread, packing, product_codes, pseudonyms, quality, shingle_join, url_policy
from sitesift.llm.storage import keep, read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1024, one row for each piece, with a checksum of its ids."""
    return packed_spans(read_table(spark, table_dir, "documents"))


def packed_spans(docs: DataFrame) -> DataFrame:
    """Where each part of each document stands in the sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def packed_tokens(docs: DataFrame) -> DataFrame:
    """The sequences themselves: the token ids of each piece, with its sequence and its offset there.

    The pieces are placed without their ids, which are joined to the places at the end, so they are
    shuffled only once.
    """
    pieces = keep(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("piece", F.monotonically_increasing_id()))
    places = packing.pack(pieces.select("doc_id", "start", "length", "doc_tokens", "piece"))
    return places.join(pieces.select("piece", "ids"), "piece").select(
        "doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"
    )


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret of the setting ``spark.sitesift.pseudonymKey``, or else a new one for this call.

    Pseudonyms stay the same from job to job, and can be undone, only under a key that is kept.
    """
    return (spark.conf.get("spark.sitesift.pseudonymKey", None) or secrets.token_hex(32)).encode()


def pseudonymized_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal numbers, dates and mail addresses."""
    return pseudonyms.pseudonymize(read_table(spark, table_dir, "documents"), pseudonym_key(spark))


def documents_without_spread_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    return line_spread.remove_spread_lines(read_table(spark, table_dir, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn from a sample of labelled documents, leaving out every fourth as held out."""
    learned = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    sample = (
        labels.select("doc_id", F.col("quality").alias("label")).where(learned & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(quality.SAMPLE)
    )
    return quality.fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out of the training."""
    docs = read_table(spark, table_dir, "documents")
    model = quality_model(docs, read_table(spark, table_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the template it is most like."""
    return license_scan.scan_licenses(read_table(spark, table_dir, "documents"))


#: Which parts of the crawled domains may be used.
URL_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page's verdict; its aliases are the stored redirects and the pages' canonical links."""
    pages = read_table(spark, table_dir, "pages")
    redirects = read_table(spark, table_dir, "url_redirects").where("location is not null").select(
        F.col("url").alias("source"), resolve_url(F.col("url"), F.trim("location")).alias("target")
    )
    return url_policy.judge_urls(pages, URL_RULES, redirects.unionByName(url_policy.canonical_links(pages)))


def bpe_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    coded = bpe.encode_and_decode(read_table(spark, table_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with the row that stays of all with the same text.

    The lower half of the id range is the snapshot, the upper half (with rows that have no id) the batch
    that is screened against it.
    """
    docs = read_table(spark, table_dir, "documents")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return exact_dedup.exact_duplicates(docs.where(earlier), docs.where(~earlier))


def near_duplicate_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest id it is linked with."""
    return shingle_join.near_duplicates(read_table(spark, table_dir, "documents"))


def compressed_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every sound vector's code of eight bytes with its error, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = read_table(spark, table_dir, "embeddings")
    codebooks = product_codes.learn_codebooks(vectors)
    if codebooks is None:
        return vectors.limit(0).selectExpr("vec_id", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    digest = hashlib.sha256(",".join(map(str, codebooks.numbers())).encode()).hexdigest()
    coded = keep(product_codes.compress(vectors, codebooks).select("vec_id", "label", "code", "error"))
    # Each label's total stands in several rows, and the vectors of a frequent label are dealt over them.
    lanes = 32
    totals = coded.groupBy("label").agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("total")).select(
        F.col("label").alias("of"), F.least("total", F.lit(2**63 - 1)).cast("long").alias("label_error"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
    )
    lane = F.pmod(F.xxhash64("vec_id", "code"), F.lit(lanes)).cast("int")
    return coded.withColumn("at", lane).join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("at") == F.col("lane"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
