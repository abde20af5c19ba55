"""Readers for the stored tables, always with a fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift import schemas


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(table_dir, name))


def read_captures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw capture rows, replays included."""
    return read_table(spark, table_dir, "web_captures")


def read_seeds(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "crawl_seeds")


def read_collection_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "collection_lines")


def read_lang_samples(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "lang_samples")


def read_stop_words(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "stop_words")


def read_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "extract_rules")


def read_redirects(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "url_redirects")


def read_partner_captures(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "partner_captures")


def read_revisits(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "page_revisits")


def is_success(status: Column, html: Column) -> Column:
    """A capture succeeds when its status is 2xx and its html is neither null nor empty."""
    return (status >= 200) & (status < 300) & html.isNotNull() & (F.length(html) > 0)
