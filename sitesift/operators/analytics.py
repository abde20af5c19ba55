"""Collection analytics: plain aggregates over the typed documents of the collection.

Every statistic is a partial (map-side) aggregate; the distributions are grouped counts whose size
is bounded by the number of distinct values, and the one-row summary combines one-row frames with
an equi-join on a constant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesift.functions.text import round_half_up
from sitesift.sources.collection import VALID_DOCUMENTS_SQL


def _avg(col: str):
    return round_half_up(F.avg(F.coalesce(F.col(col), F.lit(0)).cast("double")), 2)


def total_documents(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count("*").cast("bigint").alias("total_documents"))


def word_count_stats(docs: DataFrame) -> DataFrame:
    wc = F.coalesce(F.col("word_count"), F.lit(0))
    return docs.agg(
        round_half_up(F.avg(wc.cast("double")), 2).alias("avg_word_count"),
        F.min(wc).cast("bigint").alias("min_word_count"),
        F.max(wc).cast("bigint").alias("max_word_count"),
    )


def char_count_stats(docs: DataFrame) -> DataFrame:
    return docs.agg(_avg("char_count").alias("avg_char_count"))


def reading_time_stats(docs: DataFrame) -> DataFrame:
    return docs.agg(_avg("reading_time_minutes").alias("avg_reading_time"))


def distribution(docs: DataFrame, col: str) -> DataFrame:
    """Documents per stored value; null or missing becomes 'unknown'."""
    return docs.groupBy(F.coalesce(F.col(col), F.lit("unknown")).alias(col)).agg(
        F.count("*").cast("bigint").alias("documents")
    )


def distribution_shares(docs: DataFrame) -> DataFrame:
    """Both distributions with percent of all documents and report position."""
    total = total_documents(docs).withColumn("k", F.lit(1))
    parts = [
        distribution(docs, c).select(F.lit(c).alias("dimension"), F.col(c).alias("value"), "documents")
        for c in ("language", "content_type")
    ]
    both = parts[0].unionByName(parts[1]).withColumn("k", F.lit(1)).join(F.broadcast(total), "k")
    pos = Window.partitionBy("dimension").orderBy(F.col("documents").desc(), F.col("value"))
    return both.select(
        "dimension", "value", "documents",
        round_half_up(F.col("documents") * 100.0 / F.col("total_documents"), 1).alias("percent"),
        F.row_number().over(pos).cast("int").alias("position"),
    )


def signal_counts(docs: DataFrame) -> DataFrame:
    return docs.agg(
        F.count_if(F.coalesce(F.col("has_code"), F.lit(False))).cast("bigint").alias("with_code"),
        F.count_if(F.coalesce(F.col("has_images"), F.lit(False))).cast("bigint").alias("with_images"),
    )


def date_range(docs: DataFrame) -> DataFrame:
    f = F.when(F.col("fetched_at") != "", F.col("fetched_at"))
    return docs.agg(F.min(f).alias("first_fetched_at"), F.max(f).alias("last_fetched_at"))


def _dist_map(docs: DataFrame, col: str, name: str) -> DataFrame:
    d = distribution(docs, col)
    return d.agg(
        F.coalesce(F.map_from_entries(F.collect_list(F.struct(F.col(col), F.col("documents")))),
                   F.create_map().cast("map<string,bigint>")).alias(name)
    )


def collection_stats(docs: DataFrame) -> DataFrame:
    """The one-row summary: counts, averages, distributions, signals and date range."""
    wc = F.coalesce(F.col("word_count"), F.lit(0))
    f = F.when(F.col("fetched_at") != "", F.col("fetched_at"))
    main = docs.agg(
        F.count("*").cast("bigint").alias("total_documents"),
        round_half_up(F.avg(wc.cast("double")), 2).alias("avg_word_count"),
        F.min(wc).cast("bigint").alias("min_word_count"),
        F.max(wc).cast("bigint").alias("max_word_count"),
        _avg("char_count").alias("avg_char_count"),
        _avg("reading_time_minutes").alias("avg_reading_time"),
        F.count_if(F.coalesce(F.col("has_code"), F.lit(False))).cast("bigint").alias("with_code"),
        F.count_if(F.coalesce(F.col("has_images"), F.lit(False))).cast("bigint").alias("with_images"),
        F.min(f).alias("first_fetched_at"),
        F.max(f).alias("last_fetched_at"),
    ).withColumn("k", F.lit(1))
    langs = _dist_map(docs, "language", "languages").withColumn("k", F.lit(1))
    types = _dist_map(docs, "content_type", "content_types").withColumn("k", F.lit(1))
    j = main.join(langs, "k").join(types, "k")
    return j.select(
        "total_documents", "avg_word_count", "min_word_count", "max_word_count", "avg_char_count",
        "avg_reading_time", "languages", "content_types", "with_code", "with_images",
        "first_fetched_at", "last_fetched_at",
    )


def _report_dist(map_col: str, section: str):
    entries = F.array_sort(F.transform(
        F.map_entries(F.col(map_col)),
        lambda e: F.struct((-e["value"]).alias("neg"), e["key"].alias("key"), e["value"].alias("n")),
    ))
    return F.transform(entries, lambda e: F.struct(
        F.lit(section).alias("section"), e["key"].alias("metric"),
        F.concat(e["n"].cast("string"), F.lit(" ("),
                 F.format_number((e["n"] / F.col("total_documents")) * 100.0, 1), F.lit("%)")).alias("value"),
    ))


def stats_report(stats: DataFrame) -> DataFrame:
    """The summary as ordered report lines (line_no, section, metric, value)."""
    def line(section: str, metric: str, value):
        return F.array(F.struct(F.lit(section).alias("section"), F.lit(metric).alias("metric"),
                                value.cast("string").alias("value")))

    def num(col: str, digits: int):
        return F.format_number(F.coalesce(F.col(col), F.lit(0)).cast("double"), digits)

    dates = F.when(
        F.col("first_fetched_at").isNotNull() & F.col("last_fetched_at").isNotNull(),
        line("dates", "range", F.concat(F.col("first_fetched_at"), F.lit(" to "), F.col("last_fetched_at"))),
    ).otherwise(F.array().cast("array<struct<section:string,metric:string,value:string>>"))
    lines = F.concat(
        line("total", "documents", F.col("total_documents")),
        line("words", "average", num("avg_word_count", 0)),
        line("words", "min", F.format_number(F.coalesce(F.col("min_word_count"), F.lit(0)), 0)),
        line("words", "max", F.format_number(F.coalesce(F.col("max_word_count"), F.lit(0)), 0)),
        line("chars", "average", num("avg_char_count", 0)),
        _report_dist("languages", "language"),
        _report_dist("content_types", "content_type"),
        line("reading", "average", F.regexp_replace(num("avg_reading_time", 2), ",", "")),
        line("signals", "code", F.col("with_code")),
        line("signals", "images", F.col("with_images")),
        dates,
    )
    return stats.select(F.posexplode(lines).alias("i", "l")).select(
        (F.col("i") + 1).cast("int").alias("line_no"), "l.section", "l.metric", "l.value"
    )


def compact_collection(docs: DataFrame) -> DataFrame:
    """One row per non-null url: the first written line and the number of copies."""
    return docs.filter(F.col("url").isNotNull()).groupBy("url").agg(
        F.min("line_id").alias("kept_line_id"), F.count("*").cast("bigint").alias("copies")
    )


def word_count_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of word_count per content type (rank error 1/accuracy)."""
    d = docs.filter(F.col("word_count").isNotNull())
    return d.groupBy(F.coalesce(F.col("content_type"), F.lit("unknown")).alias("content_type")).agg(
        F.count("*").cast("bigint").alias("documents"),
        F.percentile_approx("word_count", [0.5, 0.9], accuracy).alias("q"),
    ).select("content_type", "documents", F.col("q")[0].cast("bigint").alias("p50"),
             F.col("q")[1].cast("bigint").alias("p90"))


# Reference SQL (DuckDB) of the collection statistics, each over the typed valid documents.
_DOCS = f"WITH docs AS ({VALID_DOCUMENTS_SQL})"

TOTAL_DOCUMENTS_SQL = f"{_DOCS} SELECT CAST(count(*) AS BIGINT) AS total_documents FROM docs"

WORD_COUNT_STATS_SQL = f"""{_DOCS}
SELECT CAST(round(CAST(avg(coalesce(word_count, 0)) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_word_count,
       min(coalesce(word_count, 0)) AS min_word_count, max(coalesce(word_count, 0)) AS max_word_count
FROM docs"""

CHAR_COUNT_STATS_SQL = f"""{_DOCS}
SELECT CAST(round(CAST(avg(coalesce(char_count, 0)) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_char_count FROM docs"""

READING_TIME_STATS_SQL = f"""{_DOCS}
SELECT CAST(round(CAST(avg(coalesce(reading_time_minutes, 0)) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_reading_time
FROM docs"""

LANGUAGE_DISTRIBUTION_SQL = f"""{_DOCS}
SELECT coalesce(language, 'unknown') AS language, CAST(count(*) AS BIGINT) AS documents FROM docs GROUP BY 1"""

CONTENT_TYPE_DISTRIBUTION_SQL = f"""{_DOCS}
SELECT coalesce(content_type, 'unknown') AS content_type, CAST(count(*) AS BIGINT) AS documents FROM docs GROUP BY 1"""

SIGNAL_COUNTS_SQL = f"""{_DOCS}
SELECT CAST(count(*) FILTER (WHERE coalesce(has_code, false)) AS BIGINT) AS with_code,
       CAST(count(*) FILTER (WHERE coalesce(has_images, false)) AS BIGINT) AS with_images
FROM docs"""

DATE_RANGE_SQL = f"""{_DOCS}
SELECT min(nullif(fetched_at, '')) AS first_fetched_at, max(nullif(fetched_at, '')) AS last_fetched_at FROM docs"""

COMPACT_COLLECTION_SQL = f"""{_DOCS}
SELECT url, min(line_id) AS kept_line_id, CAST(count(*) AS BIGINT) AS copies FROM docs WHERE url IS NOT NULL GROUP BY url"""

DISTRIBUTION_SHARES_SQL = f"""{_DOCS}, d AS (
  SELECT 'language' AS dimension, coalesce(language, 'unknown') AS value, count(*) AS documents FROM docs GROUP BY 2
  UNION ALL
  SELECT 'content_type', coalesce(content_type, 'unknown'), count(*) FROM docs GROUP BY 2
)
SELECT dimension, value, CAST(documents AS BIGINT) AS documents,
  CAST(round(CAST(100.0::DOUBLE * documents / (SELECT count(*) FROM docs) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS percent,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY documents DESC, value) AS INTEGER) AS position
FROM d"""

COLLECTION_STATS_SQL = f"""{_DOCS},
langs AS (SELECT coalesce(language, 'unknown') AS k, CAST(count(*) AS BIGINT) AS v FROM docs GROUP BY 1),
types AS (SELECT coalesce(content_type, 'unknown') AS k, CAST(count(*) AS BIGINT) AS v FROM docs GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS total_documents,
  CAST(round(CAST(avg(coalesce(word_count, 0)) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_word_count,
  min(coalesce(word_count, 0)) AS min_word_count, max(coalesce(word_count, 0)) AS max_word_count,
  CAST(round(CAST(avg(coalesce(char_count, 0)) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_char_count,
  CAST(round(CAST(avg(coalesce(reading_time_minutes, 0)) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_reading_time,
  (SELECT coalesce(map_from_entries(list(struct_pack(k := k, v := v))), MAP {{}}) FROM langs) AS languages,
  (SELECT coalesce(map_from_entries(list(struct_pack(k := k, v := v))), MAP {{}}) FROM types) AS content_types,
  CAST(count(*) FILTER (WHERE coalesce(has_code, false)) AS BIGINT) AS with_code,
  CAST(count(*) FILTER (WHERE coalesce(has_images, false)) AS BIGINT) AS with_images,
  min(nullif(fetched_at, '')) AS first_fetched_at, max(nullif(fetched_at, '')) AS last_fetched_at
FROM docs"""
