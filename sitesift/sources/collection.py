"""The document collection stored as JSON lines: typed parsing, quarantine and write counts.

Each raw line is parsed once into a VARIANT (``try_parse_json``); a field is taken only when its
JSON type matches the column (a word_count written as the string "12" becomes null, integral
numbers are accepted for the double column). Of a repeated key the last value counts. Lines that are
blank are skipped, lines that are not one JSON object are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.functions.text import is_blank

INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _jtype(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def _field(v: Column, key: str, kind: str) -> Column:
    t = _jtype(v, key)
    if kind == "string":
        ok = t == "STRING"
        value = F.try_variant_get(v, f"$.{key}", "string")
    elif kind == "bigint":
        ok = t.isin(*INTEGRAL)
        value = F.try_variant_get(v, f"$.{key}", "bigint")
    elif kind == "double":
        ok = t.isin(*INTEGRAL) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
        value = F.try_variant_get(v, f"$.{key}", "double")
    elif kind == "boolean":
        ok = t == "BOOLEAN"
        value = F.try_variant_get(v, f"$.{key}", "boolean")
    elif kind == "array<string>":
        ok = t.startswith("ARRAY")
        value = F.transform(
            F.try_variant_get(v, f"$.{key}", "array<variant>"),
            lambda e: F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string")),
        )
    else:
        raise ValueError(kind)
    return F.when(ok, value)


DOC_FIELDS = [
    ("url", "string"),
    ("title", "string"),
    ("body_text", "string"),
    ("keywords", "array<string>"),
    ("word_count", "bigint"),
    ("char_count", "bigint"),
    ("language", "string"),
    ("content_type", "string"),
    ("fetched_at", "string"),
    ("reading_time_minutes", "double"),
    ("images", "array<string>"),
    ("has_code", "boolean"),
    ("has_images", "boolean"),
]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc`` (VARIANT or null) and ``status``: 'blank', 'valid', 'not_json' or 'not_object'.

    This lets the session's variants hold the last value of a repeated key; by default Spark refuses them.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Inside an array nothing but one value may stand, so text behind the object is an error as well.
    items = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    single = F.try_variant_get(items, "$[1]", "variant").isNull()
    return lines.withColumn("doc", F.when(single, F.try_variant_get(items, "$[0]", "variant"))).withColumn(
        "status",
        F.when(is_blank(F.col("line")), F.lit("blank"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(~F.schema_of_variant(F.col("doc")).startswith("OBJECT"), F.lit("not_object"))
        .otherwise(F.lit("valid")),
    )


def read_collection(lines: DataFrame) -> DataFrame:
    """Valid documents, one row per valid line, typed by the document schema."""
    c = classify_lines(lines).filter(F.col("status") == "valid")
    v = F.col("doc")
    return c.select(
        "line_id",
        "file_name",
        *[_field(v, name, kind).alias(name) for name, kind in DOC_FIELDS],
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: non-blank lines that are not exactly one JSON object, with the reason."""
    return (
        classify_lines(lines)
        .filter(F.col("status").isin("not_json", "not_object"))
        .select("line_id", "file_name", "line_no", F.col("status").alias("reason"), "line")
    )


def count_written(lines: DataFrame) -> DataFrame:
    """Per output file: non-blank lines (what the writer reports as written) and blank ones."""
    blank = is_blank(F.col("line"))
    return lines.groupBy("file_name").agg(
        F.count_if(~blank).cast("bigint").alias("written"),
        F.count_if(blank).cast("bigint").alias("blank"),
    )


def collection_urls(docs: DataFrame) -> DataFrame:
    """Distinct non-null url values of the collection: the resume set."""
    return docs.select("url").filter(F.col("url").isNotNull()).distinct()


# Reference SQL (DuckDB) for the typed documents of the collection, over a view named
# collection_lines: blank lines are skipped, lines that are not one JSON object are left out, and a
# field is taken only when its JSON type fits the column.
VALID_DOCUMENTS_SQL = r"""
SELECT line_id, file_name,
  CASE WHEN json_type(line, '$.url') = 'VARCHAR' THEN json_extract_string(line, '$.url') END AS url,
  CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
  CASE WHEN json_type(line, '$.body_text') = 'VARCHAR' THEN json_extract_string(line, '$.body_text') END AS body_text,
  CASE WHEN json_type(line, '$.word_count') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(line, '$.word_count') AS BIGINT) END AS word_count,
  CASE WHEN json_type(line, '$.char_count') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(line, '$.char_count') AS BIGINT) END AS char_count,
  CASE WHEN json_type(line, '$.language') = 'VARCHAR' THEN json_extract_string(line, '$.language') END AS language,
  CASE WHEN json_type(line, '$.content_type') = 'VARCHAR' THEN json_extract_string(line, '$.content_type') END AS content_type,
  CASE WHEN json_type(line, '$.fetched_at') = 'VARCHAR' THEN json_extract_string(line, '$.fetched_at') END AS fetched_at,
  CASE WHEN json_type(line, '$.reading_time_minutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(line, '$.reading_time_minutes') AS DOUBLE) END AS reading_time_minutes,
  CASE WHEN json_type(line, '$.has_code') = 'BOOLEAN' THEN CAST(json_extract(line, '$.has_code') AS BOOLEAN) END AS has_code,
  CASE WHEN json_type(line, '$.has_images') = 'BOOLEAN' THEN CAST(json_extract(line, '$.has_images') AS BOOLEAN) END AS has_images
FROM collection_lines
WHERE NOT regexp_matches(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
  AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

# Reference SQL (DuckDB): written and blank lines per output file.
COUNT_WRITTEN_SQL = r"""
SELECT file_name,
  CAST(count(*) FILTER (WHERE NOT regexp_matches(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')) AS BIGINT) AS written,
  CAST(count(*) FILTER (WHERE regexp_matches(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')) AS BIGINT) AS blank
FROM collection_lines GROUP BY file_name
"""
