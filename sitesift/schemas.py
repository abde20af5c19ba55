"""Fixed schemas of every table the library reads or writes.

Schemas are never inferred: a reader that sees an unexpected column type fails loudly
instead of silently changing the meaning of a job.
"""

from pyspark.sql import types as T

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("seed_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

SEEDS = T.StructType(
    [
        T.StructField("seed_id", T.LongType()),
        T.StructField("start_url", T.StringType()),
        T.StructField("max_pages", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("url_pattern", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

COLLECTION_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LANG_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

STOP_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]
)

EXTRACT_RULES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

REDIRECTS = T.StructType(
    [
        T.StructField("redirect_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)

PARTNER_CAPTURES = T.StructType(
    [
        T.StructField("partner_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

PAGE_REVISITS = T.StructType(
    [
        T.StructField("revisit_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

# One document of the collection, in the field order of the JSON lines we write.
DOCUMENT_FIELDS = [
    ("url", T.StringType()),
    ("title", T.StringType()),
    ("body_text", T.StringType()),
    ("keywords", T.ArrayType(T.StringType())),
    ("word_count", T.LongType()),
    ("char_count", T.LongType()),
    ("language", T.StringType()),
    ("content_type", T.StringType()),
    ("fetched_at", T.StringType()),
    ("reading_time_minutes", T.DoubleType()),
    ("images", T.ArrayType(T.StringType())),
    ("has_code", T.BooleanType()),
    ("has_images", T.BooleanType()),
]

DOCUMENT = T.StructType([T.StructField(n, t) for n, t in DOCUMENT_FIELDS])

TABLE_SCHEMAS = {
    "web_captures": CAPTURES,
    "crawl_seeds": SEEDS,
    "collection_lines": COLLECTION_LINES,
    "lang_samples": LANG_SAMPLES,
    "stop_words": STOP_WORDS,
    "extract_rules": EXTRACT_RULES,
    "url_redirects": REDIRECTS,
    "partner_captures": PARTNER_CAPTURES,
    "page_revisits": PAGE_REVISITS,
}
