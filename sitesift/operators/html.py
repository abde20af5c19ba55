"""HTML pages as tokens with element extents, one row for each page.

1. ``html_tokens`` cuts the html into tokens with one regular expression: start tags, end tags, text, comments,
   declarations, and whole script/style blocks (whose bodies are never text). It gives a row for each token.
2. ``html_pages`` keeps the tokens of a page in one array, in order, and adds where every element ends, what lies in
   boilerplate and how much text an element holds (``operators.extents``). Whatever stands inside an element
   is a slice of that array, so nothing about a page needs a sort, a window or a shuffle, and what is kept in memory
   at a time is a few pages.
3. ``html_elements`` gives the same tokens as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.functions.entities import decode_entities
from sitesift.functions.text import WS, ws_strip
from sitesift.operators.extents import EMPTY, END, EXTENT, OPEN, page_extents
from sitesift.sources.rules import Rules

# Token grammar. Alternatives in order: comment; script and style blocks (bodies are raw text; all of these
# run to the end of the page if unclosed); a tag whose quoted attribute values may hold '>'; a tag with unbalanced
# quotes; declarations and processing instructions; text, which may contain a '<' that cannot start a
# tag; a lone '<'. Repeated groups are possessive: java.util.regex then neither recurses nor backtracks.
TOKEN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script\b.*?(?:</script\s*>|\z)"
    r"|<style\b.*?(?:</style\s*>|\z)"
    r"""|</?[a-z](?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
    r"|</?[a-z][^>]*>"
    r"|<[!?][^>]*>"
    r"|(?:[^<]++|<(?![a-z/!?]))++"
    r"|<"
)

# One attribute inside a start tag: name, then an optional quoted or bare value.
ATTRIBUTE = r"""(?s)[\s/]([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?"""

# Elements that never have content.
VOID_TAGS = [
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
    "track", "wbr", "keygen", "command", "basefont", "frame", "isindex",
]


ITEM_CLASS = "(?i)product|item"


def token_kind(raw: Column) -> Column:
    """'start', 'end', 'text', 'comment', 'decl' or 'raw' (a whole script/style block)."""
    return (
        F.when(~raw.startswith("<"), F.lit("text"))
        .when(raw.startswith("<!--"), F.lit("comment"))
        .when(raw.rlike(r"^<[!?]"), F.lit("decl"))
        .when(raw.rlike(r"(?i)^<(script|style)\b"), F.lit("raw"))
        .when(raw.rlike(r"^</[A-Za-z]"), F.lit("end"))
        .when(raw.rlike(r"^<[A-Za-z]"), F.lit("start"))
        .otherwise(F.lit("text"))
    )


def token_tag(raw: Column) -> Column:
    return F.lower(F.regexp_extract(raw, r"^</?([A-Za-z][^\s/>]*)", 1))


def tag_attributes(raw: Column) -> Column:
    """Array of (name, value) of a start tag, names lower-cased, values decoded."""
    body = F.regexp_replace(raw, r"^<[A-Za-z][^\s/>]*", "")
    names = F.transform(F.regexp_extract_all(body, F.lit(ATTRIBUTE), 1), lambda n: F.lower(n))
    values = F.transform(
        F.regexp_extract_all(body, F.lit(ATTRIBUTE), 2),
        lambda v: decode_entities(F.regexp_replace(v, r"""(?s)^"(.*)"$|^'(.*)'$""", "$1$2")),
    )
    return F.arrays_zip(names.alias("name"), values.alias("value"))


def html_tokens(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: capture_id, pos, kind, tag, raw, attrs, text (+ ``keep`` columns).

    ``attrs`` holds the attributes of start tags, ``text`` the entity-decoded text of text tokens.
    """
    exploded = pages.select(
        "capture_id", *keep,
        F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(TOKEN), 0)).alias("pos", "raw"),
    )
    raw = F.col("raw")
    t = exploded.withColumn("kind", token_kind(raw)).withColumn("tag", F.when(F.col("kind") != "text", token_tag(raw)))
    return t.withColumn(
        "attrs", F.when(F.col("kind") == "start", tag_attributes(raw))
    ).withColumn(
        "self_closing", (F.col("kind") == "start") & raw.rlike(r"/\s*>$")
    ).withColumn(
        "text", F.when(F.col("kind") == "text", decode_entities(raw))
    )


def attr(name: str, attrs: Column | None = None) -> Column:
    """Value of the first attribute called ``name`` of a start tag, null when absent."""
    attrs = F.col("attrs") if attrs is None else attrs
    return F.try_element_at(F.filter(attrs, lambda a: a["name"] == F.lit(name)), F.lit(1))["value"]


def has_attr(name: str) -> Column:
    return F.coalesce(F.exists(F.col("attrs"), lambda a: a["name"] == F.lit(name)), F.lit(False))


def class_tokens(col: Column) -> Column:
    return F.filter(F.split(F.coalesce(col, F.lit("")), f"{WS}+"), lambda x: x != "")


def boilerplate(token: Column | dict[str, Column], rules: Rules) -> Column:
    """Element matches a prune rule: its tag, its role value, or one of its class tokens."""
    cond = token["tag"].isin(list(rules.prune_tags)) if rules.prune_tags else F.lit(False)
    if rules.prune_roles:
        cond = cond | F.coalesce(token["role"].isin(list(rules.prune_roles)), F.lit(False))
    if rules.prune_classes:
        cond = cond | F.arrays_overlap(token["classes"], F.array(*[F.lit(c) for c in rules.prune_classes]))
    return token["kind"].isin("start", "raw") & F.coalesce(cond, F.lit(False))


def _fields(token: Column, names: list[str]) -> list[Column]:
    return [token[name].alias(name) for name in names]


_EXTENT = [field.split()[0] for field in EXTENT.removeprefix("array<struct<").split(", ")]


def _read(raw: Column) -> list[Column]:
    """What the text of a token tells by itself: kind, tag, raw, attrs."""
    kind = token_kind(raw)
    return [
        kind.alias("kind"), F.when(kind != "text", token_tag(raw)).alias("tag"), raw.alias("raw"),
        F.when(kind == "start", tag_attributes(raw)).alias("attrs"),
    ]


def _element(t: Column) -> dict[str, Column]:
    """The other fields of a token that ``_read`` has read; ``piece`` is its stripped text."""
    class_attr = attr("class", t["attrs"])
    return {
        "self_closing": (t["kind"] == "start") & t["raw"].rlike(r"/\s*>$"),
        "piece": F.when(t["kind"] == "text", ws_strip(decode_entities(t["raw"]))).otherwise(F.lit("")),
        "id": attr("id", t["attrs"]), "role": attr("role", t["attrs"]), "class_attr": class_attr,
        "classes": F.when(t["kind"].isin("start", "raw"), class_tokens(class_attr)),
    }


def html_pages(pages: DataFrame, rules: Rules = Rules(), keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: capture_id, the ``keep`` columns and ``tokens``, an array with a struct for each token.

    Its fields: pos, kind, tag, raw, attrs, self_closing, piece (stripped text, '' unless kind is 'text'), id, role,
    class_attr, classes, end (exclusive bound of an element's content), matched (a real end tag closes it), around (end tag
    of the closed element around the token), and, for the boilerplate that ``rules`` drop: pruned, seen, text_len,
    n_article, n_item (see ``operators.extents``).

    Spark holds the rows of a batch while Python works on it, and spills them to disk when they are many. So only the
    cut html is held; the fields, several times as large, are read for the extents and again behind them.
    """
    def mark(t: Column) -> Column:
        fields = _element(t)
        start, tag = t["kind"] == "start", t["tag"]
        empty = tag.isin(VOID_TAGS) | fields["self_closing"]
        sort = F.when(start & empty, F.concat(F.lit(EMPTY), tag)).when(start, F.concat(F.lit(OPEN), tag))
        article = start & (tag == "article")
        item = start & tag.isin("article", "div") & fields["class_attr"].rlike(ITEM_CLASS)
        return F.struct(
            sort.when(t["kind"] == "end", F.concat(F.lit(END), tag)).otherwise(F.lit("")).alias("mark"),
            F.char_length(fields["piece"]).alias("length"), boilerplate({"kind": t["kind"], "tag": tag} | fields, rules).alias("prune"),
            F.coalesce(article, F.lit(False)).cast("int").alias("article"), F.coalesce(item, F.lit(False)).cast("int").alias("item"),
        )

    def token(t: Column) -> Column:
        fields = [value.alias(name) for name, value in _element(t).items()]
        return F.struct(*_fields(t["extent"], _EXTENT), *_fields(t, ["kind", "tag", "raw", "attrs"]), *fields)

    cut = F.coalesce(F.regexp_extract_all("html", F.lit(TOKEN), 0), F.array().cast("array<string>"))
    extents = F.arrow_udf(page_extents, EXTENT)(F.transform(F.transform("cut", lambda raw: F.struct(*_read(raw))), mark))
    held = pages.select("capture_id", *keep, cut.alias("cut")).withColumn("extents", extents)
    read = F.zip_with("cut", "extents", lambda raw, extent: F.struct(*_read(raw), extent.alias("extent")))
    return held.select("capture_id", *keep, F.transform(read, token).alias("tokens"))


def html_elements(pages: DataFrame) -> DataFrame:
    """One row per token of the pages (capture_id, html): capture_id and the fields of ``html_pages``."""
    # The plain inline would have Spark test the size of the array first, and so cut every page twice.
    return html_pages(pages).select("capture_id", F.size("tokens").alias("page_end"), F.inline_outer("tokens"))
