"""Page content extraction over the page model of ``operators.html``.

A page is one row with its tokens in an array. Every function here is an expression over that array: "first <title>" is a
filter, "inside this element" a slice. So a page is extracted where it lies, without a shuffle.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.functions.text import WS, clean_text, ws_strip
from sitesift.functions.urls import let, resolve_url
from sitesift.operators.html import attr, boilerplate, html_pages
from sitesift.session import spread_pages
from sitesift.sources.rules import Rules

DOCUMENT_TAG = "[document]"
#: Elements that can stand before the body.
HEAD_TAGS = ["html", "head", "title", "meta", "link", "base", "noscript"]


def page_model(pages: DataFrame, rules: Rules, *keep: str) -> DataFrame:
    """The pages (capture_id, html) as the extractors read them, a row for each, with the ``keep`` columns.

    ``tokens``: see ``html_pages``; ``starts``: those that start an element; ``live``: those of them outside boilerplate.
    """
    model = html_pages(spread_pages(pages.select("capture_id", *keep, "html")), rules, keep)
    model = model.withColumn("starts", F.filter("tokens", lambda t: t["kind"] == "start"))
    return model.withColumn("live", F.filter("starts", lambda t: ~t["pruned"]))


def ordered_join(pos: Column, piece: Column, sep: str) -> Column:
    """Aggregate: non-empty pieces joined by ``sep`` in position order ('' when none)."""
    items = F.collect_list(F.when(piece != "", F.struct(pos.alias("p"), piece.alias("s"))))
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["s"]), sep)


def _inside(element: Column) -> Column:
    """The tokens between an element's tags."""
    return F.slice("tokens", element["pos"] + 2, F.greatest(element["end"] - element["pos"] - 1, F.lit(0)))


def _joined(tokens: Column, sep: str) -> Column:
    return F.array_join(F.transform(F.filter(tokens, lambda t: t["piece"] != ""), lambda t: t["piece"]), sep)


def _first(elements: Column | str, condition) -> Column:
    return F.try_element_at(F.filter(elements, condition), F.lit(1))


def _last(elements: Column | str, condition) -> Column:
    return F.try_element_at(F.filter(elements, condition), F.lit(-1))


def _document() -> Column:
    """The whole page; where no body tag opens one, the body that starts behind the title."""
    has_body = F.exists("starts", lambda t: t["tag"] == "body")
    content = _first("starts", lambda t: ~t["tag"].isin(HEAD_TAGS))["pos"]
    end, length = F.size("tokens"), F.try_element_at("tokens", F.lit(-1))["seen"]

    def build(title: Column) -> Column:
        titled = ~has_body & F.coalesce(title["pos"] < F.coalesce(content, end), F.lit(False))
        return F.struct(
            F.when(has_body, F.lit(DOCUMENT_TAG)).otherwise(F.lit("body")).alias("tag"),
            F.when(titled, title["end"]).otherwise(F.lit(-1)).alias("pos"), end.alias("end"),
            (length - F.when(titled, title["seen"] + title["text_len"]).otherwise(F.lit(0))).alias("text_len"),
        )

    return let(_first("starts", lambda t: t["tag"] == "title"), build)


def main_container(rules: Rules) -> Column:
    """The element with the page's main content: strategy, tag, pos, end, text_len.

    Strategies in order, first that yields wins: listing, semantic, role, class, largest, body. Needs ``document``, the
    column that ``with_containers`` adds first.
    """
    document = F.col("document")

    def found(strategy: str, element: Column, accept=lambda e: e.isNotNull()) -> Column:
        fields = ("tag", "pos", "end", "text_len")
        return let(element, lambda e: F.when(accept(e), F.struct(F.lit(strategy).alias("strategy"), *[e[c].alias(c) for c in fields])))

    def any_of(conditions: list) -> Column:
        cond = F.lit(False)
        for c in conditions:
            cond = cond | F.coalesce(c, F.lit(False))
        return cond

    def matches(kind: str, value: str, e: Column) -> Column:
        if kind == "tag":
            return e["tag"] == value.lower()
        if kind == "role":
            return e["role"] == value
        if kind == "class":
            return F.array_contains(e["classes"], value)
        if kind == "data_testid_contains":
            return F.instr(attr("data-testid", e["attrs"]), value) > 0
        return F.lit(False)

    # listing: first element of each rule, accepted with more than one article or item inside.
    found_by = []
    for _, same in groupby(sorted(rules.listing), key=lambda r: r[0]):
        same = list(same)
        hit = _first("live", lambda e: any_of([(e["tag"] == tag) & F.array_contains(e["classes"], cls) for _, tag, cls in same]))
        found_by.append(found("listing", hit, lambda e: (e["n_article"] > 1) | (e["n_item"] > 1)))

    # semantic: <main>; else one article; else the first article's parent, the common ancestor or the document.
    found_by.append(found("semantic", _first("live", lambda e: e["tag"] == "main")))

    def of_articles(articles: Column) -> Column:
        first, last_end = F.try_element_at(articles, F.lit(1)), F.array_max(F.transform(articles, lambda a: a["end"]))
        parent = _last("live", lambda e: (e["pos"] < first["pos"]) & (e["end"] >= first["end"]))
        common = _last("live", lambda e: (e["pos"] < first["pos"]) & (e["end"] >= last_end))
        around = F.coalesce(found("semantic", parent, lambda e: e["n_article"] > 1), found("semantic", common), found("semantic", document))
        return F.when(F.size(articles) == 1, found("semantic", first)).when(F.size(articles) > 1, around)

    found_by.append(let(F.filter("live", lambda e: e["tag"] == "article"), of_articles))
    found_by += [found("role", _first("live", lambda e: e["role"] == role)) for role in ("main", "article")]

    # class: content rules in order, first match of each, accepted on text length or items.
    for _, same in groupby(sorted(rules.content), key=lambda r: r[0]):
        same = list(same)
        hit = _first("live", lambda e: any_of([matches(kind, value, e) for _, kind, value in same]))
        found_by.append(found("class", hit, lambda e: (e["text_len"] > 100) | (e["n_item"] > 1)))

    # largest: div/section inside the body, not navigation-like, most text (first on ties), over 100.
    def excluded(e: Column) -> Column:
        label, ident = F.lower(F.concat_ws(" ", e["classes"])), F.lower(F.coalesce(e["id"], F.lit("")))
        named = [F.instr(where, word) > 0 for word in rules.large_exclude for where in (label, ident)]
        return any_of([*named, e["role"].isin(list(rules.prune_roles))])

    def largest(body: Column) -> Column:
        blocks = F.filter("live", lambda e: e["tag"].isin("div", "section") & (e["text_len"] > 100) & (e["pos"] > body["pos"])
                          & (e["pos"] < body["end"]) & ~excluded(e))
        return F.array_max(F.transform(blocks, lambda e: F.struct(e["text_len"].alias("text_len"), (-e["pos"]).alias("early"), *[e[c].alias(c) for c in ("pos", "end", "tag")])))

    def extent(e: Column) -> Column:
        return F.when(e.isNotNull(), F.struct(e["pos"].alias("pos"), e["end"].alias("end")))

    body = _first("live", lambda e: e["tag"] == "body")
    found_by.append(found("largest", let(F.coalesce(let(body, extent), F.when(document["tag"] == "body", extent(document))), largest)))
    return F.coalesce(*found_by, found("body", body), found("body", document))


def with_containers(model: DataFrame, rules: Rules) -> DataFrame:
    """Add ``container``, the element with the page's main content."""
    return model.withColumn("document", _document()).withColumn("container", main_container(rules)).drop("document")


def main_text() -> Column:
    """Text nodes inside the container, outside boilerplate, stripped, joined by one space."""
    return F.coalesce(_joined(F.filter(_inside(F.col("container")), lambda t: ~t["pruned"]), " "), F.lit(""))


def pruned_text() -> Column:
    """The page's text outside boilerplate."""
    return _joined(F.filter("tokens", lambda t: ~t["pruned"]), " ")


def pruned_elements(rules: Rules) -> Column:
    """How many elements are boilerplate, nested ones included."""
    return F.size(F.filter("tokens", lambda t: boilerplate(t, rules))).cast("bigint")


def title() -> Column:
    """Title and its source by the fallback cascade: title, h1, og:title, twitter:title, data-title, url."""
    def text(tag: str) -> Column:
        return let(_first("starts", lambda t: t["tag"] == tag), lambda e: F.when(e.isNotNull(), _joined(_inside(e), "")))

    def meta(key: str, value: str) -> Column:
        return attr("content", _first("starts", lambda t: (t["tag"] == "meta") & (attr(key, t["attrs"]) == value))["attrs"])

    data_title = attr("data-title", _first("starts", lambda t: attr("data-title", t["attrs"]).isNotNull())["attrs"])
    found = [
        ("title", text("title")), ("h1", text("h1")), ("og", meta("property", "og:title")),
        ("twitter", meta("name", "twitter:title")), ("data_title", ws_strip(data_title)),
    ]
    return F.coalesce(
        *[let(value, lambda v: F.when(F.length(v) > 0, F.struct(v.alias("title"), F.lit(source).alias("source")))) for source, value in found],
        F.struct(F.col("url").alias("title"), F.lit("url").alias("source")),
    )


def tables() -> Column:
    """Every table that has rows, in order: table_idx, pos, pruned, rows (arrays of cell texts).

    Rows are those of the table's first thead, then those of its first tbody (all its rows when it
    has none); a body row whose markup equals a head row is dropped; cells are th/td texts, each
    the stripped text nodes joined by a space, empty cells dropped; rows without cells dropped.
    A table, row or cell holds what stands in tables nested in it, too.
    """
    def start(*tags: str):
        return lambda t: (t["kind"] == "start") & t["tag"].isin(*tags)

    def within(row: Column, part: Column) -> Column:
        return F.coalesce((row["pos"] > part["pos"]) & (row["pos"] < part["end"]), F.lit(False))

    def cells(row: Column) -> Column:
        return F.filter(F.transform(F.filter(_inside(row), start("td", "th")), lambda c: _joined(_inside(c), " ")), lambda c: c != "")

    def markup(row: Column) -> Column:
        return F.array_join(F.transform(F.slice("tokens", row["pos"] + 1, row["end"] - row["pos"]), lambda t: t["raw"]), "")

    def parts(inner: Column) -> Column:
        return F.struct(F.filter(inner, start("tr")).alias("rows"), _first(inner, start("thead")).alias("head"), _first(inner, start("tbody")).alias("body"))

    def split(p: Column) -> Column:
        return F.struct(
            F.filter(p["rows"], lambda r: within(r, p["head"])).alias("head"),
            F.filter(p["rows"], lambda r: p["body"].isNull() | within(r, p["body"])).alias("body"),
        )

    def texts(p: Column) -> Column:
        repeated = let(F.transform(p["head"], markup), lambda heads: F.when(F.size(heads) == 0, p["body"]).otherwise(
            F.filter(p["body"], lambda r: ~F.array_contains(heads, markup(r)))))
        body = F.transform(repeated, lambda r: F.transform(cells(r), lambda c: F.regexp_replace(c, f"{WS}+", " ")))
        return F.filter(F.concat(F.transform(p["head"], cells), body), lambda r: F.size(r) > 0)

    found = F.transform(F.filter("starts", lambda t: t["tag"] == "table"), lambda t, i: F.struct(
        i.alias("table_idx"), t["pos"].alias("pos"), t["pruned"].alias("pruned"), let(let(let(_inside(t), parts), split), texts).alias("rows")))
    return F.filter(found, lambda t: F.size(t["rows"]) > 0)


def table_text(table: Column) -> Column:
    """Cells joined by ' | ', rows by line feeds."""
    return F.array_join(F.transform(table["rows"], lambda cells: F.array_join(cells, " | ")), "\n")


def table_content() -> Column:
    """The texts of all ``tables`` joined by one space, null without any."""
    return F.when(F.size("tables") > 0, F.array_join(F.transform("tables", table_text), " "))


def body_text() -> Column:
    """``main_text`` plus the text of each live table inside the container, cleaned."""
    box = F.col("container")
    inside = F.filter("tables", lambda t: ~t["pruned"] & (t["pos"] > box["pos"]) & (t["pos"] < box["end"]))
    return clean_text(F.array_join(F.concat(F.array("main_text"), F.transform(inside, table_text)), " "))


def images() -> Column:
    """Ordered, unique, absolute image URLs of the page (whole page, nothing pruned)."""
    def value(v: Column, is_src: bool = False) -> Column:
        return F.struct(v.alias("v"), F.lit(is_src).alias("is_src"))

    def of_image(t: Column) -> Column:
        parts = F.filter(F.split(F.coalesce(attr("srcset", t["attrs"]), F.lit("")), ","), lambda p: ws_strip(p) != "")
        words = F.transform(parts, lambda p: value(F.split(ws_strip(p), f"{WS}+")[0]))
        lazy = F.array(value(attr("data-src", t["attrs"])), value(attr("data-lazy-src", t["attrs"])))
        return F.concat(F.array(value(attr("src", t["attrs"]), True)), words, lazy)

    def of_style(t: Column) -> Column:
        urls = F.regexp_extract_all(attr("style", t["attrs"]), F.lit(r"""url\(['"]?([^'")]+)['"]?\)"""), 1)
        return F.transform(urls, lambda u: value(ws_strip(u)))

    pictures = F.filter("starts", lambda t: t["tag"] == "img")
    styled = F.filter("starts", lambda t: attr("style", t["attrs"]).rlike("(?is)background.*image"))
    named = F.filter(F.concat(F.flatten(F.transform(pictures, of_image)), F.flatten(F.transform(styled, of_style))), lambda c: c["v"] != "")
    absolute = F.transform(named, lambda c: F.struct(resolve_url(F.col("url"), c["v"]).alias("v"), c["is_src"].alias("is_src")))
    usable = F.filter(absolute, lambda c: ~c["v"].startswith("data:") & ~(c["is_src"] & (c["v"].endswith(".ico") | c["v"].endswith(".svg"))))
    return F.array_distinct(F.transform(usable, lambda c: c["v"]))
