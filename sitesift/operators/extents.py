"""Where the elements of a page end, and how much text they hold: the one step over a page that needs a stack."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The function travels with its tasks: executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Unclosed elements of these tags run to the end of the page (or the page's enclosing block).
BLOCK_TAGS = [
    "html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside",
    "table", "ul", "ol", "dl", "form", "noscript", "figure", "blockquote", "fieldset", "address",
    "center", "details", "menu",
]

HEADINGS = ["h1", "h2", "h3", "h4", "h5", "h6"]

# Block-level tags: opening or closing one of them ends an open paragraph.
PARAGRAPH_ENDERS = BLOCK_TAGS + [
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "hr", "li", "dd", "dt", "table", "tr", "td",
    "th", "thead", "tbody", "tfoot", "caption", "title", "option", "select", "textarea",
]

# Elements with implied ends: tag -> (opens that end it, closes that end it).
IMPLIED_END = {
    "p": (PARAGRAPH_ENDERS, PARAGRAPH_ENDERS),
    "li": (["li"], ["ul", "ol", "menu", "body", "html"]),
    "dt": (["dt", "dd"], ["dl", "body", "html"]),
    "dd": (["dt", "dd"], ["dl", "body", "html"]),
    "td": (["td", "th", "tr", "thead", "tbody", "tfoot"], ["tr", "table", "thead", "tbody", "tfoot"]),
    "th": (["td", "th", "tr", "thead", "tbody", "tfoot"], ["tr", "table", "thead", "tbody", "tfoot"]),
    "tr": (["tr", "thead", "tbody", "tfoot"], ["table", "thead", "tbody", "tfoot"]),
    "thead": (["tbody", "tfoot"], ["table"]),
    "tbody": (["tbody", "tfoot"], ["table"]),
    "tfoot": (["tbody"], ["table"]),
    "option": (["option", "optgroup"], ["select", "datalist", "optgroup"]),
}

#: Marks of tokens: a letter and the tag. Starts of elements with content, of empty ones, end tags.
OPEN, EMPTY, END = "s", "v", "e"

_RUN_ON = {OPEN + tag for tag in BLOCK_TAGS + HEADINGS}
_IMPLIED = {OPEN + tag: tag for tag in IMPLIED_END}
_ENDS: dict[str, list[str]] = defaultdict(list)
for _tag, (_opens, _closes) in IMPLIED_END.items():
    for _mark in {OPEN + t for t in _opens} | {EMPTY + t for t in _opens} | {END + t for t in _closes}:
        _ENDS[_mark].append(_tag)
_ENDS = dict(_ENDS)


def element_ends(marks: Sequence[str]) -> tuple[list[int], list[int], list[int], list[int]]:
    """For every token of a page: close, around, end, last.

    ``close`` is the element's own end tag and ``around`` the end tag of the closed element around the token
    (-1: none). ``end`` is where the element ends, and ``last`` the token up to which its text counts. An end tag
    closes the last open element of its name. Unclosed list items, paragraphs and table parts end where the next
    sibling or the enclosing block starts or ends; other unclosed blocks and headings with the closed element around
    them, or with the page; everything else is empty.
    """
    n = len(marks)
    close, around, end, last = [-1] * n, [-1] * n, list(range(n)), list(range(n))
    closes, opened = [False] * n, defaultdict(list)
    for i, mark in enumerate(marks):
        if mark[:1] == OPEN:
            opened[mark[1:]].append(i)
        elif mark[:1] == END and opened[mark[1:]]:
            close[opened[mark[1:]].pop()] = i
            closes[i] = True
    depth = 0
    next_close: dict[int, int] = {}
    next_end: dict[str, int] = {}
    for i in range(n - 1, -1, -1):
        mark = marks[i]
        if closes[i]:
            depth += 1
        around[i] = next_close.get(depth, -1)
        if close[i] >= 0:
            end[i] = last[i] = close[i]
            depth -= 1
        elif mark in _IMPLIED:
            end[i] = next_end.get(_IMPLIED[mark], n)
            last[i] = n - 1 if end[i] == n else i
        elif mark in _RUN_ON:
            end[i] = around[i] if around[i] >= 0 else n
            last[i] = min(end[i], n - 1)
        if closes[i]:
            next_close[depth] = i
        for tag in _ENDS.get(mark, ()):
            next_end[tag] = i
    return close, around, end, last


EXTENT = "array<struct<pos int, end int, matched boolean, around int, pruned boolean, seen long, text_len long, n_article long, n_item long>>"


def page_extents(pages: pa.Array) -> pa.Array:
    """The extent of every token of every page.

    pages: for each page its tokens' mark, length (of their text), prune (drop this element), article and item.
    ``pruned``: the token is inside a dropped element or starts one. ``seen``: length of the text up to here that is
    not pruned. ``text_len``, ``n_article`` and ``n_item``: what the element holds that is not pruned.
    """
    tokens, offsets = pages.flatten(), pages.offsets.to_numpy()
    offsets = offsets - offsets[0]
    marks = tokens.field("mark")
    prune = tokens.field("prune").to_numpy(zero_copy_only=False).astype(bool)
    counted = [tokens.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "article", "item")]
    size = len(tokens)
    pos, close, around, end = (np.full(size, -1, np.int32) for _ in range(4))
    pruned, seen, inside = np.zeros(size, bool), np.zeros(size, np.int64), [np.zeros(size, np.int64) for _ in counted]
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if a == b:
            continue
        pos[a:b] = np.arange(b - a)
        close[a:b], around[a:b], end[a:b], last = element_ends(marks[a:b].to_pylist())
        reach = np.maximum.accumulate(np.where(prune[a:b], end[a:b], -1))
        pruned[a:b] = prune[a:b] | (reach > np.arange(b - a))
        for values, held in zip(counted, inside, strict=True):
            sums = np.cumsum(np.where(pruned[a:b], 0, values[a:b]))
            held[a:b] = sums[last] - sums
            if held is inside[0]:
                seen[a:b] = sums
    fields = {
        "pos": pa.array(pos), "end": pa.array(end), "matched": pa.array(close >= 0), "around": pa.array(around, mask=around < 0), "pruned": pa.array(pruned),
        "seen": pa.array(seen), "text_len": pa.array(inside[0]), "n_article": pa.array(inside[1]), "n_item": pa.array(inside[2]),
    }
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(list(fields.values()), list(fields)))
