"""HTML character references decoded with Column expressions.

The named references are the HTML5 list shipped with Python's standard library
(``html.entities.html5``), restricted to the forms ending in ';'. Numeric references follow the
HTML5 rules: 0, surrogates and values above U+10FFFF become U+FFFD, and 0x80-0x9F are read as
windows-1252.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

NAMED = {k[:-1]: v for k, v in html.entities.html5.items() if k.endswith(";")}

# HTML5 numeric-reference fix-ups for 0x80-0x9F (windows-1252 code points).
CP1252 = {
    0x80: 0x20AC, 0x82: 0x201A, 0x83: 0x0192, 0x84: 0x201E, 0x85: 0x2026, 0x86: 0x2020,
    0x87: 0x2021, 0x88: 0x02C6, 0x89: 0x2030, 0x8A: 0x0160, 0x8B: 0x2039, 0x8C: 0x0152,
    0x8E: 0x017D, 0x91: 0x2018, 0x92: 0x2019, 0x93: 0x201C, 0x94: 0x201D, 0x95: 0x2022,
    0x96: 0x2013, 0x97: 0x2014, 0x98: 0x02DC, 0x99: 0x2122, 0x9A: 0x0161, 0x9B: 0x203A,
    0x9C: 0x0153, 0x9E: 0x017E, 0x9F: 0x0178,
}

# One character reference: named, decimal or hexadecimal, always closed by ';'.
REFERENCE = r"&(?:#[0-9]+;|#[xX][0-9a-fA-F]+;|[A-Za-z][A-Za-z0-9]{0,31};)"
# Split a string into references and the text between them.
PIECES = f"{REFERENCE}|[^&]+|&"

_PAIR, _KV = "\x01", "\x02"


def _packed_map(mapping: dict) -> Column:
    """A map held in one string literal and unpacked by ``str_to_map``.

    One literal keeps the plan small (a list literal would become thousands of expressions at every
    call site); the unpacking is constant-folded once by the optimizer.
    """
    text = _PAIR.join(f"{k}{_KV}{v}" for k, v in sorted(mapping.items()))
    return F.str_to_map(F.lit(text), F.lit(_PAIR), F.lit(_KV))


def _named_map() -> Column:
    return _packed_map(NAMED)


def _cp1252_map() -> Column:
    return _packed_map({str(k): str(v) for k, v in CP1252.items()})


def code_point_char(cp: Column) -> Column:
    """The string of one Unicode code point (given as a bigint)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "utf-32")


def decode_reference(ref: Column) -> Column:
    """Decode one reference string such as '&amp;', '&#233;' or '&#xE9;'; unknown names stay as written."""
    inner = F.substr(ref, F.lit(2))
    inner = F.regexp_replace(inner, ";$", "")
    is_hex = inner.rlike("^#[xX]")
    is_dec = inner.rlike("^#[0-9]")
    digits = F.regexp_replace(inner, "^#[xX]?0*(?=.)", "")
    num = (
        F.when((is_hex | is_dec) & (F.length(digits) > 8), F.lit(0x110000).cast("bigint"))
        .when(is_hex, F.conv(digits, 16, 10).cast("bigint"))
        .when(is_dec, digits.cast("bigint"))
    )
    fixed = F.coalesce(F.try_element_at(_cp1252_map(), num.cast("string")).cast("bigint"), num)
    invalid = (num == 0) | ((num >= 0xD800) & (num <= 0xDFFF)) | (num > 0x10FFFF)
    numeric = F.when(invalid, F.lit("�")).otherwise(code_point_char(fixed))
    named = F.coalesce(F.try_element_at(_named_map(), inner), ref)
    return F.when(is_hex | is_dec, numeric).otherwise(named)


def decode_entities(col: Column) -> Column:
    """Replace every character reference in a string by the characters it stands for."""
    pieces = F.regexp_extract_all(col, F.lit(PIECES), 0)
    decoded = F.array_join(
        F.transform(pieces, lambda p: F.when(p.rlike(f"^{REFERENCE}$"), decode_reference(p)).otherwise(p)),
        "",
    )
    return F.when(F.instr(col, "&") > 0, decoded).otherwise(col)


def is_known_reference(ref: Column) -> Column:
    """True for numeric references and for named ones in the HTML5 list."""
    name = F.regexp_replace(F.substr(ref, F.lit(2)), ";$", "")
    return ref.startswith("&#") | F.try_element_at(_named_map(), name).isNotNull()


def references(col: Column) -> Column:
    """All character references of a string, as written, in order."""
    return F.regexp_extract_all(col, F.lit(REFERENCE), 0)
