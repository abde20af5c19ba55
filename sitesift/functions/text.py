"""Text Column functions: Unicode white space, cleaning, counts and reading time.

Java's ``\\s`` only knows ASCII white space, so every pattern here uses ``WS``: the Unicode white
space set (the characters for which Python's ``str.isspace`` holds), which is what the document
format means by "white space".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII \t\n\v\f\r and space, the information separators U+001C-U+001F,
# NEL, NBSP, OGHAM SPACE MARK, U+2000-U+200A, LINE/PARAGRAPH SEPARATOR, NNBSP, MMSP, IDEOGRAPHIC SPACE.
WS_CHARS = r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WS = f"[{WS_CHARS}]"
# The same characters one by one.
WS_LIST = "\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Invisible characters removed before cleaning: zero-width and direction marks, embedding and
# override controls, word joiner and invisible operators, and the byte order mark.
INVISIBLE = r"[\x{200b}-\x{200f}\x{202a}-\x{202e}\x{2060}-\x{206f}\x{feff}]"

WORD_CHARS = r"\p{L}\p{N}_"

WORDS_PER_MINUTE = 200


def ws_strip(col: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.btrim(col, F.lit(WS_LIST))


def is_blank(col: Column) -> Column:
    """True when nothing is left after removing white space (null counts as blank)."""
    return F.coalesce(F.length(ws_strip(col)) == 0, F.lit(True))


def clean_text(col: Column) -> Column:
    """The document cleaning of extracted text.

    In order: drop invisible characters; each white space run becomes one space; strip; each run
    of '|' with surrounding spaces becomes one space; the same for '•'. There is no final strip, so
    ``'a | | b |'`` becomes ``'a  b '``. Null or empty input gives ``''``.
    """
    t = F.regexp_replace(F.coalesce(col, F.lit("")), INVISIBLE, "")
    t = F.regexp_replace(t, f"{WS}+", " ")
    t = F.trim(t)
    t = F.regexp_replace(t, r" *\|+ *", " ")
    t = F.regexp_replace(t, " *•+ *", " ")
    return t


def word_count(col: Column) -> Column:
    """Number of non-empty pieces after splitting on Unicode white space; 0 for null/empty."""
    pieces = F.split(F.coalesce(col, F.lit("")), f"{WS}+")
    return F.size(F.filter(pieces, lambda x: x != "")).cast("bigint")


def char_count(col: Column) -> Column:
    """Number of Unicode code points; 0 for null."""
    return F.coalesce(F.char_length(col), F.lit(0)).cast("bigint")


def reading_time(words: Column) -> Column:
    """Minutes at 200 words per minute, rounded half-up to two decimals, exactly."""
    return (F.floor((words + 1) / 2) / F.lit(100.0)).cast("double")


def round_half_up(col: Column, scale: int) -> Column:
    """Half-up rounding on the decimal value, returned as double (null stays null)."""
    return F.round(col.cast("decimal(38,18)"), scale).cast("double")


def full_text(title: Column, body: Column) -> Column:
    """Title and a space when the title is non-empty, then the body when non-empty."""
    t = F.when(F.coalesce(F.length(title), F.lit(0)) > 0, F.concat(title, F.lit(" "))).otherwise(F.lit(""))
    b = F.when(F.coalesce(F.length(body), F.lit(0)) > 0, body).otherwise(F.lit(""))
    return F.concat(t, b)


# Reference SQL (DuckDB): the text cleaning applied to the labelled sample texts, same patterns.
CLEAN_TEXT_SQL = f"""
SELECT sample_id,
  regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(text, '{INVISIBLE}', '', 'g'), '{WS}+', ' ', 'g'), '^ | $', '', 'g'),
    ' *\\|+ *', ' ', 'g'), ' *•+ *', ' ', 'g') AS cleaned
FROM lang_samples WHERE text IS NOT NULL"""
