"""Replace personal numbers, dates and mail addresses by pseudonyms of the same format.

Each value is checked for its format, written as a whole number below the number of values that the
format allows, permuted there by a Feistel network under a secret key, and written back. The permutation
is one to one: equal values get equal pseudonyms in every document, different ones never collide, and
who holds the key can undo it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROUNDS = 8


class Feistel:
    """Keyed one-to-one maps of the whole numbers below any size."""

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("the key must not be empty")
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, kind: str, size: int, i: int, half: int, bits: int) -> int:
        text = f"{kind}/{size}/{i}/{half}".encode()
        width = min(64, (bits + 7) // 8)
        out, block = b"", 0
        while len(out) * 8 < bits:
            out += hashlib.blake2b(text + b"/%d" % block, key=self.key, digest_size=width).digest()
            block += 1
        return int.from_bytes(out, "big") & ((1 << bits) - 1)

    def permute(self, value: int, size: int, kind: str, undo: bool = False) -> int:
        """Map ``value`` to another number below ``size``. Each ``kind`` has maps of its own."""
        if size < 2:
            return value
        bits = max(2, (size - 1).bit_length())
        low = bits // 2
        high = bits - low
        while True:  # values past the size are mapped on until one falls inside
            left, right = value >> low, value & ((1 << low) - 1)
            for i in range(_ROUNDS - 1, -1, -1) if undo else range(_ROUNDS):
                if i % 2:
                    right ^= self._round(kind, size, i, left, low)
                else:
                    left ^= self._round(kind, size, i, right, high)
            value = left << low | right
            if value < size:
                return value


def luhn_valid(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _refill(template: str, digits: str) -> str:
    """Put ``digits`` in the places of the template's digits."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in template)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _account(text: str, key: Feistel, undo: bool) -> str:
    """Card and account numbers. A number with a valid check digit gets another such number."""
    digits = _digits(text)
    size = 10 ** len(digits)
    if luhn_valid(digits):
        body = f"{key.permute(int(digits[:-1]), size // 10, 'card', undo):0{len(digits) - 1}}"
        return _refill(text, next(body + str(d) for d in range(10) if luhn_valid(body + str(d))))
    value = int(digits)
    while True:
        value = key.permute(value, size, "account", undo)
        if not luhn_valid(found := f"{value:0{len(digits)}}"):
            return _refill(text, found)


#: Telephone country codes of one and two digits; all others have three.
_COUNTRY_CODES = (
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
    "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98"
).split()


def _north_american(digits: str, key: Feistel, undo: bool) -> str | None:
    """Ten digits whose area and office start with 2 to 9 get other such digits; None if they do not."""
    area, office, line = int(digits[:3]), int(digits[3:6]), int(digits[6:])
    if area < 200 or office < 200:
        return None
    value, line = divmod(key.permute(((area - 200) * 800 + office - 200) * 10_000 + line, 800 * 800 * 10_000, "national", undo), 10_000)
    area, office = divmod(value, 800)
    return f"{area + 200}{office + 200}{line:04}"


def _phone(text: str, key: Feistel, undo: bool) -> str:
    """International numbers keep their country code, and a zero in brackets behind it."""
    digits = _digits(text)
    if not 7 <= len(digits) <= 15:
        return text
    code = next((digits[:n] for n in (1, 2) if digits[:n] in _COUNTRY_CODES), digits[:3])
    kept = code + "0" * bool(re.match(rf"\+{code}[ .-]?\(0\)", text))
    rest = digits[len(kept):]
    american = code == "1" and len(rest) == 10
    new = _north_american(rest, key, undo) if american else None
    value = int(rest)
    while new is None:
        value = key.permute(value, 10 ** len(rest), f"phone {code}", undo)
        new = f"{value:0{len(rest)}}"
        if american and min(new[0], new[3]) >= "2":  # belongs to the valid ones
            new = None
    return _refill(text, kept + new)


def _address(text: str, key: Feistel, undo: bool) -> str:
    """IPv4 addresses."""
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or text != ".".join(map(str, parts)):
        return text
    return ".".join(map(str, key.permute(int.from_bytes(bytes(parts), "big"), 2**32, "ip", undo).to_bytes(4, "big")))


def _social(text: str, key: Feistel, undo: bool) -> str:
    """US social security numbers: area 001-899 without 666, group 01-99, serial 0001-9999."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return text
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(key.permute(value, 898 * 99 * 9999, "social", undo), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


_FIRST_DAY, _DAYS = dt.date(1900, 1, 1), (dt.date(2100, 1, 1) - dt.date(1900, 1, 1)).days


#: What ``_days_like`` has found. A plain table travels to workers with its function, unlike a caching decorator.
_DAYS_BY_FORM: dict[tuple[int, bool], list[int]] = {}


def _form(date: dt.date) -> tuple[int, bool]:
    """Whether the day has one digit, two, or is no possible month, and whether the month has two digits."""
    return (date.day > 9) + (date.day > 12), date.month > 9


def _other_day(number: int, key: Feistel, undo: bool) -> dt.date:
    """The pseudonym of a day. It can be written in all ways in which the day itself can, so it is the same for all of them."""
    if not _DAYS_BY_FORM:
        found: dict[tuple[int, bool], list[int]] = {}
        for n in range(_DAYS):
            found.setdefault(_form(_FIRST_DAY + dt.timedelta(n)), []).append(n)
        _DAYS_BY_FORM.update(found)
    form = _form(_FIRST_DAY + dt.timedelta(number))
    days = _DAYS_BY_FORM[form]
    return _FIRST_DAY + dt.timedelta(days[key.permute(bisect_left(days, number), len(days), f"date {form}", undo)])


def _day_number(year: str, month: str, day: str) -> int | None:
    try:
        number = (dt.date(int(year), int(month), int(day)) - _FIRST_DAY).days
    except ValueError:
        return None
    return number if 0 <= number < _DAYS else None


def _date(text: str, key: Feistel, undo: bool) -> str:
    """Days from 1900 to 2099: year-month-day, day.month.year, or month/day/year.

    Where the year is last after slashes or hyphens and the second number can be no day of that month, the
    day comes first.
    """
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    if len(parts[0]) == 4:
        order = (0, 1, 2)
    elif mark == ".":
        order = (2, 1, 0)
    else:
        order = (2, 0, 1)
    if (number := _day_number(*(parts[i] for i in order))) is None:
        if order != (2, 0, 1) or (number := _day_number(parts[2], parts[1], parts[0])) is None:
            return text
        order = (2, 1, 0)
    _, month, day = (parts[i] for i in order)
    date = _other_day(number, key, undo)
    new = (f"{date.year}", f"{date.month:0{len(month)}}", f"{date.day:0{len(day)}}")
    return mark.join(new[order.index(i)] for i in range(3))


_MONTHS = "January February March April May June July August September October November December".split()


def _named_date(text: str, key: Feistel, undo: bool) -> str:
    """Dates with the English name of the month: March 5, 1984, or 5th March 1984."""
    month = re.search("[A-Z][a-z]+", text)[0]
    day, year = re.findall("[0-9]+", text)
    if (number := _day_number(year, str(_MONTHS.index(month) + 1), day)) is None:
        return text
    date = _other_day(number, key, undo)
    ending = "th" if date.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(date.day % 10, "th")
    new = re.sub("(?<=[0-9])(?:st|nd|rd|th)", ending, text.replace(month, _MONTHS[date.month - 1]))
    return _refill(new, f"{date.day:0{len(day)}}{date.year}")


def _national(text: str, key: Feistel, undo: bool) -> str:
    """Telephone numbers without a country code: North American ones, and others that start with a zero.

    A North American number gets the same pseudonym with and without its country code.
    """
    digits = _digits(text)
    if digits[0] == "0":
        if not 9 <= len(digits) <= 12:
            return text
        return _refill(text, f"0{key.permute(int(digits[1:]), 10 ** (len(digits) - 1), 'trunk', undo):0{len(digits) - 1}}")
    new = _north_american(digits[-10:], key, undo)
    return text if new is None else _refill(text, digits[:-10] + new)


#: Countries by the length of their bank account numbers (IBAN), without the country and the check digits.
_IBAN = {
    11: "NO", 12: "BE", 14: "DK FI FO GL NL SD FK", 15: "MK SI", 16: "AT BA EE KZ LT LU XK MN", 17: "CH CR HR LI LV",
    18: "BG BH DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM TL SO", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "LY PT ST",
    22: "IS TR", 23: "BI DJ FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HU LB NI PL SV", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU",
}


def _iban(text: str, key: Feistel, undo: bool) -> str:
    """The country stays, letters become letters and digits digits. Right check digits get right ones, wrong ones wrong ones."""
    plain = re.sub("[ -]", "", text)
    country, check, body = plain[:2], plain[2:4], plain[4:]
    sizes = [10 if c.isdigit() else 26 for c in body]
    shape = "".join("0" if c.isdigit() else "A" for c in body)
    value, size = 0, 1
    for c, n in zip(body, sizes, strict=True):
        value, size = value * n + (int(c) if n == 10 else ord(c) - 65), size * n

    def written(value: int) -> str:
        out = []
        for n in reversed(sizes):
            value, i = divmod(value, n)
            out.append(str(i) if n == 10 else chr(65 + i))
        return "".join(reversed(out))

    def right(body: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02}"

    if check == right(body):
        body = written(key.permute(value, size, f"iban {country} {shape}", undo))
        check = right(body)
    else:
        value += int(check) * size
        while True:
            value = key.permute(value, 100 * size, f"wrong iban {country} {shape}", undo)
            check, body = f"{value // size:02}", written(value % size)
            if check != right(body):
                break
    left = iter(country + check + body)
    return "".join(c if c in " -" else next(left) for c in text)


def _mail(text: str, key: Feistel, undo: bool) -> str:
    """The part before the @: letters become letters, digits digits; the host stays."""
    name, at, host = text.rpartition("@")
    sets = {True: "0123456789", False: "abcdefghijklmnopqrstuvwxyz"}
    value, size = 0, 1
    for c in name.lower():
        if c.isalnum():
            letters = sets[c.isdigit()]
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    shape = re.sub("[a-z]", "a", re.sub("[0-9]", "0", name.lower()))
    value = key.permute(value, size, f"mail {shape}", undo)
    out = []
    for c in reversed(name):
        if c.isalnum():
            letters = sets[c.isdigit()]
            value, i = divmod(value, len(letters))
            c = letters[i].upper() if c.isupper() else letters[i]
        out.append(c)
    return "".join(reversed(out)) + at + host


#: Ten digits in a row are a telephone number only behind one of these words.
_CALLS = "tel phone telephone call mobile cell fax".split()

#: What is looked for, in this order; where two patterns fit at one place, the first wins.
FORMATS: dict[str, tuple[str, Callable[[str, Feistel, bool], str]]] = {
    "mail": (r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "phone": (r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)", _phone),
    "iban": (rf"(?<!\w)(?:{'|'.join(f'(?:{names.replace(" ", "|")})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{n}}}' for n, names in _IBAN.items())})(?!\w)", _iban),
    "date": (
        r"(?<![\w.-])(?:\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?-\d\d?-\d{4}|(?<!/)(?:\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4})(?!/))(?![\w-]|\.\d)",
        _date,
    ),
    "named": (
        rf"(?<![\w.-])(?:(?:{'|'.join(_MONTHS)}) \d\d?(?:st|nd|rd|th)?,? \d{{4}}|\d\d?(?:st|nd|rd|th)? (?:{'|'.join(_MONTHS)}),? \d{{4}})(?![\w-]|\.\d)",
        _named_date,
    ),
    "social": (r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", _social),
    "ip": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    "account": (r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)", _account),
    "national": (
        r"(?<![\w.+/-])(?:(?:1[ .-]?)?(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
        r"|(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])\d{3,8}(?:[ -]\d{2,5}){0,3}"
        rf"|[2-9]\d\d[2-9]\d{{6}}(?:{'|'.join(rf'(?<=\b(?i:{word}){gap}[0-9]{{10}})' for word in _CALLS for gap in (' ', ': ', '[.] '))}))(?![\w/-]|\.\d)",
        _national,
    ),
}


def _any_of(names: list[str]) -> re.Pattern:
    return re.compile("|".join(f"(?P<{name}>{FORMATS[name][0]})" for name in names), re.ASCII)


_ANY = _any_of(list(FORMATS))
#: For texts without an @: how all other formats start is found much faster.
_NUMBERS = re.compile(f"(?=[0-9+(]|[A-Z][A-Z][0-9]|[ADFJMNOS][a-z][a-z])(?:{_any_of([name for name in FORMATS if name != 'mail']).pattern})", re.ASCII)


class Pseudonymizer:
    """Replaces all values in texts under one key, and undoes it."""

    def __init__(self, key: bytes, undo: bool = False):
        feistel = Feistel(key)
        self._value = lru_cache(100_000)(lambda kind, text: FORMATS[kind][1](text, feistel, undo))

    def replace(self, text: str) -> tuple[str, int]:
        """The text with its pseudonyms, and how many values were replaced."""
        count = 0

        def one(found: re.Match) -> str:
            nonlocal count
            new = self._value(found.lastgroup, found[0])
            count += new != found[0]
            return new

        return (_ANY if "@" in text else _NUMBERS).sub(one, text), count


def _replaced(batches: Iterator[pa.RecordBatch], key: bytes, undo: bool) -> Iterator[pa.RecordBatch]:
    names = Pseudonymizer(key, undo)
    for batch in batches:
        at = batch.schema.get_field_index("text")
        done = [(None, 0) if t is None else names.replace(t) for t in batch.column(at).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())],
            ["row", "text", "replaced"],
        )


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str | None = "replaced", undo: bool = False) -> DataFrame:
    """Return ``docs`` with pseudonyms in ``text_col`` and, if named, the number of replaced values.

    Found are mail addresses, telephone numbers with a country code, North American ones and those that start
    with a zero, dates in digits or with an English month name, IBANs, US social security numbers, IPv4 addresses, and card or account numbers of 13 to
    19 digits. However a date or an international number is written, its pseudonym is the same. Values that fail their format's check stay
    as they are. A null text stays null with a count of 0. All other columns and repeated rows are kept; a
    column named like ``count_col`` is replaced. ``undo`` restores the original text under the same key.
    """
    kept = [c for c in docs.columns if c != count_col]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept if c != text_col]).alias("row"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([*packed.schema.fields, T.StructField("replaced", T.IntegerType())])
    done = packed.mapInArrow(lambda batches: _replaced(batches, key, undo), schema)
    columns = [F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in kept]
    return done.select(*columns, *([F.col("replaced").alias(count_col)] if count_col else []))
