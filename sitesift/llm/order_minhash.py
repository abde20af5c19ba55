"""Fingerprints that show how much of two texts is alike and in the same order (order min-hash).

A text is a row of words; its k-mers are the runs of ``k`` words, the last ones shorter. Equal k-mers get
occurrence numbers in text order, and every numbered k-mer a hash, a point on a circle. For each of ``size``
evenly spaced marks, the ``picks`` k-mers that follow it on the circle are taken: the minimal ones under
the hash turned to that mark. Put back in the order of the text, they are hashed together. Two texts share
such a tuple only if both hold its k-mers in the same order, so their share of equal tuples falls with
the edits between them, moved passages included.

Everything is a Spark expression. All steps but the sorting take time in proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitesift.functions.urls import let

#: Words for this purpose: letters and digits, long ones in pieces; any other sign stands alone.
WORDS = r"[\p{L}\p{M}\p{N}]{1,8}|[^\p{L}\p{M}\p{N}\s]"
# A k-mer is one long: its hash above, its place in the text in the lower bits.
_PLACE = 28
_PLACES = (1 << _PLACE) - 1


def _hash(x: Column) -> Column:
    return F.shiftright(x, _PLACE)


def _indexes(array: Column, keep) -> Column:
    """The indexes i of a non-empty array for which ``keep(item, item before, i)`` holds."""
    return F.filter(F.sequence(F.lit(0), F.size(array) - 1), lambda i: keep(F.get(array, i), F.get(array, i - 1), i))


def _numbered(kmers: Column) -> Column:
    """Sorted k-mers with the hashes of repeated ones changed by their occurrence number, sorted again."""
    repeats = F.filter(kmers, lambda x, i: (i > 0) & (_hash(x) == _hash(F.get(kmers, i - 1))))

    def number(again: Column) -> Column:
        starts = _indexes(again, lambda x, before, i: (i == 0) | (_hash(x) != _hash(before)))

        def runs(starts: Column) -> Column:
            def run(start: Column, j: Column) -> Column:
                x = F.slice(again, start + 1, F.coalesce(F.get(starts, j + 1), F.size(again)) - start)
                return F.transform(x, lambda x, i: F.xxhash64(_hash(x), i).bitwiseAND(~_PLACES).bitwiseOR(x.bitwiseAND(_PLACES)))

            return F.flatten(F.transform(starts, run))

        firsts = F.filter(kmers, lambda x, i: (i == 0) | (_hash(x) != _hash(F.get(kmers, i - 1))))
        return F.when(F.size(again) == 0, kmers).otherwise(F.sort_array(F.concat(firsts, let(starts, runs))))

    return let(repeats, number)


def order_minhash(text: Column, k: int = 3, picks: int = 2, size: int = 64) -> Column:
    """An array of ``size`` numbers from 0 to 65535. ``size`` must be a power of two.

    A null text counts as empty; texts without words have an empty array. Texts that differ only in white
    space have equal fingerprints.
    """
    bits = size.bit_length() - 1
    if size != 1 << bits:
        raise ValueError("size must be a power of two")

    def kmers(words: Column) -> Column:
        def kmer(word: Column, i: Column) -> Column:
            run = F.xxhash64(word, *[F.coalesce(F.get(words, i + j), F.lit("")) for j in range(1, k)])
            return run.bitwiseAND(~_PLACES).bitwiseOR(i.cast("long"))

        return F.sort_array(F.transform(words, kmer))

    def mark(x: Column) -> Column:
        """The last mark before a k-mer."""
        return (F.shiftright(x, 64 - bits) + size // 2).cast("int")

    def signature(points: Column) -> Column:
        def pick(start: Column) -> Column:
            some = F.transform(
                F.sequence(F.lit(0), F.least(F.lit(picks), F.size(points)) - 1), lambda o: F.get(points, (start + o) % F.size(points))
            )
            by_place = F.sort_array(F.transform(some, lambda x: F.shiftleft(x.bitwiseAND(_PLACES), 64 - _PLACE).bitwiseOR(F.shiftrightunsigned(x, _PLACE))))
            return F.xxhash64(F.transform(by_place, lambda x: x.bitwiseAND((1 << (64 - _PLACE)) - 1))).bitwiseAND(0xFFFF).cast("int")

        def spread(starts: Column) -> Column:
            """Marks without a k-mer of their own take the next one's."""
            first = F.get(starts, F.lit(0))
            own = F.transform(
                starts,
                lambda start, j: F.array_repeat(
                    pick(start), mark(F.get(points, start)) - F.coalesce(mark(F.get(points, F.get(starts, j - 1))), F.lit(-1))
                ),
            )
            rest = size - 1 - mark(F.element_at(points, -1))
            return F.concat(F.flatten(own), F.when(rest > 0, F.array_repeat(pick(first), rest)).otherwise(F.array().cast("array<int>")))

        return let(_indexes(points, lambda x, before, i: (i == 0) | (mark(x) != mark(before))), spread)

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0))
    found = let(words, lambda w: F.when(F.size(w) > 0, let(let(kmers(w), _numbered), signature)))
    return F.coalesce(found, F.array().cast("array<int>"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string, four hex digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal numbers in two fingerprints, from 0 to 1. Two empty ones are alike, an empty and a filled one are not."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(same / F.greatest(F.size(a), F.size(b)))
