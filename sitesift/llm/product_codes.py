"""Compression of vectors to short codes by product quantisation, in exact integer arithmetic.

Vectors are cut into equal parts. Each part is replaced by the number of the nearest entry in its position's
codebook, which is learned by rounds of assigning all parts and averaging those of each entry.

The distinct parts of a position, in lexicographic order, form a trie: parts with the same first components
share the node of that prefix, and with it the distances summed so far from the prefix to every entry. A
depth-first walk adds one component at a time, so work done for a prefix is done once; at the leaves stand
the nearest entry and the weight of all vectors that have the part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.llm.storage import keep

SCALE = 4096
#: Sibling nodes whose distances are held at once at one depth of the walk.
SIBLINGS = 4096
_LONG_MAX = (1 << 63) - 1
_SUMS = "position int, entry int, copies long, sums array<decimal(38,0)>"


@dataclass(frozen=True)
class Codebooks:
    """For each position an integer array (entries, components of a part)."""

    books: tuple[np.ndarray, ...]

    @property
    def width(self) -> int:
        return self.books[0].shape[1]

    def numbers(self) -> list[int]:
        """All components by position, entry and place within the part."""
        return [int(x) for book in self.books for x in book.ravel()]


def _exact(parts: np.ndarray) -> np.ndarray:
    """The same numbers in a type in which their squared distances do not overflow."""
    return parts if not parts.size or max(int(parts.max()), -int(parts.min())) < 1 << 26 else parts.astype(object)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row of ``parts`` and its squared distance, ties to the lower entry.

    ``parts`` has its rows in lexicographic order; equal rows share one leaf.
    """
    parts, book = _exact(parts), _exact(book)
    kind = np.result_type(parts, book)
    n, width = parts.shape
    entries, distances = np.zeros(n, np.int64), np.zeros(n, kind)
    differs = parts[1:] != parts[:-1]
    # the depth at which each row leaves the path of the row before it; ``width`` for an equal row
    leaves_at = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), width)])[:n]
    # (depth, first rows of sibling nodes, the row after the last of them, distances of each node to all entries)
    waiting = [(0, np.zeros(1, np.int64), n, np.zeros((1, len(book)), kind))] if n else []
    while waiting:
        depth, nodes, end, summed = waiting.pop()
        if depth == width:
            best = np.argmin(summed, axis=1)
            rows = np.diff(np.append(nodes, end))
            entries[nodes[0] : end] = np.repeat(best, rows)
            distances[nodes[0] : end] = np.repeat(summed[np.arange(len(best)), best], rows)
            continue
        children = nodes[0] + np.flatnonzero(leaves_at[nodes[0] : end] <= depth)
        if children.size == 0 or children[0] != nodes[0]:
            children = np.append(nodes[0], children)
        for low in reversed(range(0, len(children), SIBLINGS)):
            some = children[low : low + SIBLINGS]
            after = children[low + SIBLINGS] if low + SIBLINGS < len(children) else end
            parent = np.searchsorted(nodes, some, side="right") - 1
            waiting.append((depth + 1, some, after, summed[parent] + (parts[some, depth][:, None] - book[None, :, depth]) ** 2))
    return entries, distances


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(batches: Iterator[pa.RecordBatch], codebooks: Codebooks) -> Iterator[pa.RecordBatch]:
    """For each entry that any part of this task is nearest to: how many vectors, and the sum of their parts."""
    totals: dict[tuple[int, int], list] = {}
    for batch in batches:
        positions, copies = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        parts = _matrix(batch.column(1))
        for p in np.unique(positions):
            mine, weights = parts[positions == p], copies[positions == p]
            entries, _ = nearest_entries(mine, codebooks.books[p])
            for e in np.unique(entries):
                weight = weights[entries == e]
                # Python's integers: sums over many vectors may pass 64 bits
                high, low = np.divmod(mine[entries == e], 1 << 20)
                sums = [(int(a) << 20) + int(b) for a, b in zip(weight @ high, weight @ low, strict=True)]
                total = totals.setdefault((int(p), int(e)), [0, *[0] * len(sums)])
                totals[int(p), int(e)] = [x + y for x, y in zip(total, [int(weight.sum()), *sums], strict=True)]
    if totals:
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([p for p, _ in totals], pa.int32()), pa.array([e for _, e in totals], pa.int32()),
                pa.array([t[0] for t in totals.values()], pa.int64()),
                pa.array([[Decimal(x) for x in t[1:]] for t in totals.values()], pa.list_(pa.decimal128(38, 0))),
            ],
            ["position", "entry", "copies", "sums"],
        )


def whole_numbers(vector: Column) -> Column:
    """Components times ``SCALE``, rounded down; null for vectors that are null or hold nulls, NaN or infinities."""
    x = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(sound & (F.size(x) > 0), F.transform(x, lambda c: F.floor(c * SCALE)))


def learn_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> Codebooks | None:
    """Learn a codebook for each of ``parts`` positions from all vectors.

    Entries start as the parts of the vectors with the smallest ids. A round replaces each by the mean,
    rounded down, of the parts that are nearest to it; one that none is nearest to stays. The vector with
    the smallest id sets the length, which must be a multiple of ``parts``; vectors of another length, or
    with null or non-finite components, take no part. None if no vector is left.
    """
    whole = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("v")).where("v is not null")
    first = whole.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    if not first:
        return None
    length = len(first[0]["v"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    start = np.array([r["v"] for r in first if len(r["v"]) == length], np.int64)
    codebooks = Codebooks(tuple(start[:, p * width : (p + 1) * width].copy() for p in range(parts)))

    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("v", p * width + 1, F.lit(width)))
    distinct = keep(
        whole.where(F.size("v") == length).select(F.posexplode(cut).alias("position", "part"))
        .groupBy("position", "part").agg(F.count("*").alias("copies"))
        .sortWithinPartitions("position", "part")
    )
    for _ in range(rounds):
        now = codebooks
        found = (
            distinct.mapInArrow(lambda batches: _summed(batches, now), _SUMS)
            .groupBy("position", "entry")
            .agg(F.sum("copies").alias("copies"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
            .collect()
        )
        books = [book.copy() for book in codebooks.books]
        for r in found:
            books[r["position"]][r["entry"]] = [int(s) // r["copies"] for s in r["sums"]]
        codebooks = Codebooks(tuple(books))
    return codebooks


def compress(vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """Keep the vectors that have a code, and add ``code`` and ``error``; columns of these names are replaced.

    ``code`` has one byte in hex for each part, ``error`` is the squared distance from the scaled vector to
    what the code stands for (at most the largest long). Vectors of another length than the codebooks', or
    with null or non-finite components, are left out.
    """
    width, parts = codebooks.width, len(codebooks.books)

    @F.pandas_udf("code string, error long")
    def coded(column: pd.Series) -> pd.DataFrame:
        rows = np.array(column.tolist(), np.int64).reshape(len(column), width * parts)
        codes, errors = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), object)
        for p, book in enumerate(codebooks.books):
            mine = rows[:, p * width : (p + 1) * width]
            order = np.lexsort(mine.T[::-1])
            codes[order, p], distances = nearest_entries(mine[order], book)
            errors[order] += distances
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": [min(int(e), _LONG_MAX) for e in errors]})

    found = F.struct("*").alias("row")
    whole = vectors.select(found, whole_numbers(F.col(vector_col)).alias("v")).where(F.size("v") == width * parts)
    kept = [F.col("row")[c].alias(c) for c in vectors.columns if c.lower() not in ("code", "error")]
    return whole.select("row", coded("v").alias("found")).select(*kept, "found.code", "found.error")
