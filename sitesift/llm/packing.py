"""Pack tokenised documents into training sequences of a fixed size with little padding.

Every document is encoded, closed by an end id and cut where a sequence would be full. A cutting-stock
plan over the histogram of piece lengths (``cutting_stock``) says which lengths share a sequence. The
pieces of each length are numbered, and their numbers pick the place that the plan has for them.

Only the histogram, at most ``size / unit`` numbers, and the plan, a few rows for each of them, pass
through the driver.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitesift.llm.cutting_stock import fill_sequences
from sitesift.llm.storage import keep

#: Lengths are counted in units of so many tokens; half a unit a piece is lost on average.
UNIT = 8
_PIECES = "doc_id long, start long, ids binary, length long, doc_tokens long"
#: How byte-level tokenizers of this family split a text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE tokenizer file, several times as fast as its own library.

    The file's tokens are numbered in the order of their merges, which is what the encoder goes by.
    """
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    # The file writes visible bytes as themselves and the others as letters from code point 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder: tiktoken.Encoding, path: str, text: str) -> np.ndarray:
    """The ids of ``text`` by the tokenizer file ``path``, of which ``encoder`` is the ``byte_encoder``."""
    try:
        ids = encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The encoder's word pattern gives up on about a million white-space characters in a row.
        ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    return np.asarray(ids, "<u4")


def _pieces(batches: Iterator[pa.RecordBatch], path: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = byte_encoder(path)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        names = ["doc_id", "start", "ids", "length", "doc_tokens"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names)

    rows: list[tuple] = []
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = token_ids(encoder, path, text.as_py() or "").tobytes() + end
            for start in range(0, len(ids), 4 * size):
                piece = ids[start : start + 4 * size]
                rows.append((doc_id, start // 4, piece, len(piece) // 4, len(ids) // 4))
                if len(rows) == 1024:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the encoded documents in pieces of at most ``size`` tokens.

    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``ids``, little-endian unsigned
    32-bit; ``length``; ``doc_tokens`` with the end id. ``tokenizer_path`` names a tokenizer file that every
    executor can read. A null or empty text is one piece with the end id alone. Other columns are not read.
    """
    narrow = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return narrow.mapInArrow(lambda batches: _pieces(batches, tokenizer_path, size, end_id), _PIECES)


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with the columns ``doc_id``, ``start`` and ``length``.

    In a sequence, of ``size`` tokens at most, pieces follow one another without a gap. All columns of
    ``pieces`` travel along: leave out ``ids`` where spans are enough. Rows that repeat an id, or have none,
    are separate documents. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    unit = UNIT if size % UNIT == 0 else 1
    columns = pieces.columns
    pieces = keep(pieces.withColumn("units", F.ceil(F.col("length") / unit).cast("int")))
    histogram = {r["units"]: r["count"] for r in pieces.groupBy("units").count().collect()}
    plan = fill_sequences(histogram, size // unit)

    # Places: numbers `low` to `high` of a length stand `per` to a sequence, from sequence `first` on.
    places, taken, first = [], dict.fromkeys(histogram, 0), 0
    for pattern, times in plan:
        for units, per in pattern.items():
            places.append((units, taken[units], taken[units] + per * times, per, first))
            taken[units] += per * times
        first += times
    places = spark.createDataFrame(places, "units int, low long, high long, per long, first long")

    # Number the pieces of each length. Hashed groups keep a common length from being sorted in one task.
    groups = 64 + sum(histogram.values()) // 50_000
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = grouped.groupBy("units", "part").count().select(
        "units", "part",
        (F.sum("count").over(Window.partitionBy("units").orderBy("part")) - F.col("count")).alias("before"),
    )
    order = Window.partitionBy("units", "part").orderBy(*columns)
    numbered = (
        grouped.withColumn("number", F.row_number().over(order) - 1)
        .join(before, ["units", "part"])
        .withColumn("number", F.col("number") + F.col("before"))
    )
    placed = numbered.join(
        F.broadcast(places), (numbered.units == places.units) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    ).select(
        *columns, "number", places.units.alias("units"),
        (F.col("first") + F.floor((F.col("number") - F.col("low")) / F.col("per"))).alias("sequence_id"),
    )
    filled = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "number")
    return placed.select(
        *columns, "sequence_id",
        (F.sum("length").over(filled) - F.col("length")).alias("offset"),
    )
